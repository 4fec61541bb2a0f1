"""Word fingerprints of text columns, computed on whole Arrow buffers.

A word is a maximal run of bytes that are no separators.  UTF-8 never uses an
ASCII byte inside a longer character, so any set of ASCII separators can be
applied to the bytes.  A word's fingerprint is a 64-bit polynomial hash taken
from running sums, which needs no Python object for a word or a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Words between white space: space and the control characters tab to carriage return.
WHITESPACE = bytes([*range(0x09, 0x0E), 0x20])
# Words of letters and digits: every other ASCII character separates.
NON_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_PIECE = 1 << 18
_GROUP_BYTES = 4 << 20
_ROWS = 4096


class WordGroup(NamedTuple):
    """Words of some consecutive rows: row ``first + k`` has ``hashes[bounds[k]:bounds[k + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` words, in order (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    value = words[:n].copy()
    for k in range(1, size):
        value = mix(value * np.uint64(_BASE)) + words[k:n + k]
    return mix(value)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _piece_hashes(data: np.ndarray, inner_starts: np.ndarray, in_word: bytes, fold: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and fingerprint of each word of ``data``; a word also ends where a row starts."""
    text = data.tobytes()
    flag = np.frombuffer(text.translate(in_word), bool)
    begins = flag.copy()
    begins[1:] &= ~flag[:-1]
    ends = flag.copy()
    ends[:-1] &= ~flag[1:]
    if len(inner_starts):
        begins[inner_starts] = flag[inner_starts]
        ends[inner_starts - 1] = flag[inner_starts - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = max(len(data), _PIECE)
    if size == _PIECE and size not in _TABLES:
        _TABLES[size] = _powers(size)
    up, down = _TABLES[size] if size == _PIECE else _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(np.frombuffer(text.translate(fold), np.uint8), up[:len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    value = (sums[end] - sums[begin]) * down[begin]
    return begin, mix(value + (end - begin).astype(np.uint64))


def word_groups(texts: pa.Array, separators: bytes, lower: bool = True) -> Iterator[WordGroup]:
    """The word fingerprints of a string column, some megabytes of text at a time.

    ``lower`` folds A-Z to a-z.  A null text has no words.  A text longer than
    a group is a group of its own and is read in pieces that end at separators.
    """
    in_word = bytes(b not in separators for b in range(256))
    fold = bytes(range(256)).lower() if lower else bytes(range(256))
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + _GROUP_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), row + _ROWS, len(column))
        lo, hi = int(offsets[row]), int(offsets[stop])
        rows = offsets[row:stop + 1]
        starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        while lo < hi:
            cut = _cut(data, lo, hi, rows, in_word)
            inner = rows[np.searchsorted(rows, lo, "right"):np.searchsorted(rows, cut, "left")] - lo
            begin, value = _piece_hashes(data[lo:cut], inner, in_word, fold)
            starts.append(begin + lo)
            hashes.append(value)
            lo = cut
        bounds = np.searchsorted(np.concatenate(starts), rows, "left")
        yield WordGroup(row, np.concatenate(hashes), bounds)
        row = stop


def _breaks(data: np.ndarray, in_word: bytes) -> np.ndarray:
    return np.flatnonzero(~np.frombuffer(data.tobytes().translate(in_word), bool))


def _cut(data: np.ndarray, lo: int, hi: int, rows: np.ndarray, in_word: bytes) -> int:
    """Where a piece from ``lo`` may end without cutting a word."""
    if hi - lo <= _PIECE:
        return hi
    breaks = _breaks(data[lo:lo + _PIECE], in_word)
    last_row = int(rows[np.searchsorted(rows, lo + _PIECE, "right") - 1])
    cut = max(last_row, lo + int(breaks[-1]) if len(breaks) else lo)
    if cut > lo:
        return cut
    step = _PIECE  # one word longer than a piece: go on to its end
    while lo + step < hi:
        breaks = _breaks(data[lo + step:lo + step + _PIECE], in_word)
        if len(breaks):
            step += int(breaks[0])
            break
        step += _PIECE
    following = rows[np.searchsorted(rows, lo, "right"):]
    return min(lo + step, hi, int(following[0]) if len(following) else hi)
