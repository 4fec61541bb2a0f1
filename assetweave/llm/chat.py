"""Chat conversations as training texts of bounded length.

A conversation becomes windows of whole turns.  Each window starts with the
system turn and some of the latest turns before it, and goes on with new
turns.  Loss counts on new assistant turns alone, so each is learnt once.

A turn is written as ``<s>role``, a line break, the text and ``</s>``.  Control
strings inside a text are escaped with backslashes, which can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assetweave.llm.bpe import _codec
from assetweave.session import ship_package

BEGIN, END = "<s>", "</s>"
CONTROLS = (BEGIN, END, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
WINDOW_TOKENS = 4096
HISTORY_TOKENS = 512
SYSTEM, LEARNT = "system", "assistant"

_CONTROL = re.compile("|".join(map(re.escape, sorted(CONTROLS, key=len, reverse=True))))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Double backslashes and put one into every control string."""
    text = text.replace("\\", "\\\\")
    while (broken := _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)) != text:
        text = broken
    return text


def unescape(text: str) -> str:
    """Undo ``escape`` and ``escape_role``."""
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def escape_role(role: str) -> str:
    """A role on one line: ``escape`` never puts a backslash before an n, so that stands for a line break."""
    return escape(role).replace("\n", "\\n")


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int

    def written(self) -> str:
        return f"{BEGIN}{self.role}\n{self.text}{END}"


def parse(window: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a window's turns."""
    at = 0
    while at < len(window):
        end = window.index(END, at)
        role, text = window[at + len(BEGIN):end].split("\n", 1)
        yield unescape(role), unescape(text)
        at = end + len(END)


class Windows:
    """Cuts one conversation, turn by turn, into windows within a budget.

    Holds the turns of the open window and the history before it, never the
    whole conversation.
    """

    def __init__(self, budget: int, history: int) -> None:
        self.budget, self.history = budget, history
        self.system: Turn | None = None
        self.turns: list[Turn] = []
        self.sums = [0]  # tokens before each turn held, and in all
        self.old = 0  # turns held that an earlier window has
        self.first = True

    def add(self, turn: Turn) -> Iterator[tuple[int, list[Turn]]]:
        if self.first and turn.role == SYSTEM:
            self.system = turn
        self.first = False
        if len(self.turns) > self.old and self.sums[-1] + turn.tokens > self.budget:
            yield self.close()
            self._keep_history(turn.tokens)
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn.tokens)

    def close(self) -> tuple[int, list[Turn]]:
        """The open window: how many of its turns are repeated, and all turns."""
        return self.old, list(self.turns)

    def _keep_history(self, coming: int) -> None:
        """Start the next window with the system turn and the last turns that fit beside the coming one."""
        system = [self.system] if self.system else []
        room = min(self.history, self.budget - coming - sum(t.tokens for t in system))
        begin = int(np.searchsorted(self.sums, self.sums[-1] - max(0, room), "left"))
        latest = self.turns[begin:]
        if system and latest and latest[0] is self.system:
            latest = latest[1:]
        self.turns = system + latest
        self.sums = [0, *np.cumsum([t.tokens for t in self.turns]).tolist()]
        self.old = len(self.turns)


def format_windows(conversations: DataFrame, ranks: bytes, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of conversations (``conv_id``, ``turn``, ``role``, ``text``) in the chat template.

    Columns: ``conv_id``, ``window`` (from 0), ``text``, ``n_tokens``,
    ``n_repeated`` (turns at the start that an earlier window has) and ``loss``
    (character ranges to learn, end excluded).  Turns are ordered by ``turn``,
    null first, then role and text.  A null role or text is empty.  A turn over the budget has a window
    without history.  Rows are streamed in order, so a very long conversation
    needs no more memory than a short one.
    """
    ship_package(conversations.sparkSession)
    shared = conversations.sparkSession.sparkContext.broadcast(ranks)
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        names = ["conv_id", "window", "text", "n_tokens", "n_repeated", "loss"]
        conv, open_windows, number, rows = None, None, 0, []

        def row(old: int, turns: list[Turn]) -> None:
            nonlocal number
            at, loss = 0, []
            for k, turn in enumerate(turns):
                start = at + len(BEGIN) + len(turn.role) + 1
                at = start + len(turn.text) + len(END)
                if k >= old and turn.role == LEARNT:
                    loss.append({"start": start, "end": start + len(turn.text)})
            rows.append((conv, number, "".join(t.written() for t in turns), sum(t.tokens for t in turns), old, loss))
            number += 1

        def batch_of(done: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.int64(), span]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

        conv_type = None
        for batch in batches:
            conv_type = batch.schema.field(0).type
            for conv_id, role, text in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if open_windows is None or conv_id != conv:
                    if open_windows is not None:
                        row(*open_windows.close())
                    conv, open_windows, number = conv_id, Windows(budget, history), 0
                role, text = escape_role(role.as_py() or ""), escape(text.as_py() or "")
                turn = Turn(role, text, len(codec.encode(f"{BEGIN}{role}\n{text}{END}")) // 4)
                for closed in open_windows.add(turn):
                    row(*closed)
                if len(rows) >= 200:
                    yield batch_of(rows, conv_type)
                    rows = []
        if open_windows is not None:
            row(*open_windows.close())
        if rows:
            yield batch_of(rows, conv_type)

    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        formatted, f"conv_id {kind}, window long, text string, n_tokens long, n_repeated long, loss array<struct<start:long,end:long>>")


def read_back(windows: DataFrame) -> DataFrame:
    """Digest of each conversation's turns and of its learnt text, taken from the windows.

    ``turns_sha256`` runs over role, line break, text and line break of every
    turn; ``loss_sha256`` over the unescaped texts under the loss mask.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, conv_type = None, None, None

        def result() -> pa.RecordBatch:
            n_turns, turns, loss_chars, loss, chars, count = state
            values = [conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, count]
            types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            conv_type = batch.schema.field(0).type
            for conv_id, text, n_repeated, loss in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 4))):
                if state is None or conv_id != conv:
                    if state is not None:
                        yield result()
                    conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, said in list(parse(text))[n_repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    learnt = unescape(text[span["start"]:span["end"]])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(text)
                state[5] += 1
        if state is not None:
            yield result()

    ordered = windows.select("conv_id", "window", "text", "n_repeated", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long")
