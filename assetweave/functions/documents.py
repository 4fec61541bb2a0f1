"""Key normalisation and version merging of open JSON-LD documents.

JSON-LD keys look like ``ns:Class.attribute`` at the top and
``ns:Dtc.field`` below it.  Storage keys may hold neither ':' nor '.', so
documents are rewritten:

* top level: ``ns:rest`` moves into the object ``ns`` under ``rest`` with
  '.' replaced by '_'; other keys only get '.' replaced by '_';
* below the top, in objects and inside lists: a key loses everything up to
  and including its first ':', then '.' becomes '_'.

When two keys of one object become equal the later one wins.

The documents are open (no fixed schema, any depth), so the rewrite is a
small recursive Python helper that runs inside Arrow-batched pandas UDFs.
Everything around it (deduplication, version merging, joins) is Spark.

Version merging follows the register's update rule: per key each attribute
takes the value of the latest version supplying it and nested objects merge
the same way; a non-object value replaces whatever was there.  Versions of a
key that a worker reads together are merged before anything is shuffled: they
are cut into *nodes* (one per object and per non-object value, addressed by its
key path), and only the deciding nodes are kept.  So a key with very many
versions reaches the task that finishes it as a few short rows.  A version
that meets no other travels as it was delivered.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Compact JSON text of a value.
_dump = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"), check_circular=False).encode

# Documents share most of their keys, so each is renamed once; only so many are remembered.
RENAMED_KEYS = 1 << 14


class _InnerNames(dict):
    """New name of each key below the top, made when it is first looked up."""

    def __missing__(self, key: str) -> str:
        if len(self) >= RENAMED_KEYS:
            self.clear()
        name = self[key] = key.split(":", 1)[-1].replace(".", "_")
        return name


_inner_names = _InnerNames()
_outermost: list[list[tuple]] = [[]]


def _closed(pairs: list[tuple]) -> dict:
    _outermost[0] = pairs
    return {_inner_names[key]: value for key, value in pairs}


_parse = json.JSONDecoder(object_pairs_hook=_closed).decode


def read_members(body: str) -> list[tuple]:
    """Top-level keys of a JSON-LD object as written, each with its value, whose keys are renamed.

    The parser hands over objects from the inside out, so all of them get the
    plain rule as they are closed; the outermost one comes last.
    """
    if not isinstance(_parse(body), dict):
        raise ValueError("document body is not a JSON object")
    return _outermost[0]


@lru_cache(RENAMED_KEYS)
def attribute_path(key: str) -> tuple[str, ...]:
    """Where a top-level key's value lies in the normalised document."""
    *space, name = key.split(":", 1)
    return (*space, name.replace(".", "_"))


def read_document(body: str) -> dict:
    """Parse a JSON-LD object, renaming its keys on the way."""
    document: dict = {}
    for key, value in read_members(body):
        path = attribute_path(key)
        level = document
        if len(path) > 1:
            level = document.get(path[0])
            if not isinstance(level, dict):
                level = document[path[0]] = {}
        level[path[-1]] = value
    return document


def normalize_text(body: str | None) -> str | None:
    """Normalise one JSON body; malformed or non-object text raises."""
    return None if body is None else _dump(read_document(body))


PATH_SEP = "\u0001"
# Rows that a worker looks at together, and how many versions of one key among them are merged before they leave it.
MERGED_ROWS = 2000
MERGED_VERSIONS = 8


def document_nodes(doc: dict, above: str = "") -> Iterator[tuple[str, str, str | None, int]]:
    """(path, kind, value, place among its siblings) of each object ('o') and other value ('v', as compact JSON)."""
    for place, (key, value) in enumerate(doc.items()):
        path = above + key
        if isinstance(value, dict):
            yield path, "o", None, place
            yield from document_nodes(value, path + PATH_SEP)
        else:
            yield path, "v", _dump(value), place


def version_nodes(body: str | None, order: list) -> dict[str, list]:
    """Path -> [kind, value, last order, last order of a plain value, [first order, place]] of one version."""
    return {} if body is None else {
        path: [kind, value, order, order if kind == "v" else None, [order, place]]
        for path, kind, value, place in document_nodes(read_document(body))}


def merge_nodes(merged: dict[str, list], more: dict[str, list]) -> None:
    """Add the nodes of other versions of the same key; the order in which versions are added doesn't matter."""
    for path, new in more.items():
        node = merged.get(path)
        if node is None:
            merged[path] = list(new)
            continue
        if new[2] > node[2]:
            node[:3] = new[:3]
        if new[3] and (node[3] is None or new[3] > node[3]):
            node[3] = new[3]
        node[4] = min(node[4], new[4])


def assemble_nodes(paths, kinds, values, lp, lq, rp, rq, fp, fq, fi) -> str:
    """Build the merged document from per-path reduced nodes (parallel arrays).

    Per node: its key path (keys joined by ``PATH_SEP``), the winning (latest)
    entry (kind, value), ``last`` = (lp, lq) order of that entry, ``reset`` =
    (rp, rq) order of the latest non-object entry (null when none) and
    ``first`` = (fp, fq, fi) order of first appearance, used for key order.
    A node is kept when its latest entry is newer than every non-object entry
    of its ancestors: an ancestor replaced by a plain value discards older
    children.
    """
    n = len(paths)
    split = [tuple(p.split(PATH_SEP)) for p in paths]
    resets = {}
    for i in range(n):
        resets[split[i]] = (rp[i], rq[i]) if rp[i] is not None and rp[i] == rp[i] else ()
    kept = []
    for i in range(n):
        path = split[i]
        cut = ()
        for depth in range(1, len(path)):
            ancestor = resets.get(path[:depth], ())
            if ancestor > cut:
                cut = ancestor
        if (lp[i], lq[i]) > cut:
            kept.append((len(path), (fp[i], fq[i], fi[i]), path, kinds[i], values[i]))
    kept.sort(key=lambda row: (row[0], row[1]))
    root: dict = {}
    objects = {(): root}
    for _, _, path, kind, value in kept:
        parent = objects.get(path[:-1])
        if parent is None:
            continue
        if kind == "o":
            child: dict = {}
            parent[path[-1]] = child
            objects[path] = child
        else:
            parent[path[-1]] = json.loads(value)
    return _dump(root)


@F.pandas_udf(T.StringType())
def normalize_json(bodies: pd.Series) -> pd.Series:
    """Arrow-batched key normalisation of JSON bodies."""
    return bodies.map(normalize_text)


# A part is one version as delivered (its place and body) or several merged ones (their nodes as JSON).
PART_COLUMNS = "page_no bigint, position int, body string, nodes string"


def merged_part(rows: list[tuple]) -> dict[str, list]:
    """The nodes of several parts (page_no, position, body, nodes) of one key."""
    merged: dict[str, list] = {}
    for page, position, body, nodes in rows:
        merge_nodes(merged, version_nodes(body, [page, position]) if nodes is None else json.loads(nodes))
    return merged


def _one_version(rows: list[tuple]) -> bool:
    """Whether the parts of a key are one version, replays of it included."""
    return all(row[3] is None and row[:2] == rows[0][:2] for row in rows)


def document_parts(versions, key: str, order: Column, body: str = "body"):
    """Versions as parts, of which those of one key are merged if a worker reads many of them together.

    ``key`` is text and ``order`` a struct of ``page_no`` and ``position``.
    """
    rows = versions.select(F.col(key), order.getField("page_no").cast("long").alias("page_no"), order.getField("position").cast("int").alias("position"),
                           F.col(body).alias("body"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), MERGED_ROWS):
                part = batch.slice(start, MERGED_ROWS)
                keys = part.column(0).to_pylist()
                times = Counter(keys)
                alone = part.take(pa.array([k for k, name in enumerate(keys) if times[name] < MERGED_VERSIONS], pa.int32()))
                yield pa.RecordBatch.from_arrays([*alone.columns, pa.nulls(len(alone), pa.string())], names=[*alone.schema.names, "nodes"])
                together: dict = {}
                for k, name in enumerate(keys):
                    if times[name] >= MERGED_VERSIONS:
                        together.setdefault(name, []).append((*(part.column(c)[k].as_py() for c in (1, 2, 3)), None))
                yield _part_batch(together.items(), key)

    return rows.mapInArrow(cut, f"{key} string, {PART_COLUMNS}")


def _one_part(rows: list[tuple]) -> tuple:
    return rows[0] if _one_version(rows) else (None, None, None, _dump(merged_part(rows)))


def _part_batch(groups, key: str) -> pa.RecordBatch:
    """One part for each key and its list of parts."""
    out = [(name, *_one_part(rows)) for name, rows in groups]
    columns = zip(*out) if out else ((),) * 5
    kinds = (pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=[key, "page_no", "position", "body", "nodes"])


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Lists of (key, its parts) from rows in key order, up to ``MERGED_ROWS`` parts at a time; a key with more has them merged on the way."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), MERGED_ROWS):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, MERGED_ROWS).columns))

    groups: list[tuple] = []
    held = 0
    for name, found in groupby(rows(), lambda row: row[0]):
        parts: list[tuple] = []
        for row in found:
            parts.append(row[1:])
            if len(parts) >= MERGED_ROWS:
                parts = [_one_part(parts)]
        groups.append((name, parts))
        held += len(parts)
        if held >= MERGED_ROWS:
            yield groups
            groups, held = [], 0
    yield groups


def _gathered(parts, key: str):
    return parts.select(key, "page_no", "position", "body", "nodes").repartition(F.col(key)).sortWithinPartitions(key)


def reduce_parts(parts, key: str):
    """One part per key; associative, so a stored table of parts reduces together with a new batch."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _by_key(batches):
            yield _part_batch(groups, key)

    return _gathered(parts, key).mapInArrow(reduce, f"{key} string, {PART_COLUMNS}")


def _merge_later(document: dict, later: dict) -> bool:
    """Merge a later version into ``document``; stops and returns False where an object and another value meet."""
    for key, value in later.items():
        old = document.get(key, value)
        if isinstance(old, dict) is not isinstance(value, dict):
            return False
        if old is value or not isinstance(value, dict):
            document[key] = value
        elif not _merge_later(old, value):
            return False
    return True


def _merged_in_order(rows: list[tuple]) -> str | None:
    """The document of whole versions, merged one after the other; None if that takes their nodes."""
    versions: dict[tuple, str] = {}
    for page, position, body, nodes in rows:
        if nodes is not None or None in (page, position, body) or versions.setdefault((page, position), body) != body:
            return None
    document: dict = {}
    return _dump(document) if all(_merge_later(document, read_document(versions[order])) for order in sorted(versions)) else None


def _document(rows: list[tuple]) -> str | None:
    if _one_version(rows):
        return normalize_text(rows[0][2])
    document = _merged_in_order(rows)
    return merged_document(merged_part(rows)) if document is None else document


def merged_document(nodes: dict[str, list]) -> str:
    """The document that merged nodes stand for."""
    if not nodes:
        return "{}"
    kinds, values, last, reset, first = zip(*nodes.values())
    reset = [r or (None, None) for r in reset]
    return assemble_nodes(list(nodes), kinds, values, *zip(*last), *zip(*reset), *zip(*(f[0] for f in first)), [f[1] for f in first])


def assemble_documents(parts, key: str):
    """One merged, normalised document per key (``key``, ``doc``).  Rows without a key count only if they are one version."""
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _by_key(batches):
            kept = [(name, _document(rows)) for name, rows in groups if name is not None or _one_version(rows)]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in kept], pa.string()) for k in (0, 1)], names=[key, "doc"])

    return _gathered(parts, key).mapInArrow(assemble, f"{key} string, doc string")


def merge_versions(versions, key: str, order: Column, body: str = "body"):
    """Merge document versions per ``key`` into one normalised document.

    ``versions`` holds one row per version with the ``key`` column, a JSON
    ``body`` and a sortable ``order`` expression (latest = greatest).  Returns
    (key, doc) with one row per key.  Most keys have one version, which is its
    own merged document.  Identical replays share their order and content and
    so count as one version.
    """
    return assemble_documents(document_parts(versions, key, order, body), key)


_SANITIZE = None


def _sanitize(name: str) -> str:
    global _SANITIZE
    if _SANITIZE is None:
        import re
        _SANITIZE = re.compile(r"[^A-Za-z0-9_]")
    return _SANITIZE.sub("_", name)


def flatten_document(doc: dict, prefix: str | None = None, drop=("_id", "_rev")) -> list[dict]:
    """Leaf (path, value) pairs of a document.

    Paths join object keys with '_' and replace characters outside letters,
    digits and '_' by '_'; lists are leaves written as compact JSON; an empty
    object is a leaf '{}'; text stays as is, other scalars are JSON text.  A
    later duplicate path replaces an earlier one.
    """
    out: dict = {}
    skip = set(drop or ())

    def leaf(value):
        if value is None:
            return None
        if isinstance(value, str):
            return value
        return _dump(value)

    def walk(obj: dict, keys: list[str]) -> None:
        for key, value in obj.items():
            if key in skip:
                continue
            here = keys + [key]
            if isinstance(value, dict) and value:
                walk(value, here)
                continue
            path = _sanitize("_".join(here))
            if prefix:
                path = f"{prefix}_{path}"
            out.pop(path, None)
            out[path] = "{}" if isinstance(value, dict) else leaf(value)

    walk(doc, [])
    return [{"path": p, "value": v} for p, v in out.items()]


FLAT_TYPE = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("value", T.StringType())]))


def flatten_json(prefix: str | None = None, drop=("_id", "_rev")):
    """A pandas UDF flattening JSON documents with the given prefix and dropped keys."""
    drop = tuple(drop or ())

    @F.pandas_udf(FLAT_TYPE)
    def _flatten(docs: pd.Series) -> pd.Series:
        return docs.map(lambda d: None if d is None else flatten_document(json.loads(d), prefix, drop))

    return _flatten


def offending_keys(doc: dict) -> list[str]:
    """Sorted distinct keys holding ':' or '.', except top-level keys starting with '@'."""
    bad: set = set()

    def walk(value, top: bool) -> None:
        if isinstance(value, dict):
            for key, item in value.items():
                if (":" in key or "." in key) and not (top and key.startswith("@")):
                    bad.add(key)
                walk(item, False)
        elif isinstance(value, list):
            for item in value:
                walk(item, False)

    walk(doc, True)
    return sorted(bad)


@F.pandas_udf(T.ArrayType(T.StringType()))
def bad_keys_json(docs: pd.Series) -> pd.Series:
    """Arrow-batched audit of stored documents for namespaced or dotted keys."""
    return docs.map(lambda d: None if d is None else offending_keys(json.loads(d)))
