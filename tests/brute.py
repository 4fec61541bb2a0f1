"""Plain-Python restatements of the register rules, used as test oracles."""

from __future__ import annotations

import copy
import json

import pyarrow.parquet as pq

from assetweave.functions.documents import read_document


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def deep_merge(old: dict, new: dict) -> None:
    for key, value in new.items():
        if isinstance(value, dict) and isinstance(old.get(key), dict):
            deep_merge(old[key], value)
        else:
            old[key] = copy.deepcopy(value)


def tail(text):
    return None if text is None else text.split("/")[-1]


def merged_assets(folder: str) -> dict[str, dict]:
    """asset key -> merged normalised document, versions of unknown type skipped."""
    types = {r["uri"] for r in rows(folder, "asset_types")}
    recs = sorted(rows(folder, "asset_records"), key=lambda r: (r["page_no"], r["position"]))
    merged: dict = {}
    for r in recs:
        body = json.loads(r["body"])
        if body.get("@type") not in types:
            continue
        key = tail(body["@id"])[:36]
        deep_merge(merged.setdefault(key, {}), read_document(r["body"]))
    return merged


def latest_edges(folder: str, table: str, known_types=None) -> dict[str, tuple]:
    """edge key -> (feed order, body) of the latest kept version."""
    recs = sorted(rows(folder, table), key=lambda r: (r["page_no"], r["position"]))
    out = {}
    for r in recs:
        body = json.loads(r["body"])
        if known_types is not None and body.get("@type") not in known_types:
            continue
        out[tail(body["@id"])[:36]] = ((r["page_no"], r["position"]), body)
    return out
