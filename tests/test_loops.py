"""Loops against a plain search from every asset."""

import random

import pytest

from assetweave.operators.loops import relation_loops


def plain(edges):
    following = {}
    for a, b in edges:
        following.setdefault(a, set()).add(b)
    reach = {}
    for start in {x for e in edges for x in e}:
        seen, todo = set(), [start]
        while todo:
            fresh = following.get(todo.pop(), set()) - seen
            seen |= fresh
            todo += fresh
        reach[start] = seen
    out = {}
    for a, seen in reach.items():
        loop = {b for b in seen if a in reach[b]}
        if loop:
            out[a] = (min(loop), len(loop))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_loops_match_a_plain_search(spark, seed):
    rng = random.Random(seed)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(75)]
    edges += edges[:9] + [(f"c{k}", f"c{k + 1}") for k in range(8)] + [("c8", "c0"), ("c3", "d1"), ("d1", "d2"), ("d2", "d1"), ("x", "x"), ("a", "x"), ("é", "z"), ("z", "é")]
    both = [spark.createDataFrame(e, "src_key string, dst_key string") for e in (edges, [(b, a) for a, b in edges] + [(None, "a"), ("a", None)])]
    for frame in both:
        rows = relation_loops(frame).collect()
        assert {r.asset_key: (r.loop_id, r["size"]) for r in rows} == plain(edges) and len(rows) == len(plain(edges))


def test_no_relations(spark):
    assert relation_loops(spark.createDataFrame([], "src_key string, dst_key string")).count() == 0
