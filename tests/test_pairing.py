"""Pairs and detail rows when several relations meet."""

import zlib

from assetweave.operators.assets import BOARD_TYPE, INSPECTION_TYPE
from assetweave.operators.details import inspection_details
from assetweave.operators.pairs import LS_TYPE, LSDEEL_TYPE, pair_legacy_boards

EDGE = ("edge_key string, src_key string, dst_key string, rel_name string, is_active boolean, "
        "ord struct<page_no: bigint, position: int>")


def _types(spark, names):
    return spark.createDataFrame([(f"{_key(n)}-0001", n, f"https://x.example/{n}") for n in names], "uuid string, korteUri string, uri string")


def _key(name):
    return f"{zlib.crc32(name.encode()):08x}"


def _assets(spark, rows):
    return spark.createDataFrame([(k, _key(t), True, k, k, None, "{}") for k, t in rows],
                                 "asset_key string, assettype_key string, is_active boolean, naam string, naampad string, "
                                 "toezichtgroep_key string, doc string")


def test_every_board_that_feeds_a_part_is_paired(spark):
    assets = _assets(spark, [("ls1", LS_TYPE), ("ls2", LS_TYPE), ("ls3", LS_TYPE), ("d1", LSDEEL_TYPE), ("d2", LSDEEL_TYPE)])
    edges = spark.createDataFrame([("a", "ls1", "d1", "Voedt", True, (0, 0)), ("b", "ls2", "d1", "Voedt", True, (0, 1))], EDGE)
    groups = spark.createDataFrame([], "uuid string, naam string, type string, group_key string, toezichtgroep_key string")
    got = pair_legacy_boards(assets, edges, _types(spark, [LS_TYPE, LSDEEL_TYPE]), groups).collect()
    assert {(r.uuid, r.match, r.ls_key) for r in got} == {("d1", "voedt", "ls1"), ("ls3", "single_ls", "ls3"), ("d2", "single_lsdeel", None)}


def test_two_relations_to_one_inspection_give_one_row(spark):
    assets = _assets(spark, [("b1", BOARD_TYPE), ("b2", BOARD_TYPE), ("i1", INSPECTION_TYPE)])
    edges = spark.createDataFrame([(k, "b1", "i1", "HeeftKeuring", True, (0, n)) for n, k in enumerate("xy")], EDGE)
    party_edges = spark.createDataFrame([], "edge_key string, src_key string, src_kind string, dst_agent_key string, rol string, "
                                            "is_active boolean, ord struct<page_no: bigint, position: int>")
    parties = spark.createDataFrame([], "agent_key string, name string, uuid string")
    got = inspection_details(assets, edges, party_edges, parties, _types(spark, [BOARD_TYPE, INSPECTION_TYPE])).collect()
    assert sorted((r.uuid, r.inspection_key) for r in got) == [("b1", "i1"), ("b2", None)]
