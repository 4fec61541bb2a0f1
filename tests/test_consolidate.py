import json

from assetweave.operators.pairs import consolidate_pairs


def _doc(date):
    return json.dumps({} if date is None else {"KeuringObject_keuringsdatum": date,
                                               "ElektrischeKeuring_resultaat": f"x/{date or 'empty'}"})


def test_newer_side_wins_and_ties_keep_the_part(spark):
    pairs = spark.createDataFrame([
        ("d1", "ls1", "d1"),      # part newer
        ("d2", "ls2", "d2"),      # board newer
        ("d3", "ls3", "d3"),      # equal dates: the part
        ("ls4", "ls4", None),     # single board
        ("d5", "ls5", "d5"),      # no inspections at all
    ], "uuid string, ls_key string, lsdeel_key string")
    inspections = {"i1": "2022-01-01", "i2": "2020-01-01", "i3": "2023-05-05", "i4": "2019-02-02", "i5": "2023-05-05",
                   "i6": "2018-01-01", "i7": "", "i8": None}
    assets = spark.createDataFrame([(k, _doc(v)) for k, v in inspections.items()], "asset_key string, doc string")
    links = [("d1", "i1"), ("ls1", "i2"), ("d2", "i4"), ("ls2", "i3"), ("d3", "i5"), ("ls3", "i3"), ("ls4", "i6"),
             ("d5", "i8")]
    edges = spark.createDataFrame([(f"e{i}", s, d, "HeeftKeuring", True, (0, i)) for i, (s, d) in enumerate(links)],
                                  "edge_key string, src_key string, dst_key string, rel_name string, "
                                  "is_active boolean, ord struct<page_no: bigint, position: int>")
    got = {r.uuid: (r.source_key, r.datum_laatste_keuring) for r in consolidate_pairs(pairs, assets, edges).collect()}
    assert got == {"d1": ("d1", "2022-01-01"), "d2": ("ls2", "2023-05-05"), "d3": ("d3", "2023-05-05"),
                   "ls4": ("ls4", "2018-01-01"), "d5": (None, None)}
