"""Nearest places against all distances."""

import math
import random

from assetweave import queries as q
from assetweave.operators.nearest import nearest_places
from assetweave.plans.register import Register

SCHEMA = "asset_key string, x double, y double"


def plain(origins, places):
    def distance(a, b):
        return math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2)
    return {o[0]: min((distance(o, p), p[0]) for p in places) for o in origins}


def test_all_distances(spark):
    rng = random.Random(3)
    town = [(f"t{k}", 5e5 + rng.random(), 6e5 + rng.random()) for k in range(150)]
    grid = [(f"g{k}", float(k % 12 * 10), float(k // 12 * 10)) for k in range(144)]
    places = town + grid + [("a", 0.0, 0.0), ("far", -2e6, 3.5)]
    origins = [(f"o{k}", rng.uniform(-1e5, 7e5), rng.uniform(-1e5, 7e5)) for k in range(80)]
    origins += [(f"m{k}", 5.0 + k * 10, 5.0) for k in range(9)] + [("same", 0.0, 0.0), ("out", 9e8, -9e8)]
    got = nearest_places(spark.createDataFrame(origins, SCHEMA), spark.createDataFrame(places, SCHEMA)).collect()
    assert {r.origin_key: (r.distance, r.place_key) for r in got} == plain(origins, places) and len(got) == len(origins)


def test_one_place_and_none(spark):
    origins = spark.createDataFrame([("o", 1.0, 2.0)], SCHEMA)
    assert nearest_places(origins, spark.createDataFrame([("p", 4.0, 6.0)], SCHEMA)).first()[1:] == ("p", 5.0)
    assert nearest_places(origins, origins.limit(0)).count() == 0


def test_suggested_successors(spark, small):
    waiting = {r.legacy_key for r in q.migration_audit(spark, small).collect() if r.status != "migrated"}
    boards = {r.asset_key for r in q.active_of_type(spark, small).collect()}
    points = {}
    for r in Register(spark, small).assets.select("asset_key", "wkt").where("longitude is not null").collect():
        x, y = r.wkt[r.wkt.index("(") + 1:].strip(" )").split()[:2]
        points[r.asset_key] = (r.asset_key, float(x), float(y))
    expected = plain([points[k] for k in waiting if k in points], [points[k] for k in boards if k in points])
    got = {r.legacy_key: (r.distance_m, r.successor_key) for r in q.suggest_successors(spark, small).collect()}
    assert expected and got == {k: expected.get(k, (None, None)) for k in waiting}
