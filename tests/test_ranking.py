from pyspark.sql import functions as F

from assetweave.operators.ranking import global_rank


def test_every_wide_row_gets_its_position(spark):
    df = spark.range(20000).repartition(13).select(
        (F.col("id") % 97).alias("g"), F.sha1(F.col("id").cast("string")).alias("k"), F.array_repeat(F.col("id"), 200).alias("wide"))
    rows = global_rank(df, [-F.col("g"), F.substring("k", 1, 1)], [F.asc("k")]).select("g", "k", "rank", F.size("wide").alias("n")).collect()
    ordered = sorted(rows, key=lambda r: (-r["g"], r["k"]))
    assert [r["rank"] for r in ordered] == list(range(1, 20001))
    assert {r["n"] for r in rows} == {200}


def test_null_groups_come_first(spark):
    df = spark.createDataFrame([(None, 2), ("b", 1), ("a", 5), (None, 1)], "g string, k int")
    assert [tuple(r) for r in global_rank(df, [F.col("g")], [F.asc("k")]).orderBy("rank").collect()] == [
        (None, 1, 1), (None, 2, 2), ("a", 5, 3), ("b", 1, 4)]
