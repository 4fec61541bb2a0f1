import pytest

from assetweave.operators import enrich as EN


def test_enrichment_joins_exact_text_and_fans_out(spark):
    report = spark.createDataFrame([("a", "old"), ("b", None)], "uuid string, score_locatie string")
    scores = spark.createDataFrame([("a", "1.5", "2"), ("a", "1.7", "3"), (" a", "9", "9"), (None, "0", "0")],
                                   "uuid string, eindscore string, klassen_log_5 string")
    out = EN.enrich_location_scores(report, scores).collect()
    assert sorted((r.uuid, r.score_locatie_r, r.score_locatie) for r in out) == [
        ("a", "old", "1.5"), ("a", "old", "1.7"), ("b", None, None)]
    sheet = spark.createDataFrame([("b", "F1: x", "x", None)], "uuid_ref string, full_infraction_texts_latest string, "
                                                              "cat_F1 string, cat_F2 string")
    rows = {r.uuid: r for r in EN.enrich_infractions(report, sheet).collect()}
    assert rows["b"].cat_F1 == "x" and rows["a"].full_infraction_texts_latest is None


def test_enrichment_fails_without_required_columns(spark):
    report = spark.createDataFrame([("a",)], "uuid string")
    with pytest.raises(ValueError):
        EN.enrich_location_scores(report, spark.createDataFrame([("a", "1")], "uuid string, eindscore string"))
    with pytest.raises(ValueError):
        EN.enrich_infractions(report, spark.createDataFrame([("a", "t")], "uuid_ref string, full_infraction_texts_latest string"))
