from assetweave import queries as q
from assetweave.plans.jobs import export_query, flatten_frame


def test_flatten_frame_names_lists_and_order(spark):
    df = spark.sql("SELECT 1 AS `z-id`, named_struct('a', 2, 'b', named_struct('c', 'x')) AS s, "
                   "array(1, 2) AS l, map('k', 1) AS m, named_struct() AS e")
    flat = flatten_frame(df)
    assert flat.columns == sorted(["z_id", "s_a", "s_b_c", "l", "m", "e"])
    row = flat.first().asDict()
    assert row == {"e": "{}", "l": "[1,2]", "m": '{"k":1}', "s_a": 2, "s_b_c": "x", "z_id": 1}


def test_export_query_with_parameters(spark, small):
    out = export_query(spark, "SELECT asset_key, naampad_parts FROM {a} WHERE naam = :n", {"n": "L1"},
                       a=q.load_assets(spark, small))
    assert out.columns == ["asset_key", "naampad_parts"]
    assert all(r.naampad_parts.startswith("[") for r in out.collect())
    default = q.export_query(spark, small)
    assert default.columns == sorted(default.columns)
