KEY = "0f8fad5b-d9cb-469f-a165-70867728950e"


def test_malformed_body_fails_the_load(spark):
    import pytest

    from assetweave.operators.assets import load_assets

    # made-up feed row with a truncated JSON body of a known type
    feed = spark.createDataFrame([(0, 0, None, '{"@id": "https://x/assets/' + KEY + '", "@type": "https://x/ns/a#T", "a": ')],
                                 "page_no long, position int, fetched_at timestamp, body string")
    types = spark.createDataFrame([("11111111-2222-3333-4444-555555555555", "https://x/ns/a#T")], "uuid string, uri string")
    managers = spark.createDataFrame([], "uuid string, referentie string")
    with pytest.raises(Exception):
        load_assets(feed, types, managers).collect()
