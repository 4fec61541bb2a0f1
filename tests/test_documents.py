import json
import re

import pyarrow as pa

from assetweave.functions import documents as D
from assetweave.functions.documents import (document_nodes, flatten_document, read_document,
                                            offending_keys)
from assetweave.functions.documents import assemble_nodes as _assemble
from assetweave.operators.assets import assets_from_documents, known_type_versions


def assemble_nodes(nodes):
    cols = {k: [n[k] for n in nodes] for k in ("kind", "value", "lp", "lq", "rp", "rq", "fp", "fq", "fi")}
    return _assemble([n["path"] for n in nodes], cols["kind"], cols["value"], cols["lp"], cols["lq"],
                     cols["rp"], cols["rq"], cols["fp"], cols["fq"], cols["fi"])


def test_top_level_keys_move_into_namespace_buckets():
    doc = {"@id": "x/1", "AIMDBStatus.isActief": True, "tz:Toezicht.toezichter": {"tz:DtcToezichter.id": "abc"},
           "tz:Toezicht.toezichtgroep": {"tz:DtcToezichtGroep.id": "g"}}
    out = read_document(json.dumps(doc))
    assert out == {"@id": "x/1", "AIMDBStatus_isActief": True,
                   "tz": {"Toezicht_toezichter": {"DtcToezichter_id": "abc"},
                          "Toezicht_toezichtgroep": {"DtcToezichtGroep_id": "g"}}}


def test_nested_keys_lose_prefix_inside_lists_and_later_duplicates_win():
    doc = {"bs:Bestek.koppeling": [{"bs:Dtc.status": "a", "x:Dtc.status": "b", "plain.key": 1}],
           "geo:Geometrie.log": [{"geo:DtcLog.geometrie": {"geo:DtuGeometrie.punt": "POINT (1 2)"}}]}
    out = read_document(json.dumps(doc))
    assert out["bs"]["Bestek_koppeling"] == [{"Dtc_status": "b", "plain_key": 1}]
    assert out["geo"]["Geometrie_log"][0] == {"DtcLog_geometrie": {"DtuGeometrie_punt": "POINT (1 2)"}}
    assert offending_keys(out) == []


def test_offending_keys_skip_top_level_at_keys():
    assert offending_keys({"@id": 1, "a.b": {"c:d": [{"e.f": 1}]}, "ok": {"@x.y": 2}}) == ["@x.y", "a.b", "c:d", "e.f"]


def _reduce(versions):
    """Reduce per path like the Spark job does, for one key."""
    by_path = {}
    for order, doc in versions:
        for path, kind, value, place in document_nodes(doc):
            first = (order[0], order[1], place)
            cur = by_path.get(path)
            reset = order if kind == "v" else None
            if cur is None:
                by_path[path] = {"path": path, "kind": kind, "value": value, "last": order,
                                 "reset": reset, "first": first}
                continue
            if order > cur["last"]:
                cur.update(kind=kind, value=value, last=order)
            if reset is not None and (cur["reset"] is None or reset > cur["reset"]):
                cur["reset"] = reset
            cur["first"] = min(cur["first"], first)
    out = []
    for n in by_path.values():
        out.append({"path": n["path"], "kind": n["kind"], "value": n["value"], "lp": n["last"][0], "lq": n["last"][1],
                    "rp": n["reset"][0] if n["reset"] else None, "rq": n["reset"][1] if n["reset"] else None,
                    "fp": n["first"][0], "fq": n["first"][1], "fi": n["first"][2]})
    return out


def test_assembly_merges_attributes_and_nested_objects():
    v1 = {"a": 1, "o": {"x": 1, "y": 2}, "keep": "old"}
    v2 = {"a": 2, "o": {"x": 3}}
    merged = json.loads(assemble_nodes(_reduce([((0, 1), v1), ((0, 2), v2)])))
    assert merged == {"a": 2, "o": {"x": 3, "y": 2}, "keep": "old"}


def test_assembly_value_replaces_object_and_object_replaces_value():
    v1 = {"o": {"x": 1, "y": 2}}
    v2 = {"o": 5}
    v3 = {"o": {"z": 9}}
    assert json.loads(assemble_nodes(_reduce([((0, 1), v1), ((0, 2), v2)]))) == {"o": 5}
    assert json.loads(assemble_nodes(_reduce([((0, 1), v1), ((0, 2), v2), ((1, 0), v3)]))) == {"o": {"z": 9}}
    # arrival order does not matter, only feed order
    assert json.loads(assemble_nodes(_reduce([((1, 0), v3), ((0, 1), v1), ((0, 2), v2)]))) == {"o": {"z": 9}}


def test_assembly_keeps_explicit_nulls_and_empty_objects():
    v1 = {"a": {"b": 1}, "n": 1}
    v2 = {"a": {}, "n": None}
    assert json.loads(assemble_nodes(_reduce([((0, 1), v1), ((0, 2), v2)]))) == {"a": {"b": 1}, "n": None}


def test_flatten_paths_values_and_duplicates():
    doc = {"@id": "k", "a": {"b-c": 1, "l": [1, {"x": 2}], "e": {}}, "a_b_c": "later", "t": True, "n": None,
           "_rev": "skip"}
    flat = {r["path"]: r["value"] for r in flatten_document(doc, "p")}
    assert flat == {"p__id": "k", "p_a_b_c": "later", "p_a_l": '[1,{"x":2}]', "p_a_e": "{}", "p_t": "true",
                    "p_n": None}


def test_versions_merge_alike_however_they_are_dealt_out(spark, monkeypatch):
    import random

    from assetweave.functions import documents as D
    from assetweave.operators.joins import feed_order
    from tests.brute import deep_merge

    rng = random.Random(8)
    values = [1, None, "x", {}, {"c": 1}, {"c": {"d": 2}}, {"e": [1]}, [{"f": 1}]]
    versions = [(rng.choice("abcdef"), page, rng.randrange(3), json.dumps({k: rng.choice(values) for k in rng.sample("pqrs", rng.randint(0, 4))}))
                for page in range(80)] + [("single", 1, 9, '{"z": {"y": 1}, "b": null}'), ("none", 1, 8, None)]
    expected = {"none": {}}
    for key, *_, body in sorted(versions, key=lambda v: v[1:3]):
        deep_merge(expected.setdefault(key, {}), json.loads(body or "{}"))
    frame = spark.createDataFrame(versions + versions[::5], "k string, page_no long, position int, body string")
    for rows in (3, D.MERGED_ROWS):
        monkeypatch.setattr(D, "MERGED_ROWS", rows)
        got = D.merge_versions(frame.repartition(4), "k", feed_order()).collect()
        assert {r.k: json.loads(r.doc or "{}") for r in got} == expected and len(got) == len(expected)


def test_no_more_rows_travel_than_versions(spark):
    from assetweave.functions import documents as D
    from assetweave.operators.joins import feed_order

    versions = [("often", page, 0, json.dumps({"a": page, "b": {"c": 1, "d": 2}})) for page in range(50)] + [(f"once {k}", k, 1, '{"a": 1, "b": 2}') for k in range(5)]
    frame = spark.createDataFrame(versions, "k string, page_no long, position int, body string").coalesce(1)
    parts = D.document_parts(frame, "k", feed_order())
    assert parts.count() == 6
    assert {r.k: r.body is None for r in D.reduce_parts(parts.union(parts), "k").collect()} == {"often": True} | {f"once {k}": False for k in range(5)}


def test_workers_get_documents_in_short_batches(spark):
    import pyarrow as pa

    from assetweave.session import apply_job_settings

    apply_job_settings(spark)
    sizes = spark.range(0, 3000, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([len(b)])], names=["n"]) for b in batches), "n long")
    assert [r.n for r in sizes.collect()] == [1000, 1000, 1000]


def test_versions_merged_one_after_the_other_give_the_document_of_their_nodes():
    bodies = ['{"a": 1, "ns:o.x": {"k": 1, "l": {"m": 2}}}', '{"b": null, "ns:o.x": {"l": {"n": [1]}, "j": "é"}, "a": 2}', '{"c": {}, "ns:p": 1.50}']
    rows = [(page, 0, body, None) for page, body in enumerate(bodies)]
    merged = D._merged_in_order(rows[::-1] + rows[:1])
    assert merged == D.merged_document(D.merged_part(rows))
    assert merged == '{"a":2,"ns":{"o_x":{"k":1,"l":{"m":2,"n":[1]},"j":"é"},"p":1.5},"b":null,"c":{}}'
    for replaced in ('{"a": {"x": 1}}', '{"ns": 1}'):  # an object meets another value, which takes the nodes
        more = [*rows, (9, 0, replaced, None)]
        assert D._merged_in_order(more) is None
        assert D._document(more) == D.merged_document(D.merged_part(more))


def test_a_key_with_very_many_versions_is_held_as_few_parts():
    versions = [("k", n, 0, json.dumps({"a": n, f"b{n % 7}": n}), None) for n in range(3 * D.MERGED_ROWS)]
    batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*versions)], names=["k", "page_no", "position", "body", "nodes"])
    (name, parts), = (group for groups in D._by_key(iter([batch])) for group in groups)
    assert name == "k" and len(parts) < 10
    assert D._document(parts) == D.merged_document(D.merged_part([row[1:] for row in versions]))


def test_bodies_and_documents_are_parsed_once_for_all_their_columns(spark):
    records = spark.createDataFrame([(1, 0, None, '{"@id": "x/1", "@type": "t"}')], "page_no long, position int, fetched_at timestamp, body string")
    types = spark.createDataFrame([("t", "12345678-9")], "uri string, uuid string")
    managers = spark.createDataFrame([("r", "87654321-9")], "referentie string, uuid string")
    documents = spark.createDataFrame([("1", '{"@type": "t"}')], "asset_key string, doc string")
    for frame, column in ((known_type_versions(records, types), "body"), (assets_from_documents(documents, types, managers), "doc")):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(rf", {column}#\d+, Some\(", plan)) == 1
        assert frame.count() == 1


def test_only_so_many_renamed_keys_are_remembered(monkeypatch):
    monkeypatch.setattr(D, "RENAMED_KEYS", 3)
    body = json.dumps({"a:Top.one": {f"b:Part.k{n}": n for n in range(10)}})
    assert D.read_document(body) == {"a": {"Top_one": {f"Part_k{n}": n for n in range(10)}}}
    assert len(D._inner_names) <= 3
