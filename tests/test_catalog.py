"""Catalog responses: search walks, detail documents, policy terms and rules."""

from __future__ import annotations

import datetime as dt
import json

from govflow.operators import catalog, policy

T0 = dt.datetime(2026, 3, 1)
RESP_SCHEMA = ("response_id long, request_kind string, request_key string, catalog_name string, page_offset long, "
               "page_limit int, http_status int, fetched_at timestamp_ntz, body string")


def page(rid, key, offset, n, status=200, kind="table_search_full", limit=2):
    body = json.dumps({"entities": [{"guid": f"{key}-{offset + i}", "displayText": f"t{offset + i}"}
                                    for i in range(n)]}) if status == 200 else '{"errorCode": "E", "errorMessage": "x"}'
    return (rid, kind, key, "cat", offset, limit, status, T0, body)


def test_search_walk_stops_at_short_or_bad_pages(spark):
    rows = [page(1, "a", 0, 2), page(2, "a", 2, 1), page(3, "a", 4, 2),          # ends after the short page
            page(4, "b", 0, 2), page(5, "b", 2, 0, status=500), page(6, "b", 4, 1),  # bad page: incomplete
            page(7, "c", 0, 2), page(8, "c", 4, 1),                                # missing offset 2
            (9, "table_search_full", "d", "cat", 0, 2, 200, T0, "{}")]              # no entities: empty last page
    ents = catalog.search_entities(spark.createDataFrame(rows, RESP_SCHEMA))
    got = {}
    for r in ents.collect():
        got.setdefault(r.request_key, []).append((r.position, r.complete))
    assert sorted(got["a"]) == [(0, True), (1, True), (2, True)]
    assert sorted(got["b"]) == [(0, False), (1, False)]
    assert sorted(got["c"]) == [(0, False), (1, False)]
    assert "d" not in got
    walk = {r.request_key: r.complete for r in catalog.search_walk(catalog.search_pages(
        spark.createDataFrame(rows, RESP_SCHEMA))).collect()}
    assert walk == {"a": True, "b": False, "c": False, "d": True}


def detail(rid, kind, guid, entity, status=200, fetched=T0):
    body = json.dumps({"entity": entity}) if status == 200 else '{"errorCode": "404", "errorMessage": "gone"}'
    return (rid, kind, guid, None, None, None, status, fetched, body)


def test_policy_terms_and_rules(spark):
    # Made-up catalog documents for the test.
    attrs_two = json.dumps([{"name": "Element Id", "values": [{"value": "11"}]},
                            {"name": " element\tid ", "values": [{"value": "22"}]}])
    rows = [
        (1, "category_search", "cs", None, 0, 25, 200, T0,
         json.dumps({"entities": [{"guid": "c1", "displayText": "Policy Terms"},
                                  {"displayText": "Policy Terms"}, {"guid": "c2", "displayText": "policy terms"}]})),
        detail(2, "category", "c1", {"relationshipAttributes": {"terms": [{"guid": "t1"}, {"guid": ""},
                                                                           {"guid": "t2"}, {"guid": "t3"}]}}),
        detail(3, "term", "t1", {"attributes": {"name": "n1", "customAttributes": attrs_two},
                                 "relationshipAttributes": {"classifications": [{"displayText": "PII"},
                                                                                {"displayText": ""}],
                                                            "dataProtectionRules": [{"guid": "r2"}, {"guid": "rx"},
                                                                                    {"guid": "r1"}]}}),
        detail(4, "term", "t2", {"attributes": {"name": "n2", "customAttributes": '[{"name": "element id"'},
                                 "relationshipAttributes": {}}),
        detail(5, "term", "t3", None, status=404),
        detail(6, "rule", "r1", {"attributes": {"trigger": "a", "name": None, "action": "c"}}),
        detail(7, "rule", "r2", {"attributes": {"trigger": "x", "name": "y", "action": "z"}}),
    ]
    resp = spark.createDataFrame(rows, RESP_SCHEMA)
    search = catalog.search_entities(resp)
    details = catalog.detail_entities(resp)
    cats = policy.select_categories(search)
    assert sorted((r.position, r.ok) for r in cats.collect()) == [(0, True), (1, False)]
    terms = policy.expand_terms(cats, details)
    assert sorted((r.position, r.term_guid) for r in terms.collect()) == [(0, "t1"), (2, "t2"), (3, "t3")]
    pts = policy.extract_policy_terms(terms, details)
    (t1,) = pts.collect()
    assert (t1.guid, t1.policy_term_id, t1.classifications, t1.rule_guids) == ("t1", "22", "PII", ["r2", "rx", "r1"])
    assert sorted(r.guid for r in policy.term_errors(terms, details).collect()) == ["t2", "t3"]
    (ruled,) = policy.attach_rules(pts, details).collect()
    assert ruled.data_protection_rule == "x~y~z|a~~c"


def test_texts_that_look_like_empty_values_are_kept(spark):
    entity = '{"a": {"text": "0", "word": "false", "none": "null", "zero": 0, "no": false, "list": [], "blank": "", "gone": null}}'
    names = ["text", "word", "none", "zero", "no", "list", "blank", "gone"]
    row = catalog.project_fields(spark.createDataFrame([(entity,)], "entity string"), [f"a.{n}" for n in names]).first()
    assert [row[n] for n in names] == ["0", "false", "null", "", "", "", "", ""]
    assert row.missing_fields == names[3:]
