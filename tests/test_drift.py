"""Field reports on documents made up for the tests."""

import datetime as dt

from matchlake.operators.drift import document_fields, schema_drift


def test_document_fields():
    text = '{"a": [1, {"b": null}, 2.5], "\\u00e9.x": true, "a": [[], "s"]}'
    assert document_fields(text) == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "array"), ("$.a[]", "string"), ("$.\u00e9.x", "boolean")}
    assert document_fields("9" * 5000) == {("$", "number")}
    for broken in (None, "", "{} x", "NaN", "{'a': 1}", '{"a": 1,}'):
        assert document_fields(broken) == set()


def test_schema_drift(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1, hour)

    rows = [("m", '{"n": 1}', at(3)), ("m", '{"n": "1"}', at(5)), ("m", '{"n": 2, "o": null}', at(1)), ("m", "{", at(0)), ("p", "[]", at(9))]
    found = {tuple(r)[:3]: (r.documents, r.first_seen.hour, r.last_seen.hour)
             for r in schema_drift(spark.createDataFrame(rows, "kind string, text string, seen_at timestamp").repartition(3)).collect()}
    assert found == {
        ("m", "$", "object"): (3, 1, 5), ("m", "$.n", "number"): (2, 1, 3), ("m", "$.n", "string"): (1, 5, 5),
        ("m", "$.o", "null"): (1, 1, 1), ("p", "$", "array"): (1, 9, 9)}
