"""Profile of document fields, and copies of messages without personal data."""

from __future__ import annotations

import datetime as dt
import json
from vigil.operators.documents import mask_document, profile_documents

TOPIC = "msg_partition int, msg_offset bigint, msg_key string, msg_ts timestamp, headers string, value string"


def _messages(spark, values, key=None):
    return spark.createDataFrame([(0, i, key, dt.datetime(2025, 3, 1, 0, 0, i), None, v) for i, v in enumerate(values)], TOPIC)


def test_profile_counts_messages_and_occurrences(spark):
    values = ['{"a": [{"b": "x"}, {"b": "\U0001f600yz"}, {"b": 1}], "a.c": null}', '{"a": "1", "a": true, "é": 1.50}', "[", "NaN", "[" * 100_000]
    messages = _messages(spark, values)
    rows = {(r["path"], r["type"]): tuple(r)[2:5] + (r["first_seen"].second, r["last_seen"].second)
            for r in profile_documents(messages.union(messages)).collect()}
    assert rows == {
        ("$", "object"): (2, 2, None, 0, 1), ("$", "invalid"): (3, 3, None, 2, 4),
        ("$.a", "array"): (1, 1, None, 0, 0), ("$.a[]", "object"): (1, 3, None, 0, 0),
        ("$.a[].b", "string"): (1, 2, 3, 0, 0), ("$.a[].b", "number"): (1, 1, None, 0, 0),
        ("$.a.c", "null"): (1, 1, None, 0, 0), ("$.a", "boolean"): (1, 1, None, 1, 1), ("$.é", "number"): (1, 1, None, 1, 1)}
    assert profile_documents(messages.limit(0)).collect() == []


def test_mask_replaces_personal_texts_only():
    # Made-up names and numbers.
    text = '{"payerName": "Ann", "x": {"phrasesToExclude": ["Ann", "", "ann", 5], "n": 12345678901234567890.10, "name": "Ann"}, "clientId": null}'
    masked = mask_document(text, "s")
    doc = json.loads(masked)
    phrases = doc["x"]["phrasesToExclude"]
    assert doc["payerName"] == phrases[0] != "Ann" and phrases[1] == "" and phrases[3] == 5
    assert phrases[2] not in ("ann", phrases[0])
    assert "12345678901234567890.10" in masked and doc["x"]["name"] == "Ann" and doc["clientId"] is None
    assert mask_document(text, "s") == masked != mask_document(text, "other")
    assert mask_document("{", "s") == mask_document(None, "s") == ""
    assert json.loads(mask_document('{"a": "\\ud800"}', "s")) == {"a": "\ud800"}
