"""Truth tables of the hit and payment rules, on made-up responses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions import rules

from builders import hit, response

ONE_PHRASE = {"nameList": "LIST A", "phrasesToExclude": ["phrase one"]}


def evaluate(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, doc string")
    doc = J.parse(F.col("doc"))
    hits = rules.hit_structs(doc)
    out = df.select("i", hits.alias("hits")).select(
        "i", "hits", rules.payment_resolution(F.col("hits")).alias("resolution"),
        rules.bypass_flag(F.col("hits")).alias("has_bypass"), rules.list_codes(F.col("hits")).alias("codes"))
    return {r["i"]: r for r in out.collect()}


HIT_CASES = [
    (hit(group="part", auto=False), "allow", False),
    (hit(group="part", auto=True), "allow", False),
    (hit(group="full", auto=False), "review", False),
    (hit(group="none", auto=False), "review", False),
    (hit(group="full", auto=True), "allow", False),
    (hit(group="none", auto=True), "allow", False),
    (hit(group="none", auto=False, exclusion=ONE_PHRASE), "allow", True),
    (hit(group="full", auto=False, exclusion=ONE_PHRASE), "allow", True),
    (hit(group="none", auto=False, exclusion={"comment": "x"}), "allow", False),
    (hit(group="none", auto=False, exclusion={"nameList": "A", "phrasesToExclude": []}), "allow", False),
    (hit(group="none", auto=False, exclusion={}), "review", False),
    (hit(group=None, auto=None), "review", False),
    (hit(group="", auto=False), "unknown", False),
    (hit(group="other", auto=True), "unknown", False),
    (hit(group="NONE", auto=False), "unknown", False),
    (hit(group="none", auto="true"), "allow", False),
    (hit(group="none", auto=False, bypass="RULE_1"), "review", False),
]


@pytest.mark.parametrize("case", range(len(HIT_CASES)))
def test_hit_rule(spark, case):
    h, resolution, has_exclusion = HIT_CASES[case]
    import json
    row = evaluate(spark, [json.dumps(response([h]))])[0]
    assert row["hits"][0]["resolution"] == resolution
    assert row["hits"][0]["has_exclusion"] == has_exclusion


def test_exclusion_fields(spark):
    import json
    two = {"nameList": "LIST B", "phrasesToExclude": ["first", "second"]}
    docs = [json.dumps(response([hit(exclusion=two), hit(exclusion={"nameList": None, "phrasesToExclude": ["x"]}),
                                 hit()]))]
    hits = evaluate(spark, docs)[0]["hits"]
    assert hits[0]["exclusion_phrase"] == "first; second"
    assert hits[0]["exclusion_name_list"] == '"LIST B"'
    assert hits[1]["exclusion_name_list"] == "null"
    assert hits[2]["exclusion_phrase"] == "" and hits[2]["exclusion_name_list"] == ""


PAYMENT_CASES = [
    (response(drop_hits=True), "empty", "empty", []),
    (response([]), "empty", "empty", []),
    (response([hit(group="part")]), "allow", "no", ["L1"]),
    (response([hit(group="part"), hit(group="none", list_code="L2")]), "review", "no", ["L1", "L2"]),
    (response([hit(group="part"), hit(group="other")]), "allow", "no", ["L1"]),
    (response([hit(group="other")]), "empty", "no", ["L1"]),
    (response([hit(bypass="RULE_1"), hit(bypass="RULE_2", list_code="L0")]), "bypass", "yes", ["L0", "L1"]),
    (response([hit(bypass="RULE_1"), hit(group="none")]), "review", "yes", ["L1"]),
    (response([hit(bypass="RULE_1"), hit(group="part")]), "allow", "yes", ["L1"]),
    (response([hit(group="none", bypass=" ")]), "bypass", "yes", ["L1"]),
    (response([hit(group="none", bypass="")]), "review", "no", ["L1"]),
    (response([hit(list_code=" L1"), hit(list_code="L1"), hit(list_code=None)]), "review", "no", [" L1", "L1"]),
]


def test_payment_rule(spark):
    import json
    rows = evaluate(spark, [json.dumps(doc) for doc, *_ in PAYMENT_CASES])
    for i, (_, resolution, has_bypass, codes) in enumerate(PAYMENT_CASES):
        assert rows[i]["resolution"] == resolution, i
        assert rows[i]["has_bypass"] == has_bypass, i
        assert rows[i]["codes"] == codes, i


def test_space_bypass_is_not_a_hit_bypass(spark):
    import json
    h = evaluate(spark, [json.dumps(response([hit(bypass=" ")]))])[0]["hits"][0]
    assert h["bypass_name"] is None and h["is_bypass"] == "no" and h["bypassed"]


def test_hits_not_an_array(spark):
    import json
    docs = [json.dumps({"searchCheckResultKCKH": None}), json.dumps({"searchCheckResultKCKH": {"a": 1}})]
    rows = evaluate(spark, docs)
    assert rows[0]["resolution"] is None and rows[1]["resolution"] is None
