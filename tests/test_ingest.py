"""Ingest: reject causes on made-up envelopes, and the real batches against a plain-Python statement."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from vigil.operators import ingest as I
from vigil.operators.ingest import Ingest

import reference_ingest
from builders import MISSING, batches_df, envelope, hit, payment, response

LONG = "x" * 101

REJECTS = [
    (envelope(input_timestamp=None), "PARAM_NULL", "input_timestamp"),
    (envelope(output_timestamp=MISSING), "PARAM_NULL", "output_timestamp"),
    (envelope(input_json=None), "PARAM_NULL", "input_json"),
    (envelope(output_json=MISSING), "PARAM_NULL", "output_json"),
    (envelope(ts="2025-02-30T10:00:00.000"), "22007", None),
    (envelope(partition="p3"), "22P02", None),
    (envelope(offset="12.5"), "22P02", None),
    (envelope(out=response(drop_hits=True) | {"searchCheckResultKCKH": None}), "22023", None),
    (envelope(out=response(drop_hits=True) | {"searchCheckResultKCKH": {"listCode": "L1"}}), "22023", None),
    (envelope(inp=payment(amount="abc")), "22P02", None),
    (envelope(inp=payment(amount="")), "22P02", None),
    (envelope(inp=payment(amount="12,50")), "22P02", None),
    (envelope(out=response([hit(auto="maybe")])), "22P02", None),
    (envelope(out=response(corr_id="C" * 101), inp=payment(corr_id="C" * 101)), "22001", None),
    (envelope(inp=payment(payment_type="T" * 21)), "22001", None),
    (envelope(out=response(corr_id=None)), "23502", None),
    (envelope(inp=payment(payment_type=None)), "23502", None),
    (envelope(out=response([hit(exclusion={"phrasesToExclude": "just text"})])), "22023", None),
    (envelope(out=response([hit(matches=None) | {"match": None}])), "22023", None),
    (envelope(out=response([hit(matches={"algorithm": "exact"})])), "22023", None),
    (envelope(out=response([hit(matches=[{"algorithm": LONG}])])), "22001", None),
]

ACCEPTED = [
    envelope(),
    envelope(inp=payment(amount=None)),
    envelope(inp=payment(amount=" 40.50 ")),
    envelope(partition=MISSING, offset=None),
    envelope(out=response([hit(matches=None)])),
    envelope(out=response([hit(auto="true", group="none")])),
    envelope(out=response(drop_hits=True)),
    envelope(ts="2025-03-10T23:59:59.9996", out_ts="2025-03-10T23:59:59.9996"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    body = [env for env, _, _ in REJECTS] + ACCEPTED
    body = body[-len(ACCEPTED):][:1] + body
    batches = [
        (1, body),
        (2, None),
        (3, "[]"),
        (4, '{"not": "an array"}'),
        (5, '[{"input_timestamp": "2025-03-10T'),
        (6, [envelope(input_timestamp=None), envelope()]),
        (7, body[:2]),
        (7, body[:3]),
    ]
    return Ingest(batches_df(spark, batches))


def test_each_reject_cause(made_up):
    dead = {r["record_index"]: r for r in made_up.envelope_dead_letters.filter("batch_id = 1").collect()}
    for i, (_, code, field) in enumerate(REJECTS, start=2):
        assert dead[i]["error_code"] == code, (i, dead[i]["error_message"])
        if field:
            assert dead[i]["error_message"] == f"Parameter {field} is null"
    assert len(dead) == len(REJECTS)


def test_refused_batches_and_latest_copy(made_up):
    summary = {r["batch_id"]: r for r in made_up.summary.collect()}
    assert set(summary) == {1, 7}
    assert summary[7]["total_records"] == 3
    assert summary[1]["success_count"] == len(ACCEPTED) + 1
    assert summary[1]["error_ids"] == list(range(2, len(REJECTS) + 2))
    refused = {r["batch_id"] for r in made_up.dead_letters.filter("error_code = 'BATCH_INVALID'").collect()}
    assert refused == {2, 3, 4, 5, 6}



@pytest.mark.parametrize("broadcast_limit", [I.REPEATED_IDS_BROADCAST_ROWS, 0])
def test_latest_copy_per_batch_id(spark, monkeypatch, broadcast_limit):
    """The later copy wins, exact copies collapse, a tie on time keeps the greater body; both routes agree."""
    monkeypatch.setattr(I, "REPEATED_IDS_BROADCAST_ROWS", broadcast_limit)
    t0, t1 = dt.datetime(2025, 3, 10, 12), dt.datetime(2025, 3, 10, 13)
    rows = [(1, t0, "[1]"), (2, t0, "[2]"), (2, t1, "[22]"), (3, t0, "[3]"), (3, t0, "[3]"), (3, t0, "[3]"),
            (4, t0, "[4]"), (4, t0, "[9]"), (5, t1, "[5]"), (5, t0, "[55]"), (6, t0, None), (6, t1, None)]
    df = spark.createDataFrame(rows, "batch_id bigint, received_at timestamp, body string")
    got = I.latest_batches(df).collect()
    assert len(got) == 6
    assert {r["batch_id"]: (r["received_at"], r["body"]) for r in got} == {
        1: (t0, "[1]"), 2: (t1, "[22]"), 3: (t0, "[3]"), 4: (t0, "[9]"), 5: (t1, "[5]"), 6: (t1, None)}


def test_accepted_rows(made_up):
    res = {r["result_id"]: r for r in made_up.results.filter("batch_id = 1").collect()}
    base = len(REJECTS) + 1
    assert len(res) == len(ACCEPTED) + 1
    assert res[f"1:{base + 2}"]["amount"] is None
    assert res[f"1:{base + 3}"]["amount"] == "40.50"
    assert res[f"1:{base + 4}"]["input_kafka_partition"] == -1
    assert res[f"1:{base + 4}"]["input_kafka_offset"] == -1
    assert res[f"1:{base + 7}"]["resolution"] == "empty"
    late = res[f"1:{base + 8}"]
    assert str(late["date"]) == "2025-03-11" and late["output_timestamp"].microsecond == 0
    hits = made_up.hits.filter(F.col("result_id") == f"1:{base + 5}").collect()
    assert len(hits) == 1 and hits[0]["match_count"] == 0
    assert made_up.matches.filter(F.col("result_id") == f"1:{base + 5}").count() == 0


def test_dead_letter_correlation_fallback(made_up):
    dead = {r["record_index"]: r["corr_id"] for r in made_up.envelope_dead_letters.filter("batch_id = 1").collect()}
    missing_corr = next(i for i, (env, code, _) in enumerate(REJECTS, start=2)
                        if code == "23502" and env["output_json"]["headerInfo"]["corrId"] is None)
    assert dead[missing_corr] == f"record_{missing_corr}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batches_match_plain_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = duckdb.sql(f"SELECT batch_id, received_at, body FROM read_parquet('{folder}/screening_batches.parquet')"
                      ).fetchall()
    expected, rejected = reference_ingest.ingest(rows)
    ing = Ingest(spark.read.parquet(f"{folder}/screening_batches.parquet"))
    res = {r["result_id"]: r for r in ing.results.collect()}
    assert set(res) == set(expected)
    for rid, e in expected.items():
        r = res[rid]
        assert (r["resolution"], r["has_bypass"], r["list_codes"], r["date"]) == (
            e["resolution"], e["has_bypass"], e["list_codes"], e["date"]), rid
    dead = {f"{r['batch_id']}:{r['record_index']}": r["error_code"] for r in ing.envelope_dead_letters.collect()}
    assert dead == rejected
    hits = {}
    for r in ing.hits.collect():
        hits.setdefault(r["result_id"], {})[r["hit_index"]] = r["resolution"]
    for rid, e in expected.items():
        assert [hits.get(rid, {})[i] for i in range(len(e["hits"]))] == e["hits"], rid
    assert ing.matches.count() == sum(e["matches"] for e in expected.values())
