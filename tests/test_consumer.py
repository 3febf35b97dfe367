"""Health and reconciliation of the pairing consumer on made-up messages and write attempts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from vigil.plans.lifecycle_jobs import ingest_throughput
from vigil.streaming.metrics import consumer_health, reconcile_writes

MESSAGES = "msg_partition int, msg_offset long, msg_key string, msg_ts timestamp, headers string, value string"
WRITES = "id long, corr_id string, began_at timestamp, duration_ms long, status string"


def at(seconds):
    return dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def topic(spark, rows):
    return spark.createDataFrame([(0, i, "k", at(s), None, json.dumps({"headerInfo": {"corrId": c}})) for i, (c, s) in enumerate(rows)], MESSAGES)


@pytest.fixture(scope="module")
def consumer(spark):
    payments = topic(spark, [("A", 0), ("B", 1), ("C", 2), ("D", 400), ("E", 401), ("E", 700)])
    responses = topic(spark, [("A", 1), ("B", 4), ("C", 2), ("D", 401), ("X", 3)])
    writes = [("A", 1, 10, "success"), ("B", 2, 30, "error"), ("B", 3, None, "success"), ("B", 4, 150, "success"),
              ("C", 5, 20, "error"), ("X", 1200, 100, "success"), ("a", 1201, None, "error")]
    rows = [(i, c, at(s), ms, status) for i, (c, s, ms, status) in enumerate(writes)]
    return payments, responses, spark.createDataFrame(rows, WRITES)


def test_health_per_window(consumer):
    found = {r["window_start"].minute: tuple(r)[1:] for r in consumer_health(*consumer).collect()}
    assert found[0] == (5, 2, 40.0, 25.0, pytest.approx(132.0), pytest.approx(146.4), 100.0, pytest.approx(2800.0), "critical")
    assert found[5] == (0, 0, None, None, None, None, 50.0, 1000.0, "critical")
    assert found[20] == (2, 1, 50.0, 100.0, 100.0, 100.0, None, None, "critical")
    assert set(found) == {0, 5, 20}


def test_writes_that_do_not_fit_the_pairs(consumer):
    found = {r["corr_id"]: (r["outcome"], r["attempts"], r["successes"], r["first_began"]) for r in reconcile_writes(*consumer).collect()}
    begun = lambda s: at(s).replace(tzinfo=None)
    assert found == {"B": ("repeated", 3, 2, begun(2)), "C": ("failed", 1, 0, begun(5)), "D": ("missing", 0, 0, None),
                     "X": ("unpaired", 1, 1, begun(1200)), "a": ("unpaired", 1, 0, begun(1201))}


def test_throughput_counts_the_store(spark, tiny):
    row = ingest_throughput(spark, tiny, scale=0.001).head()
    assert row["records"] == row["accepted"] + row["rejected"] > 0 and row["stored_results"] == row["accepted"]
    assert row["scale"] == 0.001 and row["cores"] >= 1 and row["seconds"] > 0
    assert row["records_per_second"] == pytest.approx(row["records"] / row["seconds"])
