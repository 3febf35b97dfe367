"""Retention and report runs: no orphan rows, exact deletions, errors that do not stop other runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.operators import lifecycle as L
from vigil.operators import materialize as M
from vigil.operators.facts import Facts
from vigil.operators.ingest import Ingest
from vigil.plans import lifecycle_jobs
from vigil.sources.tables import read_table


@pytest.fixture(scope="module")
def facts(spark, small):
    ing = Ingest(spark.read.parquet(f"{small}/screening_batches.parquet"))
    return Facts(ing.results.persist(), ing.hits.persist(), ing.matches.persist())


def test_purge_removes_empty_payments_and_their_children(facts):
    as_of = dt.datetime(2025, 3, 31)
    report, kept = L.purge_empty(facts, as_of, 14)
    cutoff = dt.date(2025, 3, 17)
    res = facts.results.select("result_id", "date", "resolution").collect()
    doomed = {r["result_id"] for r in res if r["date"] < cutoff and r["resolution"] == "empty"}
    kept_ids = {r["result_id"] for r in kept.results.select("result_id").collect()}
    assert kept_ids == {r["result_id"] for r in res} - doomed
    for table in (kept.hits, kept.matches):
        orphans = table.join(kept.results, ["result_id", "date"], "left_anti").count()
        assert orphans == 0
    per_day = {}
    for r in res:
        if r["date"] < cutoff:
            d = per_day.setdefault(r["date"], [0, 0])
            d[0] += 1
            d[1] += r["result_id"] in doomed
    expected = {day: (n == e, 0 if n == e else e) for day, (n, e) in per_day.items() if e}
    got = {r["date"]: (r["whole_day"], r["deleted_rows"]) for r in report.collect()}
    assert got == expected
    assert all(r["date"] >= cutoff or r["resolution"] != "empty" for r in kept.results.collect())


def test_expire_days_lists_and_drops_old_days(facts):
    report, kept = L.expire_days(facts, dt.datetime(2025, 3, 31), 20)
    rows = report.collect()
    assert rows and all(r["date"] < dt.date(2025, 3, 11) for r in rows)
    assert [r["table_name"] for r in rows] == sorted((r["table_name"] for r in rows),
                                                     key=["matches", "hits", "results"].index)
    assert kept.results.filter(F.col("date") < dt.date(2025, 3, 11)).count() == 0
    removed = sum(r["row_count"] for r in rows if r["table_name"] == "results")
    assert kept.results.count() + removed == facts.results.count()
    none, _ = L.expire_days(facts, dt.datetime(2025, 3, 31), 365)
    assert none.count() == 0


def _runs(spark, rows):
    schema = ("id long, report_type_id int, initiator string, created_datetime timestamp, start_date date, "
              "end_date date, parameters string")
    return spark.createDataFrame(rows, schema)


def test_runs_in_one_pass_with_errors_isolated(spark, facts, small):
    types = spark.read.parquet(f"{small}/report_types.parquet")
    code_to_id = {r["code"]: r["id"] for r in types.collect()}
    t = dt.datetime(2025, 3, 31, 1, 30)
    runs = _runs(spark, [
        (1, code_to_id["totals"], "system", t, dt.date(2025, 3, 10), dt.date(2025, 3, 11), None),
        (2, code_to_id["totals"], "user", t, dt.date(2025, 3, 10), dt.date(2025, 3, 5), None),
        (3, code_to_id["totals"], "system", t, dt.date(2024, 1, 1), None, None),
        (4, code_to_id["list_totals"], "system", t, dt.date(2025, 3, 1), dt.date(2025, 3, 31), None),
        (5, code_to_id["figurants"], "user", t, dt.date(2025, 3, 1), dt.date(2025, 3, 31), '{"list_codes": []}'),
        (6, code_to_id["figurants"], "user", t, dt.date(2025, 3, 1), dt.date(2025, 3, 31), '{"list_codes": ["4201"]}'),
    ])
    requests = M.requests_of(runs, types, t)
    rows = {code: M.report_rows(code, requests, facts.results, facts.hits, facts.matches)
            for code in ("totals", "list_totals", "figurants")}
    totals = {r["run_id"]: r for r in rows["totals"].collect()}
    assert set(totals) == {1, 3}
    assert totals[3]["total"] == 0
    day = facts.results.filter(F.col("date") == dt.date(2025, 3, 10))
    assert totals[1]["total"] == day.count()
    req = {r["run_id"]: r for r in requests.collect()}
    assert not req[2]["valid"] and req[1]["ttl"] is not None
    assert req[1]["remove_date"] == dt.date(2025, 3, 31) + dt.timedelta(days=req[1]["ttl"])
    subjects = rows["figurants"].groupBy("run_id").count().collect()
    counts = {r["run_id"]: r["count"] for r in subjects}
    only = rows["figurants"].filter("run_id = 6").select("list_code").distinct().collect()
    assert [r["list_code"] for r in only] in ([], ["4201"])
    assert counts[5] >= counts.get(6, 0)
    lists = rows["list_totals"].filter("run_id = 4").count()
    assert lists == facts.hits.select("list_code").distinct().count()


def test_expired_reports_take_their_rows_and_files_along(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(lifecycle_jobs, "new_run_dir", lambda *_: str(tmp_path))
    removed = lifecycle_jobs.expire_old_reports(spark, small, as_of="2025-06-30").head()[0]
    runs = {r.id for r in read_table(spark, small, "report_runs").collect()}
    kept = {r.id for r in spark.read.parquet(f"{tmp_path}/runs").collect()}
    assert removed == len(runs - kept) > 0
    for name in ("stored_list_totals", "report_files"):
        before = [r.id for r in read_table(spark, small, name).collect() if r.run_id not in runs - kept]
        assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/{name}").collect()) == sorted(before)
        assert len(before) < read_table(spark, small, name).count()
