"""Stored facts: one batch ingested again replaces its own rows and no others."""

from __future__ import annotations

import pytest

from builders import batches_df, envelope, hit, response
from vigil.operators.facts import Facts, current_rows, read_facts, read_or_empty, replace_days, write_facts
from vigil.plans.lifecycle_jobs import ingest_batches


def _stored(spark, out):
    facts = read_facts(spark, f"{out}/facts")
    rows = {name: sorted((r["result_id"], str(r["date"])) for r in df.collect()) for name, df in facts.tables().items()}
    rows["dead_letters"] = sorted((r["batch_id"], r["record_index"]) for r in current_rows(spark, f"{out}/facts", "dead_letters").collect())
    return rows


def test_ingesting_one_batch_again_leaves_the_others(spark, tmp_path):
    out = str(tmp_path)
    # Made-up batches: 1 spans two days and has a reject; 2 shares its first day and has a reject too.
    one_hit, bad = response([hit()]), envelope(input_timestamp="never")
    next_day = envelope(one_hit, out_ts="2025-03-11T10:00:01.000")
    ingest_batches(batches_df(spark, [(1, [envelope(one_hit), next_day, bad]), (2, [envelope(one_hit), bad])]), out)
    day, later = "2025-03-10", "2025-03-11"
    before = _stored(spark, out)
    assert before["results"] == [("1:1", day), ("1:2", later), ("2:1", day)]
    assert before["dead_letters"] == [(1, 3), (2, 2)]

    summary = ingest_batches(batches_df(spark, [(1, [envelope()])]), out)
    assert [tuple(r)[:4] for r in summary.select("batch_id", "total_records", "success_count", "error_count").collect()] == [(1, 1, 1, 0)]
    after = _stored(spark, out)
    assert after["results"] == [("1:1", day), ("2:1", day)]
    assert after["hits"] == after["matches"] == [("2:1", day)]
    assert after["dead_letters"] == [(2, 2)]


def test_rows_of_an_unfinished_load_are_not_seen(spark, tmp_path):
    out = str(tmp_path)
    ingest_batches(batches_df(spark, [(1, [envelope(response([hit()]))])]), out)
    before = _stored(spark, out)
    write_facts(read_facts(spark, f"{out}/facts").in_load(1), f"{out}/facts")
    assert _stored(spark, out) == before


def test_only_a_missing_table_counts_as_nothing_stored(spark, tmp_path):
    assert read_or_empty(spark, f"{tmp_path}/absent", "id long").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        read_or_empty(spark, f"{tmp_path}/broken", "id long").count()


def test_replaced_days_leave_the_others_and_later_loads(spark, tmp_path):
    out = str(tmp_path)
    one_hit = response([hit()])
    late = envelope(one_hit, out_ts="2025-03-11T10:00:01.000")
    # Made-up batches: day 10 keeps one of its two results, day 11 is left as it is, day 12 goes whole.
    ingest_batches(batches_df(spark, [(1, [envelope(one_hit), late, envelope(one_hit, out_ts="2025-03-12T10:00:01.000")]),
                                      (2, [envelope(one_hit)])]), out)
    stored = read_facts(spark, f"{out}/facts")
    kept = Facts(*(df.filter("date = '2025-03-10' and batch_id = 2") for df in (stored.results, stored.hits, stored.matches)))
    days = spark.sql("select explode(array(date'2025-03-10', date'2025-03-12')) as date")
    files = set((tmp_path / "facts" / "results" / "date=2025-03-11").rglob("*.parquet"))
    replace_days(kept, days, f"{out}/facts")
    rows = _stored(spark, out)
    assert rows["results"] == rows["hits"] == rows["matches"] == [("1:2", "2025-03-11"), ("2:1", "2025-03-10")]
    assert set((tmp_path / "facts" / "results" / "date=2025-03-11").rglob("*.parquet")) == files

    ingest_batches(batches_df(spark, [(2, [envelope(), envelope()])]), out)
    assert _stored(spark, out)["results"] == [("1:2", "2025-03-11"), ("2:1", "2025-03-10"), ("2:2", "2025-03-10")]
