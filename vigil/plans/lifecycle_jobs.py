"""Named jobs that write: ingest, replay, reclassification, report runs and retention.

Every job writes into a fresh folder under the session's shared folder and
returns DataFrames read back from what it wrote, so collecting the result
does not redo the work.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions import rules
from vigil.functions.periods import period_filter, to_date
from vigil.operators import arrivals as A
from vigil.operators import ingest as I
from vigil.operators import history as H
from vigil.operators import lifecycle as L
from vigil.operators import materialize as M
from vigil.operators import nights as N
from vigil.operators.facts import (
    Facts, current_rows, finish_load, new_load_id, read_facts, replace_days, rewrite_days, write_dead_letters, write_facts,
)
from vigil.operators.report_store import ReportStore, keep_up, refresh_list_totals, write_run_files
from vigil.plans.common import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_LAST_DAY, DEFAULT_START, ingest
from vigil.session import new_run_dir
from vigil.sources import tables


def ingest_batches(batches: DataFrame, out_dir: str) -> DataFrame:
    """Ingest batches into the tables under out_dir, as one load; returns the summary of these batches.

    Rows of a batch stored earlier are replaced, those of other batches stay as they are.
    The matches are written first, which fills the cache of checked
    envelopes. The hits, the dead letters and the batch summary then read
    that cache as concurrent Spark jobs, and the results are written last,
    so each fact table is complete before the table that refers to it.
    """
    ing, load_id = I.Ingest(batches).persist(), new_load_id()
    facts, summary = f"{out_dir}/facts", f"{out_dir}/batch_summary/load_id={load_id}"
    staged = Facts(ing.results, ing.hits, ing.matches).in_load(load_id)
    try:
        write_facts(staged, facts, tables=("matches",))
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [
                pool.submit(write_facts, staged, facts, tables=("hits",)),
                pool.submit(write_dead_letters, ing.dead_letters, facts, "load_id", load_id),
                pool.submit(lambda: ing.summary.write.mode("overwrite").parquet(summary)),
            ]
            for job in jobs:
                job.result()
        write_facts(staged, facts, tables=("results",))
        finish_load(batches, facts, load_id)
    finally:
        ing.unpersist()
    return batches.sparkSession.read.parquet(summary)


def ingest_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Ingest every batch under root into out_dir."""
    return ingest_batches(tables.screening_batches(spark, root), out_dir)


def batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all batches; per valid batch, the record counts and rejected indexes."""
    return ingest_to(spark, root, new_run_dir(spark, "batch-ingest")).orderBy("batch_id")


def ingest_throughput(spark: SparkSession, root: str, scale: float | None = None, cores: int | None = None) -> DataFrame:
    """Records per second of an ingest of all batches into an empty store, with counts read from that store.

    `scale` only labels the row; `cores` is how many the session has, unless given.
    """
    out_dir, begun = new_run_dir(spark, "throughput"), time.monotonic()
    summary = ingest_to(spark, root, out_dir)
    seconds = time.monotonic() - begun
    facts = read_facts(spark, f"{out_dir}/facts")
    count = F.count(F.lit(1)).cast("bigint")
    refused = current_rows(spark, f"{out_dir}/facts", "dead_letters").filter(F.col("error_code") == I.BATCH_INVALID)
    parts = [summary.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
        ("total_records", "records"), ("success_count", "accepted"), ("error_count", "rejected")))),
        refused.agg(F.countDistinct("batch_id").alias("refused_batches")),
        *(df.agg(count.alias(f"stored_{name}")) for name, df in facts.tables().items())]
    # Every part is a single row.
    row = reduce(DataFrame.crossJoin, parts)
    return row.select(F.lit(scale).cast("double").alias("scale"), F.lit(cores or spark.sparkContext.defaultParallelism).cast("int").alias("cores"),
                      "*", F.lit(seconds).alias("seconds"), (F.col("records") / F.lit(seconds)).alias("records_per_second"))


def append_batches(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all batches in order of arrival; per arrival, the results it removed and added."""
    return A.append_batches(tables.screening_batches(spark, root), f"{new_run_dir(spark, 'append')}/facts")


def replay_nights(spark: SparkSession, root: str, first=DEFAULT_START + dt.timedelta(days=1), last=DEFAULT_END) -> DataFrame:
    """Per night of a month: results ingested, reported for the day before, purged and left."""
    return N.replay_nights(ingest(spark, root).results, to_date(first), to_date(last)).orderBy("night")


def select_for_replay(spark: SparkSession, root: str, partition: int | None = None, lo: int | None = None,
                      hi: int | None = None) -> DataFrame:
    """Dead letters with a known position, by input partition and inclusive offset range (any when not given)."""
    placed = F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()
    return _dead_letters(spark, root, partition, lo, hi).filter(placed)


def _dead_letters(spark: SparkSession, root: str, partition: int | None, lo: int | None, hi: int | None) -> DataFrame:
    """Dead letters in the range given; all of them, also those without a position, when none is."""
    dead = ingest(spark, root).envelope_dead_letters
    cond = F.lit(True)
    if partition is not None:
        cond = cond & (F.col("kafka_partition") == partition)
    if lo is not None:
        cond = cond & (F.col("kafka_offset") >= lo)
    if hi is not None:
        cond = cond & (F.col("kafka_offset") <= hi)
    return dead.filter(cond).select("batch_id", "record_index", "kafka_partition", "kafka_offset", "error_code",
                                    "corr_id", "input_timestamp_text", "output_timestamp_text", "input_json",
                                    "output_json", "raw_partition", "raw_offset", "input_kafka_headers",
                                    "output_kafka_headers", "received_at")


def replay(dead: DataFrame, replay_batch: int) -> DataFrame:
    """Dead letters back in envelope form, re-checked; result ids are 'r:<batch>:<index>'."""
    env = dead.select(
        "batch_id", "record_index",
        F.concat_ws(":", F.lit("r"), F.col("batch_id").cast("string"), F.col("record_index").cast("string"))
        .alias("result_key"),
        "received_at", "input_timestamp_text", "output_timestamp_text", "input_json", "output_json",
        F.col("kafka_partition").alias("input_kafka_partition"), "raw_partition",
        F.col("kafka_offset").alias("input_kafka_offset"), "raw_offset", "input_kafka_headers",
        "output_kafka_headers")
    return I.check(env).withColumn("replay_batch", F.lit(replay_batch).cast("bigint"))


def dead_letter_replay(spark: SparkSession, root: str, partition: int | None = None, lo: int | None = None,
                       hi: int | None = None) -> DataFrame:
    """Re-check selected dead letters (all when no range is given); accepted ones get facts under a new replay batch."""
    out_dir = new_run_dir(spark, "replay")
    ingest_to(spark, root, out_dir)
    selected = _dead_letters(spark, root, partition, lo, hi)
    # Replay batches count down from -2, so that a later replay keeps the facts of an earlier one.
    lowest = current_rows(spark, f"{out_dir}/facts", "results").agg(F.min("batch_id")).head()[0]
    replay_batch = min(-1, lowest if lowest is not None else 0) - 1
    checked = replay(selected, replay_batch)
    acc = I.accepted(checked).withColumn("batch_id", F.lit(replay_batch).cast("bigint"))
    load_id = new_load_id()
    write_facts(Facts(I.results_of(acc), I.hits_of(acc), I.matches_of(acc)).in_load(load_id), f"{out_dir}/facts")
    finish_load(spark.range(1).select(F.lit(replay_batch).cast("bigint").alias("batch_id")), f"{out_dir}/facts", load_id)
    outcome = checked.select("batch_id", "record_index", F.col("error_code").isNull().alias("accepted"),
                             "error_code")
    outcome.write.mode("overwrite").parquet(f"{out_dir}/replay_outcome")
    outcome = spark.read.parquet(f"{out_dir}/replay_outcome")
    remaining = current_rows(spark, f"{out_dir}/facts", "dead_letters").join(
        outcome.filter("accepted").select("batch_id", "record_index"), ["batch_id", "record_index"], "left_anti")
    remaining.write.mode("overwrite").parquet(f"{out_dir}/dead_letters_after_replay")
    return outcome.orderBy("batch_id", "record_index")


def reclassify_results(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Recompute stored payment resolutions from the raw responses and rewrite the changed days."""
    out_dir = new_run_dir(spark, "reclassify")
    ingest_to(spark, root, out_dir)
    results = current_rows(spark, f"{out_dir}/facts", "results")
    if start is not None:
        results = results.filter(period_filter(F.col("date"), start, end))
    fresh = rules.payment_resolution(rules.hit_structs(J.parse(F.col("output_json"))))
    marked = results.withColumn("new_resolution", fresh).withColumn(
        "changed", ~F.col("new_resolution").eqNullSafe(F.col("resolution")))
    changed_days = marked.filter("changed").select("date").distinct()
    rewritten = marked.join(changed_days, "date", "left_semi").withColumn("resolution", F.col("new_resolution")).drop(
        "new_resolution", "changed")
    report = marked.select("result_id", "date", F.col("new_resolution").alias("resolution"), "changed")
    report = report.checkpoint(eager=True)
    rewrite_days(rewritten, f"{out_dir}/facts/results")
    return report.orderBy("result_id")


def daily_inventory(spark: SparkSession, root: str, as_of=DEFAULT_LAST_DAY + dt.timedelta(days=1),
                    days: int = 365) -> DataFrame:
    """Rows per fact table and day, with retention status."""
    ing = ingest(spark, root)
    return L.daily_inventory(Facts(ing.results, ing.hits, ing.matches), as_of, days)


def _replace_days(report: DataFrame, kept: Facts, root: str) -> None:
    """Store what is kept of the days in the report; all other days stay as they are."""
    days = report.select("date").distinct()
    replace_days(Facts(*(df.join(days, "date", "left_semi") for df in (kept.results, kept.hits, kept.matches))), days, root)


def purge_empty_results(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Remove empty payments before the cutoff with their hits and matches; report per day."""
    out_dir = new_run_dir(spark, "purge")
    ingest_to(spark, root, out_dir)
    report, kept = L.purge_empty(read_facts(spark, f"{out_dir}/facts"), as_of, days)
    report.write.mode("overwrite").parquet(f"{out_dir}/purge_report")
    report = spark.read.parquet(f"{out_dir}/purge_report")
    _replace_days(report, kept, f"{out_dir}/facts")
    return report.orderBy("date")


def expire_old_days(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Drop fact days before the retention cutoff; list them, matches first."""
    out_dir = new_run_dir(spark, "expire-days")
    ingest_to(spark, root, out_dir)
    report, kept = L.expire_days(read_facts(spark, f"{out_dir}/facts"), as_of, days)
    report.write.mode("overwrite").parquet(f"{out_dir}/expired_days")
    report = spark.read.parquet(f"{out_dir}/expired_days")
    _replace_days(report, kept, f"{out_dir}/facts")
    order = F.when(F.col("table_name") == "matches", 0).when(F.col("table_name") == "hits", 1).otherwise(2)
    return report.orderBy(order, "date")


def expire_old_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Remove runs past their removal date with their report rows and export records."""
    out_dir = new_run_dir(spark, "expire-reports")
    children = {name: tables.read_table(spark, root, name) for name in ("stored_list_totals", "report_files")}
    report, kept, kept_children = L.expire_reports(tables.report_runs(spark, root), as_of, children)
    for name, rows in {"runs": kept, **kept_children}.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return report


def expire_operation_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Delete operation-log rows that began before as_of minus the retention period."""
    out_dir = new_run_dir(spark, "expire-operations")
    kept, old = H.expire_operations(tables.operation_log(spark, root), as_of, days)
    kept.write.mode("overwrite").parquet(f"{out_dir}/operation_log")
    return old.agg(F.count(F.lit(1)).cast("bigint").alias("deleted"))


def stored_facts(spark: SparkSession, root: str, out_dir: str) -> Facts:
    """Ingest once into out_dir and read the stored facts back, as reports read them in production."""
    ingest_to(spark, root, out_dir)
    return read_facts(spark, f"{out_dir}/facts")


def _materialize(spark: SparkSession, root: str, runs: DataFrame, as_of, out_dir: str, files: bool = False) -> DataFrame:
    """Store the rows of the runs under out_dir and, if asked for, their export files, in place of earlier ones."""
    facts = stored_facts(spark, root, new_run_dir(spark, "report-facts"))
    requests = M.requests_of(runs, tables.report_types(spark, root), as_of)
    records = M.materialize(requests, facts.results, facts.hits, facts.matches, out_dir, as_of)
    if files:
        write_run_files(requests, facts, out_dir)
    return records


def materialize_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compute and store every requested run ('created' or 'in_progress')."""
    runs = tables.report_runs(spark, root).filter(F.col("status").isin("created", "in_progress"))
    out = _materialize(spark, root, runs, as_of, new_run_dir(spark, "materialize"))
    return out.select("run_id", "report_code", "status", "ttl", "remove_date", "stored_rows").orderBy("run_id")


def regenerate_reports(spark: SparkSession, root: str, run_ids=None, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Recompute given runs (all done runs by default) from their stored period; their rows and files under out_dir are replaced."""
    runs = tables.report_runs(spark, root)
    runs = runs.filter(F.col("status") == "done") if run_ids is None else runs.filter(F.col("id").isin(list(run_ids)))
    out = _materialize(spark, root, runs, as_of, out_dir or new_run_dir(spark, "regenerate"), files=True)
    return out.select("run_id", "report_code", "status", "stored_rows").orderBy("run_id")


def _report_store(spark: SparkSession, root: str) -> ReportStore:
    return ReportStore(tables.report_runs(spark, root), *(tables.read_table(spark, root, name) for name in ("stored_list_totals", "report_files")))


def refresh_stored_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace the stored list totals and files of finished runs by fresh ones; per run and list, what changed."""
    out_dir = new_run_dir(spark, "refresh-reports")
    facts = stored_facts(spark, root, out_dir)
    changes, store = refresh_list_totals(_report_store(spark, root), tables.report_types(spark, root), facts, out_dir, as_of)
    store.written(f"{out_dir}/store")
    return changes.orderBy("run_id", "list_code")


def report_store_upkeep(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Remove expired runs with their rows and files and write missing files; the outcome of each run."""
    out_dir = new_run_dir(spark, "report-upkeep")
    facts = stored_facts(spark, root, out_dir)
    outcomes, store = keep_up(_report_store(spark, root), tables.report_types(spark, root), facts, out_dir, as_of)
    store.written(f"{out_dir}/store")
    return outcomes.orderBy("run_id")


def _one_day_runs(runs: DataFrame) -> DataFrame:
    """Latest one-day system run per (type, start day)."""
    one_day = F.col("end_date").isNull() | (F.col("end_date") == F.col("start_date")) | (
        F.col("end_date") == F.date_add("start_date", 1))
    df = runs.filter((F.col("initiator") == "system") & one_day)
    latest = F.max(F.struct("created_datetime", "id", "parameters")).alias("r")
    return df.groupBy("report_type_id", F.col("start_date").alias("day")).agg(latest).select(
        "report_type_id", "day", F.col("r.id").alias("existing_id"), F.col("r.parameters").alias("existing_parameters"))


def _day_requests(spark: SparkSession, root: str, first: dt.date, last: dt.date, as_of) -> DataFrame:
    """(day, type) requests over an inclusive range, matched to existing one-day system runs."""
    runs = tables.report_runs(spark, root)
    types = tables.report_types(spark, root)
    max_id = runs.agg(F.max("id")).first()[0] or 0
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    grid = types.select(F.col("id").alias("report_type_id"), F.col("code").alias("report_code"), days.alias("day"))
    grid = grid.join(_one_day_runs(runs), ["report_type_id", "day"], "left")
    new_id = F.lit(max_id + 1) + F.datediff("day", F.lit(first)) * F.lit(100) + F.col("report_type_id")
    return grid.select(
        "report_code", "day",
        F.coalesce("existing_id", new_id).alias("id"), "report_type_id",
        F.lit("system").alias("initiator"),
        F.lit(as_of).cast("timestamp").alias("created_datetime"),
        F.col("day").alias("start_date"), F.date_add("day", 1).alias("end_date"),
        F.coalesce("existing_parameters", F.when(F.col("report_code") == "review", F.lit('{"resolution": "review"}')))
        .alias("parameters"),
        F.when(F.col("existing_id").isNotNull(), F.lit("regenerated")).otherwise(F.lit("created")).alias("action"),
    )


def backfill_reports(spark: SparkSession, root: str, date_from=DEFAULT_START, date_to=DEFAULT_LAST_DAY,
                     as_of=DEFAULT_AS_OF, files: bool = False) -> DataFrame:
    """All six reports for every day of an inclusive range, reusing one-day system runs; with their files if asked for."""
    out_dir = new_run_dir(spark, "backfill")
    grid = _day_requests(spark, root, to_date(date_from), to_date(date_to), as_of)
    grid.write.mode("overwrite").parquet(f"{out_dir}/requests")
    grid = spark.read.parquet(f"{out_dir}/requests")
    runs = _materialize(spark, root, grid.drop("report_code", "day", "action"), as_of, out_dir, files)
    out = grid.select(F.col("id").alias("run_id"), "day", "report_code", "action").join(
        runs.select("run_id", "status", "stored_rows"), "run_id")
    message = F.when(F.col("status") == "done", F.lit(None).cast("string")).otherwise(F.lit("invalid period"))
    return out.select("day", "report_code", "action", "status", "stored_rows", message.alias("message")).orderBy(
        "day", "report_code")


def nightly_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six system reports for the day before as_of."""
    day = to_date(as_of) - dt.timedelta(days=1)
    out = backfill_reports(spark, root, day, day, as_of, files=True)
    return out.select("report_code", "day", "action", "status", "stored_rows").orderBy("report_code")
