"""Materialising report runs: many runs per report type in one pass.

A run names a report type, a period and parameters. A payment lies on one day,
so every counter of a period is the sum of its days: the facts are summed up
once per day, and each run adds up the few daily rows of its period. No fact is
read or joined per run. Only the review, which lists matches, joins its
days to the facts; that table of days is broadcast only when its counted size is under a bound.

Each materialisation writes a load of its own and then its run records. The
latest record of a run says which load holds its rows, so a run
made again replaces its rows even where none are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.periods import period_columns
from vigil.operators import reports as R
from vigil.operators import review as V
from vigil.operators.facts import new_load_id, read_or_empty

REPORT_CODES = ("totals", "totals_by_payment_type", "list_totals", "list_totals_by_payment_type", "figurants",
                "review")

# Largest run-day table that is broadcast to the fact scans.
BROADCAST_ROWS = 1_000_000


def requests_of(runs: DataFrame, types: DataFrame, as_of) -> DataFrame:
    """Runs with their report code, normalised period, parameters, TTL and removal date."""
    t = types.select(F.col("id").alias("report_type_id"), F.col("code").alias("report_code"),
                     "system_ttl_days", "user_ttl_days")
    df = runs.join(t, "report_type_id", "left")
    start, end, valid = period_columns(F.col("start_date"), F.col("end_date"))
    params = J.parse(F.col("parameters"))
    ttl = F.when(F.col("initiator") == "system", F.col("system_ttl_days")).otherwise(F.col("user_ttl_days"))
    return df.select(
        F.col("id").alias("run_id"), "report_code", "initiator", "created_datetime",
        start.alias("period_start"), end.alias("period_end"),
        (F.coalesce(valid, F.lit(False)) & F.col("report_code").isin(*REPORT_CODES)).alias("valid"),
        J.get(params, "$.list_codes", "array<string>").alias("list_codes"),
        F.coalesce(J.get(params, "$.resolution"), F.lit("review")).alias("resolution"),
        ttl.cast("int").alias("ttl"),
        F.date_add(F.to_date(F.lit(as_of).cast("timestamp")), ttl).alias("remove_date"),
    )


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def run_days(requests: DataFrame, code: str) -> DataFrame:
    """(run_id, date) for every day of every valid run of one report type."""
    req = requests.filter(F.col("valid") & (F.col("report_code") == code))
    if code == "review":
        return req.select("run_id", F.col("period_start").alias("date"), "resolution")
    days = F.explode(F.sequence(F.col("period_start"), F.date_sub(F.col("period_end"), 1)))
    return req.select("run_id", days.alias("date"), "list_codes")


def report_key(code: str) -> Column:
    """What the rows of a run's report depend on: runs with equal keys have equal reports. Null for runs without a valid period."""
    if code == "review":
        parts = [F.col("period_start"), F.col("resolution")]
    else:
        parts = [F.col("period_start"), F.col("period_end")]
    if code == "figurants":
        parts.append(F.coalesce(F.array_sort(F.array_distinct("list_codes")), F.array().cast("array<string>")).alias("list_codes"))
    return F.when(F.col("valid"), F.struct(*parts))


def _daily(code: str, results: DataFrame, hits: DataFrame) -> tuple[DataFrame, list[str]]:
    """One report for each day by itself, and the report's own keys."""
    if code == "totals":
        return R.report_totals(results, keys=["date"]), []
    if code == "totals_by_payment_type":
        return R.report_totals_by_payment_type(results, keys=["date"]), []
    if code == "list_totals":
        return R.report_list_totals(hits, keys=["date"]), ["list_code"]
    if code == "list_totals_by_payment_type":
        return R.report_list_totals_by_payment_type(hits, results, keys=["date"]), ["list_code"]
    if code == "figurants":
        return R.report_subjects(hits, keys=["date"]), list(R.SUBJECT_KEYS)
    raise ValueError(f"unknown report type {code}")


def report_rows(code: str, requests: DataFrame, results: DataFrame, hits: DataFrame,
                matches: DataFrame) -> DataFrame:
    """Rows of every valid run of one report type, with run_id first."""
    days = _maybe_broadcast(run_days(requests, code))
    if code == "review":
        wanted_days = _maybe_broadcast(days.select("date").distinct())
        res = results.join(wanted_days, "date", "left_semi")
        # The rows of a day meet before they are dealt to its runs, so a run gets few files and no row moves once per run.
        review = V.report_review(res, hits, matches, None, extra=True).hint("rebalance", "date")
        rows = review.join(days, "date").filter(F.col("rn") == 1)
        keep = (F.col("resolution") == "all") | (
            F.col("resolution").isin("allow", "review", "deny") & (F.col("transaction_resolution") == F.col("resolution")))
        return rows.filter(keep).drop("resolution", "date")
    daily, keys = _daily(code, results, hits)
    measures = [c for c in daily.columns if c not in ("date", *keys)]
    per_day = daily.join(days, "date")
    if code == "figurants":
        wanted = F.col("list_codes")
        per_day = per_day.filter(wanted.isNull() | (F.size(wanted) == 0) | F.array_contains(wanted, F.col("list_code")))
    rows = per_day.groupBy("run_id", *keys).agg(*(F.sum(m).cast("bigint").alias(m) for m in measures))
    if keys:
        return rows
    runs = requests.filter(F.col("valid") & (F.col("report_code") == code)).select("run_id")
    return runs.join(rows, "run_id", "left").fillna(0, measures)


def row_counts(requests: DataFrame, results: DataFrame, hits: DataFrame, matches: DataFrame,
               codes=REPORT_CODES) -> DataFrame:
    """(run_id, stored_rows) for every valid run, computed without storing the rows."""
    parts = [report_rows(code, requests, results, hits, matches).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("stored_rows")) for code in codes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_report_rows(spark: SparkSession, out_dir: str, code: str, schema: str) -> DataFrame:
    """The stored rows of one report type under out_dir, each run's from its latest materialisation."""
    latest = spark.read.parquet(f"{out_dir}/runs").groupBy("run_id").agg(F.max("load_id").alias("load_id"))
    rows = read_or_empty(spark, f"{out_dir}/report_rows/{code}", f"{schema}, load_id bigint, run_id bigint")
    return rows.join(latest, ["run_id", "load_id"], "left_semi").drop("load_id")


def materialize(requests: DataFrame, results: DataFrame, hits: DataFrame, matches: DataFrame, out_dir: str,
                as_of) -> DataFrame:
    """Compute and store the rows of every request, then the run records, last.

    One job per report type. A request with an invalid period or unknown
    type ends as 'error' with no rows and does not stop the others.
    Returns the run records as written.
    """
    spark, load_id = requests.sparkSession, new_load_id()
    counts = []
    for code in REPORT_CODES:
        if requests.filter(F.col("valid") & (F.col("report_code") == code)).limit(1).count() == 0:
            continue
        rows = report_rows(code, requests, results, hits, matches)
        path = f"{out_dir}/report_rows/{code}/load_id={load_id}"
        if code != "review":
            rows = rows.hint("rebalance", "run_id")
        rows.write.mode("overwrite").partitionBy("run_id").parquet(path)
        # The schema is given because a report without rows leaves no files to infer it from.
        stored = spark.read.schema(rows.schema).parquet(path).groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("stored_rows"))
        counts.append(stored)
    stored_rows = counts[0] if counts else None
    for c in counts[1:]:
        stored_rows = stored_rows.unionByName(c)
    runs = requests
    if stored_rows is not None:
        runs = runs.join(stored_rows, "run_id", "left")
    else:
        runs = runs.withColumn("stored_rows", F.lit(None).cast("bigint"))
    status = F.when(F.col("valid"), F.lit("done")).otherwise(F.lit("error"))
    record = runs.select(
        "run_id", "report_code", status.alias("status"), "ttl", "remove_date",
        F.when(F.col("valid"), F.coalesce("stored_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("stored_rows"),
        F.col("period_start").alias("start_date"), F.col("period_end").alias("end_date"), "initiator",
        "created_datetime", F.lit(as_of).cast("timestamp").alias("finished_datetime"),
    )
    record.write.mode("overwrite").parquet(f"{out_dir}/runs/load_id={load_id}")
    return spark.read.parquet(f"{out_dir}/runs/load_id={load_id}")
