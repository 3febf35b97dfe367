"""Reports over report-run, scheduler and operation history.

All of these read small metadata tables; aggregations keep the partial
(map-side) step so that even a table dominated by one job or one report
type never concentrates its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.measures import count_where

EPOCH = "1970-01-01 00:00:00"
DEFAULT_DURATION_SECONDS = 120.0


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds as double, NULL when either end is NULL."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)).cast("double")


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _last(col: str, as_of, interval: str) -> Column:
    as_of_ts = _ts(as_of)
    return (F.col(col) >= as_of_ts - F.expr(f"INTERVAL {interval}")) & (F.col(col) < as_of_ts)


def with_report_code(runs: DataFrame, types: DataFrame) -> DataFrame:
    """Runs with the code of their report type.

    The registry has one row per report kind; Spark broadcasts it by its
    measured size, and would shuffle-join it if it ever grew.
    """
    codes = types.select(F.col("id").alias("report_type_id"), F.col("code").alias("report_code"))
    return runs.join(codes, "report_type_id", "left")


def run_status_counts(runs: DataFrame, as_of) -> DataFrame:
    return runs.filter(_last("created_datetime", as_of, "1 DAY")).groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs")).orderBy("status")


def run_duration_percentiles(runs: DataFrame, as_of) -> DataFrame:
    """Exact interpolated median and 95th percentile of last week's finished runs."""
    df = runs.filter(F.col("finished_datetime").isNotNull() & _last("created_datetime", as_of, "7 DAYS"))
    secs = seconds_between(F.col("created_datetime"), F.col("finished_datetime"))
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.percentile(secs, F.lit(0.5)).cast("double").alias("p50_seconds"),
        F.percentile(secs, F.lit(0.95)).cast("double").alias("p95_seconds"),
    )


def _created_in(df: DataFrame, date_from, date_to) -> DataFrame:
    day = F.to_date("created_datetime")
    return df.filter((day >= F.lit(date_from).cast("date")) & (day <= F.lit(date_to).cast("date")))


def run_summary(runs: DataFrame, date_from, date_to) -> DataFrame:
    df = _created_in(runs, date_from, date_to)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        count_where(F.col("status") == "done").alias("done"),
        count_where(F.col("status") == "error").alias("failed"),
        F.count_distinct(F.to_date("created_datetime")).cast("bigint").alias("days"),
    )


def available_dates(runs: DataFrame, as_of) -> DataFrame:
    df = runs.filter((F.col("initiator") == "system") & (F.col("status") == "done"))
    today = F.to_date(_ts(as_of))
    agg = df.agg(F.min(F.to_date("created_datetime")).alias("first"), F.max(F.to_date("created_datetime")).alias("last"))
    return agg.select(
        F.coalesce("first", today).alias("first_date"),
        F.coalesce("last", today).alias("last_date"),
        F.coalesce("last", today).alias("default_date"),
    )


def mean_run_duration(runs: DataFrame, types: DataFrame) -> DataFrame:
    done = runs.filter((F.col("status") == "done") & F.col("finished_datetime").isNotNull())
    means = done.groupBy("report_type_id").agg(
        F.avg(seconds_between(F.col("created_datetime"), F.col("finished_datetime"))).alias("m"))
    out = types.select(F.col("id").alias("report_type_id"), F.col("code").alias("report_code")).join(
        means, "report_type_id", "left")
    return out.select("report_code", F.coalesce("m", F.lit(DEFAULT_DURATION_SECONDS)).cast("double")
                      .alias("mean_seconds")).orderBy("report_code")


def _days(start: Column, end: Column) -> Column:
    return (F.datediff(F.coalesce(end, start), start) + 1).cast("int")


def estimate_run_duration(runs: DataFrame) -> DataFrame:
    """Expected seconds per run from the longest done run of the same type and length.

    Under 10 s falls back to the longest one-day run of the type; no
    history gives two minutes; otherwise the length multiplies it again.
    """
    df = runs.select("id", "report_type_id", "status", "created_datetime", "finished_datetime",
                     _days(F.col("start_date"), F.col("end_date")).alias("days"))
    done = df.filter((F.col("status") == "done") & F.col("finished_datetime").isNotNull())
    longest = done.groupBy("report_type_id", "days").agg(
        F.max(seconds_between(F.col("created_datetime"), F.col("finished_datetime"))).alias("m"))
    one_day = longest.filter(F.col("days") == 1).select("report_type_id", F.col("m").alias("m1"))
    joined = df.join(longest, ["report_type_id", "days"], "left").join(one_day, "report_type_id", "left")
    m = F.when(F.col("m") < 10, F.col("m1")).otherwise(F.col("m"))
    estimate = F.when(m.isNull(), F.lit(DEFAULT_DURATION_SECONDS)).otherwise(m * F.col("days"))
    return joined.select(F.col("id").alias("run_id"), "days", estimate.cast("double").alias("estimate_seconds"))


def latest_system_run(runs: DataFrame, types: DataFrame) -> DataFrame:
    """Newest done system run per report type and creation day; ties go to the larger id."""
    df = with_report_code(runs.filter((F.col("initiator") == "system") & (F.col("status") == "done")), types)
    latest = F.max(F.struct("created_datetime", "id", "start_date")).alias("r")
    out = df.groupBy("report_code", F.to_date("created_datetime").alias("created_date")).agg(latest)
    return out.select("report_code", "created_date", F.col("r.id").alias("run_id"),
                      F.col("r.start_date").alias("start_date")).orderBy("report_code", "created_date")


def run_row_counts(runs: DataFrame, types: DataFrame, stored_rows: DataFrame, date_from, date_to) -> DataFrame:
    """System runs created in the range with the number of rows their report yields.

    stored_rows: (run_id, stored_rows) for the runs whose report was computed.
    """
    df = with_report_code(_created_in(runs.filter(F.col("initiator") == "system"), date_from, date_to), types)
    df = df.join(stored_rows.withColumnRenamed("run_id", "id"), "id", "left")
    rows = F.when((F.col("status") == "done") & (F.col("report_code") != "review"),
                  F.coalesce(F.col("stored_rows"), F.lit(0))).otherwise(F.lit(0))
    return df.select(F.col("id").alias("run_id"), "report_code", "status", "created_datetime",
                     "finished_datetime", rows.cast("bigint").alias("row_count")).orderBy("run_id")


def run_stats(row_counts: DataFrame, as_of) -> DataFrame:
    end = F.coalesce(F.col("finished_datetime"), _ts(as_of))
    secs = seconds_between(F.col("created_datetime"), end)
    status = F.col("status")
    out = row_counts.groupBy("report_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        count_where(status == "done").alias("done"),
        count_where(status == "error").alias("failed"),
        count_where(status.isin("created", "in_progress")).alias("in_progress"),
        F.round(F.avg(secs).cast("decimal(38,6)"), 2).cast("double").alias("mean_seconds"),
        F.min("row_count").cast("bigint").alias("min_rows"),
        F.max("row_count").cast("bigint").alias("max_rows"),
        F.round(F.avg("row_count").cast("decimal(38,6)"), 2).cast("double").alias("mean_rows"),
    )
    return out.orderBy("report_code")


def job_health(jobs: DataFrame, job_runs: DataFrame, as_of) -> DataFrame:
    """Per job: last run, seven-day statistics and a health verdict, first match wins."""
    as_of_ts = _ts(as_of)
    runs = job_runs.filter(F.col("start_time") <= as_of_ts)
    last = runs.groupBy("jobid").agg(
        F.max(F.struct("start_time", "runid", "status", "return_message", "end_time")).alias("last"))
    week = runs.filter(_last("start_time", as_of, "7 DAYS")).groupBy("jobid").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs_7d"),
        count_where(F.col("status") == "failed").alias("failures_7d"),
        F.avg(seconds_between(F.col("start_time"), F.col("end_time"))).cast("double").alias("mean_seconds_7d"),
    )
    df = jobs.join(last, "jobid", "left").join(week, "jobid", "left")
    last_start = F.coalesce(F.col("last.start_time"), F.lit(EPOCH).cast("timestamp"))
    last_status = F.coalesce(F.col("last.status"), F.lit("never_run"))
    df = df.select(
        "jobid", "jobname", "active",
        last_start.alias("last_start"),
        last_status.alias("last_status"),
        F.when(F.col("last").isNull(), F.lit("N/A")).otherwise(F.col("last.return_message")).alias("last_message"),
        F.coalesce(seconds_between(F.col("last.start_time"), F.col("last.end_time")), F.lit(0.0)).alias("last_seconds"),
        F.coalesce("runs_7d", F.lit(0)).cast("bigint").alias("runs_7d"),
        F.coalesce("failures_7d", F.lit(0)).cast("bigint").alias("failures_7d"),
        "mean_seconds_7d",
    )
    health = (
        F.when(~F.coalesce(F.col("active"), F.lit(False)), F.lit("DISABLED"))
        .when(F.col("last_status") == "failed", F.lit("ERROR"))
        .when(F.col("last_start") < as_of_ts - F.expr("INTERVAL 25 HOURS"), F.lit("STALE"))
        .when(F.col("last_status") == "succeeded", F.lit("OK"))
        .otherwise(F.lit("UNKNOWN"))
    )
    return df.select("jobid", "jobname", "last_start", "last_status", "last_message", "last_seconds", "runs_7d",
                     "failures_7d", "mean_seconds_7d", health.alias("health")).orderBy("jobid")


def job_run_stats(jobs: DataFrame, job_runs: DataFrame, as_of) -> DataFrame:
    runs = job_runs.filter(_last("start_time", as_of, "7 DAYS"))
    per_job = runs.groupBy("jobid").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        count_where(F.col("status") == "succeeded").alias("succeeded"),
        count_where(F.col("status") == "failed").alias("failed"),
        F.avg(seconds_between(F.col("start_time"), F.col("end_time"))).cast("double").alias("mean_seconds"),
        F.max("end_time").alias("last_end"),
    )
    return per_job.join(jobs.select("jobid", "jobname"), "jobid").select(
        "jobid", "jobname", "runs", "succeeded", "failed", "mean_seconds", "last_end").orderBy("jobid")


def recent_job_runs(jobs: DataFrame, job_runs: DataFrame, as_of, failed_only: bool = False,
                    limit: int = 20) -> DataFrame:
    """The latest scheduler runs (a bounded top-k), or every failure of the last day."""
    as_of_ts = _ts(as_of)
    runs = job_runs.filter(F.col("start_time") < as_of_ts).join(jobs.select("jobid", "jobname"), "jobid")
    order = [F.col("start_time").desc(), F.col("runid").desc()]
    if failed_only:
        runs = runs.filter((F.col("status") == "failed") & (F.col("start_time") >= as_of_ts - F.expr("INTERVAL 24 HOURS")))
        out = runs.orderBy(*order)
    else:
        out = runs.orderBy(*order).limit(limit)
    return out.select("runid", "jobname", "status", "start_time",
                      seconds_between(F.col("start_time"), F.col("end_time")).alias("seconds"), "return_message")


def operation_counts(operations: DataFrame, as_of) -> DataFrame:
    return operations.filter(_last("begin_time", as_of, "24 HOURS")).groupBy("operation_code", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("operations")).orderBy("operation_code", "status")


def slow_operations(operations: DataFrame, as_of, seconds: int = 300) -> DataFrame:
    df = operations.filter(_last("begin_time", as_of, "24 HOURS") & (F.col("duration_ms") > F.lit(seconds * 1000)))
    return df.select("id", "operation_code", "begin_time", "duration_ms", "status").orderBy(
        F.col("duration_ms").desc(), "id")


def expire_operations(operations: DataFrame, as_of, days: int = 365) -> tuple[DataFrame, DataFrame]:
    """(kept rows, expired rows): rows that began before as_of - days expire."""
    cutoff = _ts(as_of) - F.make_dt_interval(F.lit(days))
    old = F.col("begin_time") < cutoff
    return operations.filter(~old), operations.filter(old)


def error_counts(dead_letters: DataFrame, as_of, hourly: bool = False) -> DataFrame:
    """Rejections per error code in the 24 hours before as_of, by batch arrival time."""
    df = dead_letters.filter(_last("received_at", as_of, "24 HOURS"))
    hour = F.date_trunc("hour", "received_at") if hourly else F.lit(None).cast("timestamp")
    return df.groupBy("error_code", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("errors")).orderBy("error_code", "hour_start")


def error_rate(checked: DataFrame) -> DataFrame:
    """Rejected share of processed envelopes per five-minute window of batch arrival."""
    w = F.window("received_at", "5 minutes").start
    df = checked.groupBy(w.alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("processed"),
        count_where(F.col("error_code").isNotNull()).alias("rejected"),
    )
    rate = (F.col("rejected") * F.lit(100.0) / F.col("processed")).cast("double")
    return df.select("window_start", "processed", "rejected", rate.alias("rate"),
                     F.when(rate > 1, F.lit("critical")).otherwise(F.lit("normal")).alias("level")).orderBy("window_start")
