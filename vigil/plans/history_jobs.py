"""Named jobs over report-run, scheduler and operation history, and ingest errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import history as H
from vigil.operators import materialize as M
from vigil.plans.common import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START, ingest
from vigil.sources import tables

RUNS_FROM = DEFAULT_START
RUNS_TO = DEFAULT_END


def run_status_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs per status created in the day before as_of."""
    return H.run_status_counts(tables.report_runs(spark, root), as_of)


def run_duration_percentiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Median and 95th percentile of last week's run durations."""
    return H.run_duration_percentiles(tables.report_runs(spark, root), as_of)


def run_summary(spark: SparkSession, root: str, date_from=RUNS_FROM, date_to=RUNS_TO) -> DataFrame:
    """Run totals for an inclusive creation-date range."""
    return H.run_summary(tables.report_runs(spark, root), date_from, date_to)


def available_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First, last and default date of done system runs."""
    return H.available_dates(tables.report_runs(spark, root), as_of)


def mean_run_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean duration of done runs per report type, two minutes without history."""
    return H.mean_run_duration(tables.report_runs(spark, root), tables.report_types(spark, root))


def estimate_run_duration(spark: SparkSession, root: str) -> DataFrame:
    """Expected duration of every run from runs of the same type and length."""
    return H.estimate_run_duration(tables.report_runs(spark, root))


def latest_system_run(spark: SparkSession, root: str) -> DataFrame:
    """Newest done system run per report type and creation day."""
    return H.latest_system_run(tables.report_runs(spark, root), tables.report_types(spark, root))


def _run_row_counts(spark: SparkSession, root: str, date_from, date_to, as_of) -> DataFrame:
    runs = tables.report_runs(spark, root)
    types = tables.report_types(spark, root)
    day = F.to_date("created_datetime")
    wanted = runs.filter((F.col("initiator") == "system") & (F.col("status") == "done")
                         & (day >= F.lit(date_from).cast("date")) & (day <= F.lit(date_to).cast("date")))
    ing = ingest(spark, root)
    counts = M.row_counts(M.requests_of(wanted, types, as_of), ing.results, ing.hits, ing.matches,
                          codes=[c for c in M.REPORT_CODES if c != "review"])
    return H.run_row_counts(runs, types, counts, date_from, date_to)


def run_row_counts(spark: SparkSession, root: str, date_from=RUNS_FROM, date_to=RUNS_TO,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """System runs created in the range with the number of rows their report yields."""
    return _run_row_counts(spark, root, date_from, date_to, as_of)


def run_stats(spark: SparkSession, root: str, date_from=RUNS_FROM, date_to=RUNS_TO, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per report type: run counts by status, mean duration and row statistics."""
    return H.run_stats(_run_row_counts(spark, root, date_from, date_to, as_of), as_of)


def job_health(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per scheduled job: last run, seven-day statistics and health."""
    return H.job_health(tables.cron_jobs(spark, root), tables.cron_job_runs(spark, root), as_of)


def job_run_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per job with runs in the last seven days: counts, mean seconds and last end."""
    return H.job_run_stats(tables.cron_jobs(spark, root), tables.cron_job_runs(spark, root), as_of)


def recent_job_runs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, failed_only: bool = False) -> DataFrame:
    """The twenty latest scheduler runs, or the last day's failures."""
    return H.recent_job_runs(tables.cron_jobs(spark, root), tables.cron_job_runs(spark, root), as_of, failed_only)


def operation_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Operations per code and status in the last 24 hours."""
    return H.operation_counts(tables.operation_log(spark, root), as_of)


def slow_operations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, seconds: int = 300) -> DataFrame:
    """The last day's operations over the threshold, slowest first."""
    return H.slow_operations(tables.operation_log(spark, root), as_of, seconds)


def error_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hourly: bool = False) -> DataFrame:
    """Rejected envelopes per error code in the last 24 hours."""
    return H.error_counts(ingest(spark, root).envelope_dead_letters, as_of, hourly)


def error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rejected share of envelopes per five-minute window of batch arrival."""
    return H.error_rate(ingest(spark, root).checked)
