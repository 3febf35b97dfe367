"""Raw input tables as landed from the broker and the reporting side.

Every reader takes the folder that holds the tables; nothing here names a
location of its own. Timestamps arrive zone-aware and are read as Spark
TIMESTAMP in a UTC session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import configure

RAW_TABLES = (
    "payment_messages",
    "screening_responses",
    "screening_batches",
    "report_types",
    "report_runs",
    "operation_log",
    "cron_jobs",
    "cron_job_runs",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, `<root>/<name>.parquet`.

    Also applies the session settings the jobs depend on (UTC time zone,
    ANSI casts, last-wins duplicate JSON keys), so a job gives the same
    answer in any session.
    """
    configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def payment_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_messages")


def screening_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "screening_responses")


def screening_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "screening_batches")


def report_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_types")


def report_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_runs")


def operation_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "operation_log")


def cron_jobs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cron_jobs")


def cron_job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cron_job_runs")
