"""Stored fact tables: results, hits, matches and dead letters.

Every ingest run writes a load of its own: the tables are partitioned by day
and load id, so no run touches the files of another. When all its tables are
written, a run lists its batches in the table `loads`. Readers take each batch
from the latest load that lists it. So ingesting one batch again replaces
exactly that batch's rows, also on days that its new copy no longer has, and
the rows of a run that failed half-way are never seen. A load can hold several
copies of a batch, told apart by the time they arrived; the last one counts.

Retention replaces whole days: what is left of them is written as a load that
lists these days instead of batches. From then on readers ignore older rows
of these days, and the other days are neither read nor written.

Stream micro-batches are partitioned by their own batch id instead and
replace it when they are run again. Children are written before parents
(matches, hits, results). Reports read with a filter on `date`, which prunes
partitions before any file is opened.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_TABLES = ("matches", "hits", "results")
# Columns of the stored tables. They are given when reading, as a table without rows has no files to tell them.
SCHEMAS = {
    "results": """result_id string, date date, corr_id string, input_timestamp timestamp, output_timestamp timestamp,
        payment_type string, resolution string, has_bypass string, list_codes array<string>, amount string,
        payment_id string, payment_purpose string, account_debet string, account_credit string, currency string,
        currency_control string, payer_inn string, payer_name string, payer_account_number string,
        payer_document_type string, payer_bank_name string, payer_bank_account_number string,
        receiver_account_number string, receiver_name string, receiver_inn string, receiver_bank_name string,
        receiver_bank_account_number string, receiver_document_type string, input_kafka_partition int,
        input_kafka_offset bigint, input_kafka_headers string, output_kafka_headers string, input_json string,
        output_json string, batch_id bigint, record_index int, created_date timestamp, hit_count int""",
    "hits": """result_id string, hit_index int, date date, timestamp timestamp, list_code string, name_figurant string,
        president_group string, auto_login boolean, resolution string, bypass_name string, is_bypass string,
        has_exclusion boolean, exclusion_phrase string, exclusion_name_list string, match_count int, hit_json string,
        batch_id bigint""",
    "matches": """result_id string, hit_index int, match_index int, date date, timestamp timestamp, algorithm string,
        match_value string, match_payment_field string, match_payment_value string, match_json string, batch_id bigint""",
    "dead_letters": """batch_id bigint, record_index int, received_at timestamp, error_code string, error_message string,
        corr_id string, input_json string, output_json string, kafka_partition int, kafka_offset bigint,
        input_timestamp_text string, output_timestamp_text string, raw_partition string, raw_offset string,
        input_kafka_headers string, output_kafka_headers string, function_context string""",
}
LOAD_COLUMNS = "copy bigint, load_id bigint"
LOAD_PARTITIONS = ("date", "load_id")
STREAM_PARTITIONS = ("date", "batch_id")


@dataclass
class Facts:
    results: DataFrame
    hits: DataFrame
    matches: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"results": self.results, "hits": self.hits, "matches": self.matches}

    def in_load(self, load_id: int) -> Facts:
        """The same rows, marked as part of one load."""
        return Facts(*(in_load(df, load_id) for df in (self.results, self.hits, self.matches)))


def new_load_id() -> int:
    """An id for one ingest run; a later run has a higher one."""
    return time.time_ns() // 1000


def in_load(df: DataFrame, load_id: int) -> DataFrame:
    return df.withColumn("load_id", F.lit(load_id).cast("bigint"))


def write_facts(facts: Facts, root: str, partition_by=LOAD_PARTITIONS, tables=FACT_TABLES) -> None:
    """Write matches, then hits, then results (or the named ones) under root, replacing the partitions written."""
    frames = facts.tables()
    for name in (t for t in FACT_TABLES if t in tables):
        # Rebalance on the partition columns: rows of a day meet in few tasks, so a day holds a few
        # large files, while adaptive execution splits a hot day over several tasks of the
        # advisory size instead of sending it whole to one.
        df = frames[name].hint("rebalance", *partition_by)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(f"{root}/{name}"))


def write_dead_letters(dead: DataFrame, root: str, key: str, value: int) -> None:
    """Write the dead letters of one load (key load_id) or stream batch (key batch_id), replacing what it had.

    Without any, a file without rows is written, so that the table can always be read.
    """
    dead.drop(key).hint("rebalance").write.mode("overwrite").parquet(f"{root}/dead_letters/{key}={value}")


def finish_load(batches: DataFrame, root: str, load_id: int) -> None:
    """List the batches of a load whose tables are all written, with their copies if it has several; from now on readers see it."""
    columns = [c for c in ("batch_id", "copy") if c in batches.columns]
    batches.select(*columns).distinct().write.mode("overwrite").parquet(f"{root}/loads/load_id={load_id}")


def replace_days(kept: Facts, days: DataFrame, root: str) -> None:
    """Let `kept` stand for all that is stored on `days` (column date), which may be nothing.

    `kept` holds rows of these days alone and may be read from the same tables.
    """
    load_id = new_load_id()
    write_facts(kept.in_load(load_id), root)
    days.select(F.col("date").alias("day")).distinct().write.mode("overwrite").parquet(f"{root}/loads/load_id={load_id}")


def _loads(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"batch_id bigint, day date, {LOAD_COLUMNS}").parquet(f"{root}/loads")


def finished_loads(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, copy, load_id) of every finished load of batches."""
    return _loads(spark, root).filter("day is null").drop("day")


def _rows_of(spark: SparkSession, root: str, name: str, loads: DataFrame) -> DataFrame:
    rows = spark.read.schema(f"{SCHEMAS[name]}, {LOAD_COLUMNS}").parquet(f"{root}/{name}")
    return rows.join(loads.select("load_id").distinct(), "load_id", "left_semi")


def all_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of one stored table as every finished load of batches wrote them, replaced ones included."""
    return _rows_of(spark, root, name, finished_loads(spark, root))


def current_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of one stored table, each batch from the latest finished load that lists it.

    Only the ids of batches loaded more than once and the days replaced as a whole are compared with the rows.
    """
    newest = F.max(F.struct("load_id", "copy")).alias("latest")
    reloaded = finished_loads(spark, root).groupBy("batch_id").agg(newest, F.count("*").alias("copies")).filter(
        "copies > 1").select(F.col("batch_id").alias("reloaded_id"), "latest")
    replaced = (F.col("batch_id") == F.col("reloaded_id")) & (F.struct("load_id", "copy") < F.col("latest"))
    loads = _loads(spark, root)
    rows = _rows_of(spark, root, name, loads).join(reloaded, replaced, "left_anti").drop("copy")
    if "date" not in rows.columns:
        return rows
    days = loads.filter("day is not null").groupBy("day").agg(F.max("load_id").alias("since"))
    return rows.join(days, (F.col("date") == F.col("day")) & (F.col("load_id") < F.col("since")), "left_anti")


def read_facts(spark: SparkSession, root: str) -> Facts:
    """The three fact tables under root; filter on `date` to prune days."""
    return Facts(*(current_rows(spark, root, name).drop("load_id") for name in ("results", "hits", "matches")))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at path, without rows if nothing is stored there yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rewrite_days(df: DataFrame, path: str, partition_by=LOAD_PARTITIONS) -> None:
    """Replace the partitions that df holds rows for, under a table it may have been read from.

    The new content is checkpointed to the shared checkpoint folder first,
    which cuts its lineage to the files about to be replaced.
    """
    fixed = df.checkpoint(eager=True)
    (fixed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
     .parquet(path))
