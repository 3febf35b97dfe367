"""Ingest of batches in the order they arrive, where a batch sent again replaces its earlier copy.

Each copy of a batch holds from its arrival until its successor arrives. So a
backlog needs no ingest per arrival: all copies are parsed and stored in one
load, and what each arrival removed and added follows from the copies' counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.ordering import with_running_sum
from vigil.operators import ingest as I
from vigil.operators.facts import (
    Facts, all_rows, finish_load, finished_loads, in_load, new_load_id, write_dead_letters, write_facts,
)

def arrivals(batches: DataFrame) -> DataFrame:
    """One row per batch id and time of arrival, the one with the greatest body (null lowest)."""
    return batches.groupBy("batch_id", "received_at").agg(F.max("body").alias("body"))


def facts_by_copy(accepted: DataFrame) -> Facts:
    """The fact rows of accepted envelopes with `copy`, which tells the copies of a batch apart."""
    marked = accepted.withColumn("batch_id", F.struct("batch_id", F.unix_micros("created_date").alias("copy")))
    own = {"copy": F.col("batch_id.copy"), "batch_id": F.col("batch_id.batch_id")}
    return Facts(*(rows(marked).withColumns(own) for rows in (I.results_of, I.hits_of, I.matches_of)))


def append_batches(batches: DataFrame, root: str) -> DataFrame:
    """Store all arrivals in the tables under `root`; returns what each one changed.

    Refused arrivals change no facts and stay in the table `refused` as dead letters.
    Per arrival: refused, removed and added results, the days they lie on, and the
    results in the store afterwards. Batches stored earlier count as arrived before.
    """
    spark, load_id = batches.sparkSession, new_load_id()
    staged = I.Ingest(arrivals(batches), every_copy=True).persist()
    copy = F.unix_micros("received_at").alias("copy")
    listed = f"{root}/arrivals/load_id={load_id}"
    try:
        write_facts(facts_by_copy(staged.accepted).in_load(load_id), root)
        write_dead_letters(staged.envelope_dead_letters.select("*", copy), root, "load_id", load_id)
        refused = I.refused_batches(staged.parsed)
        refused.write.mode("overwrite").parquet(f"{root}/refused/load_id={load_id}")
        staged.parsed.select("batch_id", "received_at", copy, (~F.col("valid")).alias("refused")).write.parquet(listed)
        arrived = in_load(spark.read.parquet(listed), load_id)
        finish_load(arrived.where("not refused"), root, load_id)
    finally:
        staged.unpersist()
    return arrived_changes(spark, root, arrived)


def arrived_changes(spark: SparkSession, root: str, arrived: DataFrame) -> DataFrame:
    """For each of `arrived`: what it removed and added, and the results in the store afterwards."""
    keys = ["batch_id", "load_id", "copy"]
    stored = all_rows(spark, root, "results").groupBy(*keys).agg(
        F.count("*").alias("added"), F.collect_set("date").alias("days"))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    copies = finished_loads(spark, root).alias("c").join(stored.alias("s"), same, "left").select(
        *(f"c.{k}" for k in keys), F.coalesce("added", F.lit(0)).alias("added"), F.coalesce("days", F.array().cast("array<date>")).alias("days"))
    earlier = Window.partitionBy("batch_id").orderBy("load_id", "copy")
    changes = copies.select(*keys, "added", F.coalesce(F.lag("added").over(earlier), F.lit(0)).alias("removed"),
                            F.size(F.array_union("days", F.coalesce(F.lag("days").over(earlier), F.array().cast("array<date>")))).alias("days"))
    none = F.lit(0).cast("bigint")
    refused = arrived.where("refused").select(*keys, none.alias("added"), none.alias("removed"), F.lit(0).alias("days"), F.lit(True).alias("refused"))
    events = changes.withColumn("refused", F.lit(False)).unionByName(refused)
    order = [F.col("load_id"), F.col("copy"), F.col("batch_id")]
    summed = with_running_sum(events, order, F.col("added") - F.col("removed"), "stored")
    return arrived.select(*keys, "received_at").join(summed, keys).select(
        "batch_id", "received_at", "refused", F.col("removed").cast("bigint"), F.col("added").cast("bigint"),
        F.col("days").cast("bigint").alias("days"), "stored")
