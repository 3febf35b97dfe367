"""Running sums and row numbers in a total order, without moving all rows to one task.

Rows are range-partitioned on the order keys, summed up within each range,
and shifted by the sums of the ranges before them. The ranges are
checkpointed first: their bounds come from a sample, and a second run would
deal the rows out differently from the offsets. Only one row per range
(a few hundred at most) is ever gathered, for the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import shared_dir


def with_running_sum(df: DataFrame, order: Sequence[Column], value: Column, name: str,
                     partitions: int | None = None) -> DataFrame:
    """df plus a bigint `name`: the sum of `value` over the rows up to this one, by `order` (which must be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    upto = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(upto))
    sizes = ranged.groupBy("_range").agg(F.sum(value).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # At most one row per range partition, so the broadcast size is bounded by `n`.
    summed = local.join(F.broadcast(offsets), "_range")
    return summed.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_range", "_local", "_offset")


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                    partitions: int | None = None) -> DataFrame:
    """df plus a 1-based bigint `name` that follows `order` (which must be total)."""
    return with_running_sum(df, order, F.lit(1), name, partitions)
