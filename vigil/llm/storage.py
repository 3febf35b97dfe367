"""Intermediate tables and running totals shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_listed: ContextVar[list[str] | None] = ContextVar("listed", default=None)


@contextmanager
def listing(tables: list[str]) -> Iterator[None]:
    """Add the folder of every table stored inside the block to `tables`."""
    token = _listed.set(tables)
    try:
        yield
    finally:
        _listed.reset(token)


def discard(spark: SparkSession, tables: list[str]) -> None:
    """Remove stored tables that nothing reads any more, and take them off the list."""
    while tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(tables.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows known to the driver, as a constant of the plan, so that no Python worker starts for them."""
    names = [column.split()[0] for column in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and values that depend on the order of rows stay as they were. Shuffle files
    of the write are of no more use and are removed at once.
    """
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, name)
    path = f"{folder}/rows"
    if (tables := _listed.get()) is not None:
        tables.append(folder)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def own_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that return the columns of `docs`: they see those they don't read under numbers, so no name clashes with their own."""

    @wraps(operator)
    def renamed(docs: DataFrame, *arguments, **options) -> DataFrame:
        names = [c if c in ("doc_id", "text", "source") else f"other {i}" for i, c in enumerate(docs.columns)]
        return operator(docs.toDF(*names), *arguments, **options).toDF(*docs.columns)

    return renamed


def text_key() -> Column:
    """Tells documents (doc_id, text) apart; rows with equal id and text are one document to what follows."""
    return F.xxhash64("doc_id", "text")


def with_company(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose value in `column` another row has too; `rows` is read twice.

    Values are counted, not gathered, and the counts are stored, so that Spark can
    split the rows of a common value over several tasks when it joins them.
    """
    common = stored(rows.groupBy(column).count().where("count > 1").select(column), "common")
    return rows.join(common, column, "left_semi")


def running_total(df: DataFrame, keys: list[str], order: list[str], size: Column, name: str, parts: int = 256, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add `name`: the sum of `size` over the rows that come before within the same `keys`.

    Rows are dealt by a hash of `order` into `parts` per key and come part by
    part, in `order` within a part. So a key with most of the rows is summed by
    many tasks, and only the sums of its parts meet. `df` is read twice and must
    give the same rows each time; `order`, with `ties` for rows equal in it, should tell rows apart.
    """
    part, weight, before = (f"_{name}_{x}" for x in ("part", "weight", "before"))
    df = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")).withColumn(weight, size.cast("long"))
    sums = df.groupBy(*keys, part).agg(F.sum(weight).alias(weight))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*(F.col(k).alias(f"_{name}_{k}") for k in keys), F.col(part).alias(f"{part}_"), F.coalesce(F.sum(weight).over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(*keys, part).orderBy(*order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col(part) == F.col(f"{part}_")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{name}_{k}"))
    summed = df.withColumn(name, F.coalesce(F.sum(weight).over(within), F.lit(0))).join(sums, same)
    return summed.withColumn(name, F.col(name) + F.col(before)).drop(part, weight, before, f"{part}_", *(f"_{name}_{k}" for k in keys))
