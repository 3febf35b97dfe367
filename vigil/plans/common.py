"""Shared inputs of the named jobs and their default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.ingest import Ingest
from vigil.sources import tables

# Default report period, review day and evaluation time of the jobs.
DEFAULT_START = dt.date(2025, 3, 1)
DEFAULT_END = dt.date(2025, 3, 31)
DEFAULT_DAY = dt.date(2025, 3, 15)
DEFAULT_AS_OF = dt.datetime(2025, 3, 31, 0, 0, 0)
DEFAULT_LAST_DAY = dt.date(2025, 3, 30)


def ingest(spark: SparkSession, root: str) -> Ingest:
    """The staged ingest of every batch under root."""
    return Ingest(tables.screening_batches(spark, root))


def pick(df: DataFrame, columns: str) -> DataFrame:
    """Select the space-separated columns, in that order."""
    return df.select(*columns.split())
