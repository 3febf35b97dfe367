"""Nightly operation of the fact store over a month, from one pass over the facts.

Every result has two dates: the day it belongs to and the night from which the
store holds it. With the rule of the purge they fix the night it goes, so each
night's report and store size are sums over small counts per (arrival, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = "INTERVAL '01:30' HOUR TO MINUTE"


def replay_nights(results: DataFrame, first: dt.date, last: dt.date, keep_days: int = 14) -> DataFrame:
    """What each night from `first` to `last` ingests, reports on the day before, purges and leaves.

    `results` has date, resolution and created_date, the time the batch arrived. A night begins at 01:30
    with what arrived before; the first takes in everything so far. After its report it purges 'empty'
    results dated more than `keep_days` days back. `late` counts results of the reported
    day that arrive only later.
    """
    night = F.greatest(F.lit(first), F.date_add(F.to_date(F.col("created_date") - F.expr(START)), 1))
    counts = results.groupBy(night.alias("arrived"), F.col("date").alias("day"), "resolution").agg(F.count("*").alias("n"))
    counts = counts.withColumn("purged", F.when(F.col("resolution") == "empty", F.greatest("arrived", F.date_add("day", keep_days + 1))))
    in_time, empty, zero = F.col("arrived") <= F.date_add("day", 1), F.col("resolution") == "empty", F.lit(0)
    count = lambda condition: F.when(condition, F.col("n")).otherwise(zero)
    measures = {
        "ingested": ("arrived", F.lit(True)), "purged": ("purged", F.lit(True)), "total": ("reported", in_time),
        "total_without_result": ("reported", in_time & empty), "total_with_result": ("reported", in_time & ~empty),
        "total_review": ("reported", in_time & (F.col("resolution") == "review")), "late": ("reported", ~in_time),
    }
    events = F.explode(F.array(*(
        F.struct(F.col(kind).alias("night"), *((count(condition) if kind == own else zero).cast("bigint").alias(name)
                                               for name, (own, condition) in measures.items()))
        for kind in ("arrived", "purged", "reported")))).alias("e")
    per_night = counts.withColumn("reported", F.date_add("day", 1)).select(events).select("e.*").groupBy("night").agg(
        *(F.sum(name).alias(name) for name in measures))
    calendar = results.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("night"))
    nights = calendar.join(per_night, "night", "left").fillna(0)
    # One row per night of the period, whatever the number of results.
    upto = Window.orderBy("night").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stored = F.sum(F.col("ingested") - F.col("purged")).over(upto).alias("stored")
    return nights.select("night", F.date_sub("night", 1).alias("day"), "ingested", "total", "total_without_result",
                         "total_with_result", "total_review", "late", "purged", stored)
