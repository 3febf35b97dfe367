"""Retention and clean-up over the fact and report tables.

Each job is a pure function from the current tables to (report, new
tables). The caller stores what is left of the days in the report; no job
deletes files, so a failed run leaves the store as it was and a rerun
converges to the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.measures import count_where
from vigil.operators.facts import Facts


def _cutoff(as_of, days: int):
    return F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), days)


def daily_inventory(facts: Facts, as_of, days: int = 365) -> DataFrame:
    """Rows per fact table and day, with the next day and whether the day is past retention."""
    cutoff = _cutoff(as_of, days)
    parts = []
    for name, df in facts.tables().items():
        parts.append(df.groupBy("date").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "date", "row_count"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "date", F.date_add("date", 1).alias("next_day"), "row_count",
                      (F.col("date") < cutoff).alias("expired")).orderBy("table_name", "date")


def purge_empty(facts: Facts, as_of, days: int = 14) -> tuple[DataFrame, Facts]:
    """Remove 'empty' payments dated before as_of - days, with their hits and matches.

    Report: per affected day, whether the whole day went and, if not, how
    many results were deleted. Hits and matches are cascaded with an anti
    join on (result_id, date), limited to the days before the cutoff.
    """
    cutoff = _cutoff(as_of, days)
    old = F.col("date") < cutoff
    doomed = old & (F.col("resolution") == F.lit("empty"))
    per_day = facts.results.filter(old).groupBy("date").agg(
        count_where(doomed).alias("deleted"), F.count(F.lit(1)).alias("total"))
    report = per_day.filter(F.col("deleted") > 0).select(
        "date", (F.col("deleted") == F.col("total")).alias("whole_day"),
        F.when(F.col("deleted") == F.col("total"), F.lit(0)).otherwise(F.col("deleted")).cast("bigint")
        .alias("deleted_rows")).orderBy("date")
    gone = facts.results.filter(doomed).select("result_id", "date")

    def cascade(df: DataFrame) -> DataFrame:
        return df.filter(~old).unionByName(df.filter(old).join(gone, ["result_id", "date"], "left_anti"))

    kept = Facts(results=facts.results.filter(~F.coalesce(doomed, F.lit(False))), hits=cascade(facts.hits),
                 matches=cascade(facts.matches))
    return report, kept


def expire_days(facts: Facts, as_of, days: int = 365) -> tuple[DataFrame, Facts]:
    """Drop days strictly before as_of - days; list them per table, matches first."""
    cutoff = _cutoff(as_of, days)
    order = {"matches": 0, "hits": 1, "results": 2}
    parts = []
    for name, df in facts.tables().items():
        parts.append(df.filter(F.col("date") < cutoff).groupBy("date").agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "date", "row_count", F.lit(order[name]).alias("_order")))
    report = parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy("_order", "date").drop("_order")
    keep = F.col("date") >= cutoff
    return report, Facts(facts.results.filter(keep), facts.hits.filter(keep), facts.matches.filter(keep))


def expire_reports(runs: DataFrame, as_of, children: dict[str, DataFrame] | None = None
                   ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Remove runs whose removal date is before as_of, with their report rows and export records.

    Returns (one-row report, kept runs, kept children by name). Children are
    any tables keyed by run_id.
    """
    today = F.to_date(F.lit(as_of).cast("timestamp"))
    expired = F.col("remove_date") < today
    report = runs.agg(count_where(expired).alias("runs_removed"))
    gone = runs.filter(expired).select(F.col("id").alias("run_id"))
    kept_children = {name: df.join(gone, "run_id", "left_anti") for name, df in (children or {}).items()}
    return report, runs.filter(~F.coalesce(expired, F.lit(False))), kept_children
