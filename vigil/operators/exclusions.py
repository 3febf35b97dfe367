"""Plan of exclusions: which listed subjects to exclude so that fewer payments need a manual review.

Payments held by the same subjects are alike, so they are counted once per set
of subjects. A step then reads these counts instead of payments, and the table
shrinks as sets become alike or empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps between two writes of the remaining sets; each write cuts the plan of the steps before.
STEPS_PER_WRITE = 16
PLAN = "step int, list_code string, name_figurant string, cleared bigint, remaining bigint"


def holding_subjects(accepted: DataFrame) -> DataFrame:
    """Per different set of subjects that hold a payment in review: `subjects` and the number of `payments`."""
    holds = lambda h: (h["resolution"] == F.lit("review")) & ~F.coalesce(h["bypassed"], F.lit(False))
    subject = lambda h: F.struct(h["list_code"].alias("list_code"), h["name_figurant"].alias("name_figurant"))
    subjects = F.array_sort(F.array_distinct(F.transform(F.filter("hits", holds), subject)))
    return accepted.filter(F.col("resolution") == F.lit("review")).groupBy(subjects.alias("subjects")).agg(
        F.count(F.lit(1)).alias("payments"))


def plan_exclusions(accepted: DataFrame, target: float = 0.5) -> DataFrame:
    """Steps that each exclude the subject clearing most payments, until at most `target` of them are open.

    A payment is cleared once all subjects that hold it are excluded. Ties go to the subject
    that holds more open payments, then to the lesser list code and name. Without
    payments in review there are no steps. Only the chosen subjects reach the driver.
    """
    spark = accepted.sparkSession
    sets = holding_subjects(accepted).checkpoint(eager=True)
    total = sets.agg(F.sum("payments")).head()[0] or 0
    remaining, steps = total, []
    while remaining > target * total:
        alone = F.when(F.size("subjects") == 1, F.col("payments")).otherwise(0)
        ranked = sets.select(F.explode("subjects").alias("subject"), "payments", alone.alias("alone")).groupBy("subject").agg(
            F.sum("alone").alias("cleared"), F.sum("payments").alias("held"))
        best = ranked.orderBy(F.desc("cleared"), F.desc("held"), "subject").head()
        if best is None:
            break
        remaining -= best["cleared"]
        steps.append((len(steps) + 1, *best["subject"], best["cleared"], remaining))
        chosen = F.struct(*(F.lit(v).alias(k) for k, v in best["subject"].asDict().items()))
        sets = sets.withColumn("subjects", F.array_remove("subjects", chosen)).filter(F.size("subjects") > 0)
        if len(steps) % STEPS_PER_WRITE == 0:
            sets = sets.groupBy("subjects").agg(F.sum("payments").alias("payments")).checkpoint(eager=True)
    return spark.createDataFrame(steps, PLAN)
