"""Counter definitions shared by the reports.

Payment counters count results by their resolution. Hit counters count hits
by resolution, with bypassed hits counted only as bypass; a hit that is
unknown and not bypassed falls in no counter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment types and the column prefix each one gets in the wide reports.
PAYMENT_TYPE_PREFIXES = (
    ("i_", "Входящий"),
    ("o_", "Исходящий"),
    ("t_", "Транзитный"),
    ("m_", "Межфилиальный"),
    ("v_", "Внутрифилиальный"),
)

PAYMENT_COUNTERS = (
    "total", "total_without_result", "total_with_result",
    "total_allow", "total_review", "total_deny", "total_bypass",
)

HIT_COUNTERS = ("total_allow", "total_review", "total_deny", "total_bypass")

LIST_MEASURES = ("total_with_list", "total_without_list", *HIT_COUNTERS)


def payment_conditions(resolution: Column, bypass: Column | None = None) -> dict[str, Column]:
    """Condition per payment counter; `bypass` overrides the bypass condition."""
    return {
        "total": F.lit(True),
        "total_without_result": resolution == F.lit("empty"),
        "total_with_result": resolution != F.lit("empty"),
        "total_allow": resolution == F.lit("allow"),
        "total_review": resolution == F.lit("review"),
        "total_deny": resolution == F.lit("deny"),
        "total_bypass": resolution == F.lit("bypass") if bypass is None else bypass,
    }


def hit_conditions(resolution: Column, is_bypass: Column) -> dict[str, Column]:
    not_bypassed = F.coalesce(is_bypass != F.lit("yes"), F.lit(True))
    return {
        "total_allow": (resolution == F.lit("allow")) & not_bypassed,
        "total_review": (resolution == F.lit("review")) & not_bypassed,
        "total_deny": (resolution == F.lit("deny")) & not_bypassed,
        "total_bypass": is_bypass == F.lit("yes"),
    }


def count_where(cond: Column) -> Column:
    """Rows where cond holds; 0 on no rows (unlike sum of a when)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half up, exactly in decimal; NULL when whole is 0."""
    ratio = F.try_divide(part.cast("decimal(38,6)") * F.lit(100), whole.cast("decimal(38,6)"))
    return F.round(ratio, digits).cast("double")
