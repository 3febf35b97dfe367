"""The compliance reports over the results and hits fact tables.

Each report takes fact DataFrames (typically day-pruned reads of the stored
tables) plus a period, and returns its rows. `keys` adds leading grouping
columns already present on the input, which is how report materialisation
computes many runs in one pass: the facts are joined to the days of each
run and every report groups by run_id as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions import rules
from vigil.functions.measures import (
    HIT_COUNTERS, PAYMENT_COUNTERS, PAYMENT_TYPE_PREFIXES,
    count_where, hit_conditions, payment_conditions, percent,
)
from vigil.functions.periods import period_filter


def in_period(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose day partition lies in the normalised period; all rows without a start."""
    return df if start is None else df.filter(period_filter(F.col("date"), start, end))


def _global_or_grouped(df: DataFrame, keys: Sequence[str], aggs: list) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def report_totals(results: DataFrame, start=None, end=None, keys: Sequence[str] = ()) -> DataFrame:
    """One row of the seven payment counters; all zeros for an empty period."""
    conds = payment_conditions(F.col("resolution"))
    aggs = [count_where(conds[name]).alias(name) for name in PAYMENT_COUNTERS]
    return _global_or_grouped(in_period(results, start, end), keys, aggs)


def totals_any_bypass(results: DataFrame, start=None, end=None, keys: Sequence[str] = ()) -> DataFrame:
    """As report_totals, but bypass counts payments with any bypassed hit."""
    conds = payment_conditions(F.col("resolution"), bypass=F.col("has_bypass") == F.lit("yes"))
    aggs = [count_where(conds[name]).alias(name) for name in PAYMENT_COUNTERS]
    return _global_or_grouped(in_period(results, start, end), keys, aggs)


def report_totals_by_payment_type(results: DataFrame, start=None, end=None, keys: Sequence[str] = ()) -> DataFrame:
    """The payment counters overall and per payment-type prefix: 42 counters in one pass."""
    conds = payment_conditions(F.col("resolution"))
    aggs = [count_where(conds[name]).alias(name) for name in PAYMENT_COUNTERS]
    for prefix, ptype in PAYMENT_TYPE_PREFIXES:
        is_type = F.col("payment_type") == F.lit(ptype)
        aggs += [count_where(is_type & conds[name]).alias(prefix + name) for name in PAYMENT_COUNTERS]
    return _global_or_grouped(in_period(results, start, end), keys, aggs)


def report_list_totals(hits: DataFrame, start=None, end=None, keys: Sequence[str] = ()) -> DataFrame:
    """Per list code: distinct payments with a hit on it, and the hit counters.

    The distinct count is planned as an aggregation on (keys, list, result)
    followed by one on (keys, list), so a list holding most hits is spread
    over many tasks in the first step.
    """
    conds = hit_conditions(F.col("resolution"), F.col("is_bypass"))
    per_payment = in_period(hits, start, end).groupBy(*keys, "list_code", "result_id").agg(
        *[count_where(conds[name]).alias(name) for name in HIT_COUNTERS]
    )
    out = per_payment.groupBy(*keys, "list_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_with_list"),
        F.lit(0).cast("bigint").alias("total_without_list"),
        *[F.sum(name).cast("bigint").alias(name) for name in HIT_COUNTERS],
    )
    return out.orderBy(*keys, "list_code")


def typed_hits(accepted: DataFrame) -> DataFrame:
    """Hits of accepted envelopes with the type of their payment, as far as the list reports need them."""
    hits = accepted.select("result_id", "date", "payment_type", F.explode("hits").alias("h"))
    return hits.select("result_id", "date", "payment_type", "h.list_code", "h.resolution", "h.is_bypass")


def _hits_per_payment(hits: DataFrame, results: DataFrame, start, end, keys: Sequence[str]) -> DataFrame:
    """Hit counters per (keys, list, payment) with the payment's type.

    Hits of typed_hits carry the type. Stored hits are reduced to one row per list and
    payment and then joined to the results, so the join moves one row per payment and list.
    """
    conds = hit_conditions(F.col("resolution"), F.col("is_bypass"))
    counters = [count_where(conds[name]).alias(name) for name in HIT_COUNTERS]
    per_payment = in_period(hits, start, end).filter(F.col("list_code").isNotNull()).groupBy(
        *dict.fromkeys((*keys, "list_code", "result_id", "date"))
    )
    if "payment_type" in hits.columns:
        return per_payment.agg(F.first("payment_type").alias("payment_type"), *counters)
    types = in_period(results, start, end).select("result_id", "date", "payment_type")
    return per_payment.agg(*counters).join(types, ["result_id", "date"], "inner")


def report_list_totals_by_payment_type(hits: DataFrame, results: DataFrame, start=None, end=None,
                                       keys: Sequence[str] = ()) -> DataFrame:
    """Per list code: the six list measures overall and under each payment-type prefix."""
    pp = _hits_per_payment(hits, results, start, end, keys)
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("total_with_list"),
        F.lit(0).cast("bigint").alias("total_without_list"),
        *[F.sum(name).cast("bigint").alias(name) for name in HIT_COUNTERS],
    ]
    for prefix, ptype in PAYMENT_TYPE_PREFIXES:
        is_type = F.col("payment_type") == F.lit(ptype)
        aggs += [
            count_where(is_type).alias(prefix + "total_with_list"),
            F.lit(0).cast("bigint").alias(prefix + "total_without_list"),
            *[F.coalesce(F.sum(F.when(is_type, F.col(name))), F.lit(0)).cast("bigint").alias(prefix + name)
              for name in HIT_COUNTERS],
        ]
    return pp.groupBy(*keys, "list_code").agg(*aggs).orderBy(*keys, "list_code")


SUBJECT_KEYS = ("list_code", "name_figurant", "president_group", "auto_login", "exclusion_phrase",
                "exclusion_name_list")


def report_subjects(hits: DataFrame, start=None, end=None, list_codes: Sequence[str] | None = None,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Hit counters per listed subject and its exclusion details, largest first.

    A null or empty list filter means every list.
    """
    df = in_period(hits, start, end)
    if list_codes:
        df = df.filter(F.col("list_code").isin(list(list_codes)))
    conds = hit_conditions(F.col("resolution"), F.col("is_bypass"))
    df = df.withColumn("auto_login", F.when(F.col("auto_login"), "true").otherwise("false"))
    out = df.groupBy(*keys, *SUBJECT_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        *[count_where(conds[name]).alias(name) for name in HIT_COUNTERS],
    )
    return out.orderBy(*keys, F.col("total").desc(), *SUBJECT_KEYS)


def subjects_from_raw(hits: DataFrame, start=None, end=None) -> DataFrame:
    """The older subject report, keyed on values read from the raw hit JSON.

    Bypassed hits count under their own resolution too, and any non-empty
    bypass name (a single space included) counts as bypass.
    """
    h = J.parse(F.col("hit_json"))
    raw = in_period(hits, start, end).select(rules.hit_struct(h, F.col("hit_index")).alias("x"))
    x = F.col("x")
    df = raw.select(
        x["list_code_raw"].alias("list_code"),
        x["name_raw"].alias("name_figurant"),
        x["president_group_raw"].alias("president_group"),
        x["auto_login_json"].alias("auto_login"),
        x["exclusion_phrase_raw"].alias("exclusion_phrase"),
        x["resolution"].alias("resolution"),
        x["bypassed"].alias("bypassed"),
    )
    keys = ["list_code", "name_figurant", "president_group", "auto_login", "exclusion_phrase"]
    res = F.col("resolution")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        count_where(res == "allow").alias("total_allow"),
        count_where(res == "review").alias("total_review"),
        count_where(res == "deny").alias("total_deny"),
        count_where(F.col("bypassed")).alias("total_bypass"),
    ).orderBy(F.col("total").desc(), *keys)


def payments_per_list(results: DataFrame, start=None, end=None) -> DataFrame:
    """Payments and reviewed payments per (list code, payment type), from stored list codes."""
    df = in_period(results, start, end).select(
        F.explode("list_codes").alias("list_code"), "payment_type", "resolution"
    )
    return df.groupBy("list_code", "payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        count_where(F.col("resolution") == "review").alias("reviewed"),
    ).orderBy("list_code", "payment_type")


def resolution_counts(results: DataFrame, day) -> DataFrame:
    """Payments per resolution on one day, in long form."""
    return in_period(results, day).groupBy("resolution").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments")).orderBy("resolution")


def payment_types(results: DataFrame, day) -> DataFrame:
    """The distinct payment types of one day."""
    return in_period(results, day).select("payment_type").distinct().orderBy("payment_type")


def list_payment_detail(hits: DataFrame, results: DataFrame, start=None, end=None) -> DataFrame:
    """List measures per (list code, payment type)."""
    pp = _hits_per_payment(hits, results, start, end, ())
    return pp.groupBy("list_code", "payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_with_list"),
        *[F.sum(name).cast("bigint").alias(name) for name in HIT_COUNTERS],
    )


ROLLUP_MEASURES = ("total_with_list", *HIT_COUNTERS)


def list_payment_rollup(hits: DataFrame, results: DataFrame, start=None, end=None) -> DataFrame:
    """Detail rows per list and payment type, a subtotal per list and a grand total.

    Subtotals are sums of the detail rows, so a payment on two lists counts
    twice in the grand total. The rollup runs over the small detail table.
    """
    detail = list_payment_detail(hits, results, start, end)
    rolled = detail.rollup("list_code", "payment_type").agg(
        F.grouping_id().alias("gid"),
        *[F.sum(name).cast("bigint").alias(name) for name in ROLLUP_MEASURES],
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("list_code", "payment_type", level.alias("level"), *ROLLUP_MEASURES).orderBy(
        F.col("list_code").asc_nulls_last(), F.col("level"), "payment_type")


def allow_rate_by_payment_type(hits: DataFrame, results: DataFrame, start=None, end=None) -> DataFrame:
    """Hit measures summed over lists per payment type, plus a total row, with allow share."""
    detail = list_payment_detail(hits, results, start, end)
    measures = ("total_with_list", "total_allow", "total_review", "total_bypass")
    rolled = detail.rollup("payment_type").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    return rolled.select(
        "payment_type", *measures, percent(F.col("total_allow"), F.col("total_with_list")).alias("allow_pct")
    ).orderBy(F.col("payment_type").asc_nulls_last())


def ingest_volume(results: DataFrame, as_of) -> DataFrame:
    """Payments stored today, this week (from Monday) and this month, by ingest time."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    day = F.to_date(as_of_ts - F.expr("INTERVAL 1 MICROSECOND"))
    created = F.col("created_date")
    df = results.filter(created < as_of_ts)
    return df.agg(
        count_where(F.to_date(created) == day).alias("today"),
        count_where(created >= F.date_trunc("week", day)).alias("this_week"),
        count_where(created >= F.date_trunc("month", day)).alias("this_month"),
    )


def hit_count_distribution(results: DataFrame) -> DataFrame:
    """Payments per number of hits, with their share of all payments.

    The share uses a window over the grouped rows only (one per distinct
    count), never over the facts.
    """
    counts = results.groupBy(F.coalesce(F.col("hit_count"), F.lit(0)).cast("int").alias("hit_count")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"))
    total = F.sum("payments").over(Window.partitionBy())
    return counts.select("hit_count", "payments", percent(F.col("payments"), total).alias("share_pct")).orderBy("hit_count")


def match_count_distribution(hits: DataFrame) -> DataFrame:
    """Hits per number of matches, with their share of all hits."""
    counts = hits.groupBy(F.coalesce(F.col("match_count"), F.lit(0)).cast("int").alias("match_count")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hits"))
    total = F.sum("hits").over(Window.partitionBy())
    return counts.select("match_count", "hits", percent(F.col("hits"), total).alias("share_pct")).orderBy("match_count")


def find_payment(results: DataFrame, corr_id: str, as_of, days: int = 7) -> DataFrame:
    """Recent results for one correlation id, newest first."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    since = as_of_ts - F.make_dt_interval(F.lit(days))
    lo_day = F.to_date(since)
    df = results.filter(
        (F.col("date") >= lo_day) & (F.col("date") <= F.to_date(as_of_ts))
        & (F.col("corr_id") == F.lit(corr_id))
        & (F.col("output_timestamp") >= since) & (F.col("output_timestamp") < as_of_ts)
    )
    return df.orderBy(F.col("output_timestamp").desc(), "result_id")


def payments_on_lists(results: DataFrame, codes: Sequence[str], as_of, days: int = 30) -> DataFrame:
    """Results of the last days that hit any of the given lists."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    since = as_of_ts - F.make_dt_interval(F.lit(days))
    if not codes:
        return results.limit(0)
    wanted = F.array(*[F.lit(c) for c in codes])
    df = results.filter(
        (F.col("date") >= F.to_date(since)) & (F.col("date") <= F.to_date(as_of_ts))
        & (F.col("output_timestamp") >= since) & (F.col("output_timestamp") < as_of_ts)
        & F.arrays_overlap(F.col("list_codes"), wanted)
    )
    return df.orderBy("result_id")


def rule_impact(accepted: DataFrame) -> DataFrame:
    """For each bypass name and exclusion list: hits and payments that carry it, and decisions that rest on it.

    Takes accepted envelopes with their hits. Each rule is switched off alone, within
    the row of its payment, so all rules are judged in one pass.
    """
    kind, rule, hits = F.col("r.kind"), F.col("r.rule"), F.col("hits")
    carried = accepted.select("resolution", "hits", F.explode(rules.rules_of_hits(hits)).alias("r"))
    judged = carried.select(
        kind.alias("kind"), rule.alias("rule"), "resolution",
        F.size(F.filter(hits, lambda x: rules.carries_rule(x, kind, rule))).alias("hits"),
        rules.payment_resolution(rules.without_rule(hits, kind, rule)).alias("without"))
    changed = F.col("without") != F.col("resolution")
    return judged.groupBy("kind", "rule").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.count(F.lit(1)).cast("bigint").alias("payments"),
        count_where(changed).alias("changed"), count_where(changed & (F.col("without") == "review")).alias("to_review"),
    ).orderBy("kind", "rule")
