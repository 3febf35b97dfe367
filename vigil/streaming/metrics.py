"""Pipeline-health metrics over topics and pairs, per five-minute window.

Windows are tumbling and aligned to the hour. Each function works on a
batch DataFrame; message_rate and latency_percentiles also run unchanged
on a watermarked streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.measures import count_where
from vigil.streaming.pairing import keep_first, pair_messages

WINDOW = "5 minutes"
WINDOW_SECONDS = 300.0


def _window(ts: str) -> Column:
    return F.window(ts, WINDOW).start.alias("window_start")


def delay_ms(df: DataFrame) -> Column:
    """Response time minus payment time in milliseconds (negative when the response came first)."""
    return ((F.unix_micros("output_timestamp") - F.unix_micros("input_timestamp")) / F.lit(1000.0)).cast("double")


def message_rate(payments: DataFrame, responses: DataFrame) -> DataFrame:
    """Messages per second per topic and window, repeats included, with alert level."""
    both = payments.select(F.lit("payments").alias("topic"), "msg_ts").unionByName(
        responses.select(F.lit("responses").alias("topic"), "msg_ts"))
    counts = both.groupBy("topic", _window("msg_ts")).agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
    rate = (F.col("messages") / F.lit(WINDOW_SECONDS)).cast("double")
    level = F.when(rate > 1500, "critical").when(rate > 1300, "warning").otherwise("normal")
    return counts.select("topic", "window_start", "messages", rate.alias("rate"), level.alias("level")).orderBy(
        "topic", "window_start")


def pair_success_rate(payments: DataFrame, responses: DataFrame, wait: str = "5 minutes") -> DataFrame:
    """Share of kept payments that found their response, per window of payment time."""
    kept = keep_first(payments)
    paired_ids = pair_messages(payments, responses, wait).select("corr_id", F.lit(True).alias("paired"))
    df = kept.join(paired_ids, "corr_id", "left")
    counts = df.groupBy(_window("msg_ts")).agg(
        count_where(F.col("paired")).alias("paired"),
        count_where(F.col("paired").isNull()).alias("failed"),
    )
    rate = (F.col("paired") * F.lit(100.0) / (F.col("paired") + F.col("failed"))).cast("double")
    level = F.when(rate > 98, "normal").when(rate >= 95, "warning").otherwise("critical")
    return counts.select("window_start", "paired", "failed", rate.alias("rate"), level.alias("level")).orderBy(
        "window_start")


def latency_stats(pairs: DataFrame) -> DataFrame:
    """Exact mean and interpolated percentiles of pairing delay per day of payment time."""
    d = delay_ms(pairs)
    df = pairs.select(F.to_date("input_timestamp").alias("date"), d.alias("d"))
    return df.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg("d").cast("double").alias("mean_ms"),
        F.percentile("d", F.lit(0.5)).cast("double").alias("p50_ms"),
        F.percentile("d", F.lit(0.95)).cast("double").alias("p95_ms"),
        F.percentile("d", F.lit(0.99)).cast("double").alias("p99_ms"),
        count_where(F.col("d") > 2000).alias("over_2s"),
        count_where(F.col("d") > 10000).alias("over_10s"),
    ).orderBy("date")


def latency_percentiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay percentiles per window; rank error at most 1/accuracy of the window's pairs.

    A mergeable sketch aggregation, so it runs in streaming aggregations
    with a watermark as well as in batch.
    """
    df = pairs.select(_window("input_timestamp"), delay_ms(pairs).alias("d"))
    pct = F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy)
    out = df.groupBy("window_start").agg(F.count(F.lit(1)).cast("bigint").alias("pairs"), pct.alias("p"))
    return out.select("window_start", "pairs", F.col("p")[0].cast("double").alias("p50_ms"),
                      F.col("p")[1].cast("double").alias("p95_ms"),
                      F.col("p")[2].cast("double").alias("p99_ms"))


def consumer_health(payments: DataFrame, responses: DataFrame, writes: DataFrame, wait: str = "5 minutes") -> DataFrame:
    """Write times, write errors, pairing success and delay per five-minute window, with the worst alert level.

    A window appears when it holds a write attempt or a payment. Percentiles are exact;
    their state is at most the different values of five minutes.
    """
    percentile = lambda value, share: F.percentile(value, F.lit(share)).cast("double")
    attempts = writes.groupBy(_window("began_at")).agg(
        F.count(F.lit(1)).alias("writes"), count_where(F.col("status") == "error").alias("write_errors"),
        *(percentile(F.col("duration_ms"), share / 100).alias(f"write_p{share}_ms") for share in (50, 95, 99)))
    pairs = pair_messages(payments, responses, wait)
    delays = keep_first(payments).select("corr_id", "msg_ts").join(
        pairs.select("corr_id", delay_ms(pairs).alias("delay")), "corr_id", "left")
    pairing = delays.groupBy(_window("msg_ts")).agg(
        (F.count("delay") * F.lit(100.0) / F.count(F.lit(1))).alias("pair_pct"), percentile(F.col("delay"), 0.95).alias("delay_p95_ms"))
    df = attempts.join(pairing, "window_start", "full").select(
        "window_start", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("writes", "write_errors")),
        (F.col("write_errors") * F.lit(100.0) / F.col("writes")).alias("error_pct"),
        "write_p50_ms", "write_p95_ms", "write_p99_ms", "pair_pct", "delay_p95_ms")
    write, error, pair, delay = (F.col(c) for c in ("write_p95_ms", "error_pct", "pair_pct", "delay_p95_ms"))
    level = (F.when((write > 200) | (error > 1) | (pair < 95) | (delay > 10000), "critical")
             .when((write >= 100) | (pair <= 98) | (delay >= 2000), "warning").otherwise("normal"))
    return df.select("*", level.alias("level")).orderBy("window_start")


def reconcile_writes(payments: DataFrame, responses: DataFrame, writes: DataFrame, wait: str = "5 minutes") -> DataFrame:
    """Correlation ids whose write attempts do not fit their pairing: missing, failed, repeated or unpaired."""
    pairs = pair_messages(payments, responses, wait).select("corr_id", F.lit(True).alias("paired"))
    attempts = writes.groupBy("corr_id").agg(
        F.count(F.lit(1)).alias("attempts"), count_where(F.col("status") == "success").alias("successes"),
        F.min("began_at").alias("first_began"))
    outcome = (F.when(F.col("paired").isNull(), "unpaired").when(F.col("attempts").isNull(), "missing")
               .when(F.col("successes") == 0, "failed").when(F.col("successes") > 1, "repeated"))
    df = pairs.join(attempts, "corr_id", "full").select("*", outcome.alias("outcome")).filter("outcome is not null")
    return df.select("corr_id", "outcome", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                     F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"), "first_began").orderBy("corr_id")
