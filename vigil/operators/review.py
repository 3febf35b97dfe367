"""The match-level review report and the reads built on it.

One review row is one match of a hit of a payment whose resolution is not
'empty', with the match, hit and payment fields side by side. From accepted
envelopes the rows are unfolded where the payment was parsed, without a join. From stored
facts the three tables are read for one day and joined on their keys plus the day,
so each scan is pruned to that day's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions import rules
from vigil.functions.ordering import with_row_number
from vigil.operators.ingest import HIT_COLUMNS, MATCH_COLUMNS, RESULT_COLUMNS
from vigil.operators.reports import in_period

REVIEW_COLUMNS = (
    "transaction_id", "figurant_id", "match_id", "corr_id", "message_timestamp", "algorithm", "match_value",
    "match_payment_field", "match_payment_value", "list_code", "name_figurant", "president_group",
    "auto_login", "has_exclusion", "exclusion_phrase", "exclusion_name_list", "is_bypass",
    "transaction_resolution", "figurant_resolution", "payment_type", "amount", "payer_inn", "payer_name",
    "receiver_name", "payment_purpose", "rn",
)

# Extra payment columns carried for exports and drill-down.
EXTRA_PAYMENT_COLUMNS = (
    "payment_id", "account_debet", "account_credit", "currency", "currency_control", "payer_account_number",
    "payer_document_type", "payer_bank_name", "payer_bank_account_number", "receiver_inn",
    "receiver_account_number", "receiver_document_type", "receiver_bank_name", "receiver_bank_account_number",
)

RESOLUTION_FILTERS = ("all", "allow", "review", "deny", "empty")

PAGE_ORDER = ("message_timestamp", "match_id")


def _joined(results: DataFrame, hits: DataFrame, matches: DataFrame, start, end, keep_empty: bool) -> DataFrame:
    res = in_period(results, start, end)
    if not keep_empty:
        res = res.filter(F.col("resolution") != F.lit("empty"))
    res = res.withColumnRenamed("resolution", "transaction_resolution")
    hit = in_period(hits, start, end).withColumnRenamed("resolution", "figurant_resolution").drop(
        "timestamp", "batch_id", "match_count")
    mat = in_period(matches, start, end).drop("timestamp", "batch_id")
    return mat.join(hit, ["result_id", "hit_index", "date"]).join(res, ["result_id", "date"])


def unfolded(accepted: DataFrame, start=None, end=None, keep_empty: bool = False) -> DataFrame:
    """The columns of the joined facts for every match, straight from accepted envelopes."""
    acc = in_period(accepted, start, end)
    if not keep_empty:
        acc = acc.filter(F.col("resolution") != F.lit("empty"))
    payment = [c for c in RESULT_COLUMNS if c != "resolution"]
    hits = acc.select(*payment, F.col("resolution").alias("transaction_resolution"), F.explode("hits").alias("h"))
    hit = [f"h.{c}" for c in HIT_COLUMNS if c not in ("result_id", "date", "timestamp", "resolution", "match_count", "batch_id")]
    matches = hits.select(*payment, "transaction_resolution", *hit, F.col("h.resolution").alias("figurant_resolution"), F.explode("h.matches").alias("m"))
    kept = [c for c in matches.columns if c != "m"]
    return matches.select(*kept, *(f"m.{c}" for c in MATCH_COLUMNS if c.startswith(("match_", "algorithm"))))


def report_review(results: DataFrame, hits: DataFrame, matches: DataFrame, day=None, end=None,
                  extra: bool = False) -> DataFrame:
    """Review rows for a day (or a period when `end` is given), numbered per match.

    rn counts the rows of one match; it is 1 whenever the keys are unique.
    The numbering window is partitioned by the join keys, so it reuses the
    join's partitioning instead of adding a shuffle.
    """
    w = Window.partitionBy("result_id", "date", "hit_index", "match_index").orderBy("output_timestamp")
    return _review_rows(_joined(results, hits, matches, day, end, keep_empty=False), F.row_number().over(w), extra)


def review_of(accepted: DataFrame, day=None, end=None, extra: bool = False) -> DataFrame:
    """report_review over accepted envelopes, whose matches are unfolded once each."""
    return _review_rows(unfolded(accepted, day, end), F.lit(1), extra)


def _review_rows(df: DataFrame, rn: Column, extra: bool) -> DataFrame:
    figurant_id = F.concat_ws(":", "result_id", F.col("hit_index").cast("string"))
    df = df.select(
        "*",
        F.col("result_id").alias("transaction_id"),
        figurant_id.alias("figurant_id"),
        F.concat_ws(":", figurant_id, F.col("match_index").cast("string")).alias("match_id"),
        F.col("output_timestamp").alias("message_timestamp"),
    )
    df = df.withColumn("rn", rn.cast("int"))
    cols = list(REVIEW_COLUMNS) + (list(EXTRA_PAYMENT_COLUMNS) + ["date"] if extra else [])
    return df.select(*cols)


def review_by_resolution(review: DataFrame, resolution: str = "review") -> DataFrame:
    """Review rows with rn = 1 whose payment resolution equals the filter.

    'all' keeps every row, bypassed payments included; 'empty' never
    matches; any value outside the accepted filters selects nothing.
    """
    df = review.filter(F.col("rn") == 1)
    if resolution == "all":
        return df
    if resolution not in RESOLUTION_FILTERS:
        return df.filter(F.lit(False))
    return df.filter(F.col("transaction_resolution") == F.lit(resolution))


def review_from_raw(accepted: DataFrame, day) -> DataFrame:
    """Review fields read from the raw JSON, every accepted payment included."""
    df = unfolded(accepted, day, keep_empty=True)
    h = rules.hit_struct(J.parse(F.col("hit_json")), F.col("hit_index"))
    doc = J.parse(F.col("input_json"))
    doc_types = F.transform(J.array_at(doc, "$.payerInfo.documents"), lambda d: J.get(d, "$.documentType"))
    figurant_id = F.concat_ws(":", "result_id", F.col("hit_index").cast("string"))
    df = df.select(
        F.concat_ws(":", figurant_id, F.col("match_index").cast("string")).alias("match_id"),
        "corr_id", "transaction_resolution", h.alias("x"),
        J.get(doc, "$.paymentInfo.amount").alias("amount"),
        F.coalesce(F.array_join(doc_types, ";"), F.lit("")).alias("document_types"),
    )
    return df.select(
        "match_id", "corr_id", "transaction_resolution",
        F.col("x.exclusion_phrase_raw").alias("exclusion_phrase"),
        (F.col("x.exclusion_phrase_raw") != F.lit("")).alias("has_exclusion"),
        F.coalesce(F.col("x.exclusion_name_raw"), F.lit("")).alias("exclusion_name_list"),
        J.get(J.parse(F.col("x.hit_json")), "$.autoLogin").alias("auto_login"),
        "amount", "document_types",
    )


DUPLICATE_KEY = ("corr_id", "list_code", "name_figurant", "match_payment_field", "match_value")


def dedupe_review(review: DataFrame) -> DataFrame:
    """Copies per business key of a review row; only keys seen more than once.

    A plain grouped count: it aggregates partially before the shuffle, so a
    payment redelivered many times does not load one task.
    """
    counts = review.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return counts.filter(F.col("copies") > 1).select(
        *DUPLICATE_KEY, "copies", (F.col("copies") - 1).alias("duplicates")).orderBy(*DUPLICATE_KEY)


def search_review(review: DataFrame, account_prefix=None, after=None, match_value=None,
                  receiver_name=None) -> DataFrame:
    """Optional drill-down predicates over review rows, newest first."""
    df = review.filter(F.col("rn") == 1)
    if account_prefix is not None:
        df = df.filter(F.col("payer_account_number").startswith(account_prefix))
    if after is not None:
        df = df.filter(F.col("message_timestamp") > F.lit(after).cast("timestamp"))
    if match_value is not None:
        df = df.filter(F.col("match_value") == F.lit(match_value))
    if receiver_name is not None:
        df = df.filter(F.col("receiver_name") == F.lit(receiver_name))
    return df.orderBy(F.col("message_timestamp").desc(), "match_id")


MAX_PAGE = 1000


def page_report(rows: DataFrame, limit: int = 100, offset: int = 0,
                order: tuple[str, ...] = PAGE_ORDER) -> DataFrame:
    """One page of rows in a total order, with the total and whether more rows follow.

    The page is a bounded top-k (offset + limit rows per task); the total is
    one scalar count.
    """
    limit = min(max(int(limit), 0), MAX_PAGE)
    offset = max(int(offset), 0)
    total = rows.count()
    page = rows.orderBy(*order).offset(offset).limit(limit) if offset else rows.orderBy(*order).limit(limit)
    return page.select("*", F.lit(total).cast("bigint").alias("total_records"),
                       F.lit(offset + limit < total).alias("has_more"))


def number_in_page_order(rows: DataFrame, name: str = "row_number") -> DataFrame:
    """Review rows numbered from 1 in page order."""
    return with_row_number(rows, [F.col(c) for c in PAGE_ORDER], name)


def top_subjects(accepted: DataFrame, as_of, k: int = 10, days: int = 7) -> DataFrame:
    """Listed subjects with the most matches in the days before as_of; ties by name."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    since = as_of_ts - F.make_dt_interval(F.lit(days))
    recent = accepted.filter((F.col("date") >= F.to_date(since)) & (F.col("date") <= F.to_date(as_of_ts))
                             & (F.col("output_timestamp") >= since) & (F.col("output_timestamp") < as_of_ts))
    hits = recent.select(F.explode("hits").alias("h")).select("h.name_figurant", "h.match_count").filter("match_count > 0")
    counts = hits.groupBy("name_figurant").agg(F.sum("match_count").cast("bigint").alias("matches"))
    return counts.orderBy(F.col("matches").desc(), "name_figurant").limit(k)
