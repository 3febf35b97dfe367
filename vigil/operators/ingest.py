"""Ingest of JSON envelope batches into results, hits, matches and dead letters.

A batch is one JSON array of envelopes, each pairing a payment message with
its screening response. The envelope layer is read as text (so rejected
payloads keep their original key order), each embedded document is parsed
once into VARIANT, and every envelope is checked
in a fixed order, and either accepted whole (one results row, its hits and
their matches) or rejected whole into the dead letters. Acceptance is
decided before any explode, so a record is all or nothing, and the work is a
chain of projections and two generators: no shuffle beyond picking the
latest copy of each resubmitted batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions import rules
from vigil.functions.periods import round_to_millis

# Required envelope fields, in the order their absence is reported.
REQUIRED_FIELDS = ("input_timestamp", "output_timestamp", "input_json", "output_json")

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text a SQL NUMERIC accepts: optional sign, digits with an optional point,
# optional exponent, surrounding blanks, and the special values.
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:[+-]?(nan|inf|infinity)))\s*$"

# Payment fields copied to results: column, path in the payment document.
PAYMENT_FIELDS = (
    ("payment_id", "$.paymentInfo.paymentId"),
    ("payment_purpose", "$.paymentInfo.paymentPurpose"),
    ("account_debet", "$.paymentInfo.accountDebet"),
    ("account_credit", "$.paymentInfo.accountCredit"),
    ("currency", "$.paymentInfo.currency"),
    ("currency_control", "$.paymentInfo.currencyControl"),
    ("payer_inn", "$.payerInfo.payerInn"),
    ("payer_name", "$.payerInfo.payerName"),
    ("payer_account_number", "$.payerInfo.payerAccountInfo.payerAccountNumber"),
    ("payer_document_type", "$.payerInfo.payerDocumentType"),
    ("payer_bank_name", "$.payerBankInfo.payerBankName"),
    ("payer_bank_account_number", "$.payerBankInfo.payerBankAccountNumber"),
    ("receiver_account_number", "$.receiverInfo.receiverAccountInfo.receiverAccountNumber"),
    ("receiver_name", "$.receiverInfo.receiverName"),
    ("receiver_inn", "$.receiverInfo.receiverInn"),
    ("receiver_bank_name", "$.receiverBankInfo.receiverBankName"),
    ("receiver_bank_account_number", "$.receiverBankInfo.receiverBankAccountNumber"),
    ("receiver_document_type", "$.receiverInfo.receiverDocumentType"),
)

# Error codes, as SQLSTATE-style classes.
PARAM_NULL = "PARAM_NULL"
BAD_DATETIME = "22007"
BAD_TEXT_REPRESENTATION = "22P02"
BAD_JSON_SHAPE = "22023"
TOO_LONG = "22001"
MISSING_VALUE = "23502"
BATCH_INVALID = "BATCH_INVALID"


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of df where cond holds, selected by a generator rather than a filter.

    A filter would be pushed below the projection that parses the JSON and
    would inline that parsing into its predicate, once per reference. A
    generator keeps the parsed columns as computed attributes, so each
    document is parsed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(F.coalesce(cond, F.lit(False)), F.array(row))))


# Most batch ids occur once; the ids seen more than once are broadcast to
# route only their copies through a shuffle, up to this many ids.
REPEATED_IDS_BROADCAST_ROWS = 2_000_000


def latest_copy(batches: DataFrame) -> DataFrame:
    """One row per batch id: the copy with the latest received_at (then the greatest body).

    max over (received_at, body) aggregates partially before the shuffle, so
    a batch id resubmitted many times costs one row per map task.
    """
    latest = F.max(F.struct("received_at", "body")).alias("latest")
    return batches.groupBy("batch_id").agg(latest).select("batch_id", "latest.received_at", "latest.body")


def latest_batches(batches: DataFrame) -> DataFrame:
    """One row per batch id, the latest copy replacing earlier ones.

    Only the copies of resubmitted ids are shuffled: the ids are counted on
    the batch_id column alone, and when the repeated ones are few enough to
    broadcast, every other batch passes straight from the scan to parsing
    without its body crossing the network. Past that size all batches go
    through the one aggregate.
    """
    repeated = (batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1).select("batch_id"))
    n_repeated = repeated.count()
    if n_repeated > REPEATED_IDS_BROADCAST_ROWS:
        return latest_copy(batches)
    once = batches.select("batch_id", "received_at", "body")
    if n_repeated == 0:
        return once
    ids = F.broadcast(repeated)
    return once.join(ids, "batch_id", "left_anti").unionByName(latest_copy(batches.join(ids, "batch_id", "left_semi")))


# The envelope fields as text: strings unquoted, objects and arrays as their
# JSON text in the original key order, JSON null and missing keys as NULL.
ENVELOPE_TEXT = (
    "struct<input_timestamp:string,output_timestamp:string,input_json:string,output_json:string,"
    "input_kafka_partition:string,input_kafka_offset:string,input_kafka_headers:string,output_kafka_headers:string>"
)


def parse_batches(batches: DataFrame) -> DataFrame:
    """Batch-level parse: the array elements as JSON text and whether the batch is valid.

    Valid: the body is a non-empty JSON array whose first element has a
    non-null input_timestamp.
    """
    # The parsed array comes out of a generator, so the validity test below
    # reads it as a column instead of parsing the body again for each use.
    parsed = F.inline(F.array(F.struct(F.from_json(F.col("body"), "array<string>").alias("records"))))
    staged = batches.select("batch_id", "received_at", "body", parsed)
    records = F.col("records")
    first_ts = F.from_json(F.get(records, 0), ENVELOPE_TEXT)["input_timestamp"]
    is_array = F.ltrim(F.col("body")).startswith("[")
    valid = F.coalesce(is_array & records.isNotNull() & (F.size(records) > 0) & first_ts.isNotNull(), F.lit(False))
    return staged.select("*", valid.alias("valid"))


def refused_batches(parsed: DataFrame) -> DataFrame:
    """Dead-letter rows for refused batches, one per batch."""
    return rows_where(parsed, ~F.col("valid")).select(
        "batch_id",
        F.lit(0).alias("record_index"),
        F.col("received_at"),
        F.lit(BATCH_INVALID).alias("error_code"),
        F.lit("batch is not a non-empty JSON array whose first record has input_timestamp").alias("error_message"),
        F.concat(F.lit("batch_"), F.col("batch_id").cast("string")).alias("corr_id"),
        F.col("body").alias("input_json"),
        F.lit(None).cast("string").alias("output_json"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
    )


def unpack(parsed: DataFrame) -> DataFrame:
    """One row per envelope of each valid batch, with its fields as text and typed."""
    env = parsed.select(
        "batch_id", "received_at", F.posexplode(F.when(F.col("valid"), F.col("records"))).alias("pos", "text")
    ).select("batch_id", "received_at", "pos", F.from_json("text", ENVELOPE_TEXT).alias("e"))
    e = F.col("e")
    part_text = e["input_kafka_partition"]
    off_text = e["input_kafka_offset"]

    def to_int(t: Column, type_: str) -> Column:
        return F.when(t.isNull(), F.lit(-1).cast(type_)).when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast(type_))

    return env.select(
        "batch_id",
        (F.col("pos") + 1).cast("int").alias("record_index"),
        "received_at",
        e["input_timestamp"].alias("input_timestamp_text"),
        e["output_timestamp"].alias("output_timestamp_text"),
        e["input_json"].alias("input_json"),
        e["output_json"].alias("output_json"),
        to_int(part_text, "int").alias("input_kafka_partition"),
        part_text.alias("raw_partition"),
        to_int(off_text, "bigint").alias("input_kafka_offset"),
        off_text.alias("raw_offset"),
        e["input_kafka_headers"].alias("input_kafka_headers"),
        e["output_kafka_headers"].alias("output_kafka_headers"),
    )


def first_null_field() -> Column:
    """Name of the first required field that is null, in the fixed order."""
    expr = F.lit(None).cast("string")
    for name in reversed(REQUIRED_FIELDS):
        col = "input_timestamp_text" if name == "input_timestamp" else (
            "output_timestamp_text" if name == "output_timestamp" else name)
        expr = F.when(F.col(col).isNull(), F.lit(name)).otherwise(expr)
    return expr


def _timestamp(text: Column) -> Column:
    return round_to_millis(text.try_cast("timestamp_ntz").cast("timestamp"))


def check(envelopes: DataFrame) -> DataFrame:
    """Parse both documents and attach hits, matches and the first failing check.

    error_code is NULL for accepted envelopes. The checks, in order: a null
    required field; an invalid timestamp; a non-integer partition or offset;
    an unparseable response or hits that are not an array; a bad amount or
    auto-login; an over-long correlation id or payment type; a missing one;
    phrases or matches that are not arrays; an over-long algorithm.
    """
    out_doc = J.parse(F.col("output_json"))
    in_doc = J.parse(F.col("input_json"))
    staged = envelopes.select(
        "*",
        first_null_field().alias("null_field"),
        _timestamp(F.col("input_timestamp_text")).alias("input_timestamp"),
        _timestamp(F.col("output_timestamp_text")).alias("output_timestamp"),
        out_doc.alias("out_doc"),
        in_doc.alias("in_doc"),
    )
    out_v, in_v = F.col("out_doc"), F.col("in_doc")
    hits = rules.hit_structs(out_v)
    staged = staged.select(
        "*",
        hits.alias("hits"),
        J.get(out_v, "$.headerInfo.corrId").alias("corr_id"),
        J.get(in_v, "$.paymentInfo.paymentType").alias("payment_type_raw"),
        J.get(in_v, "$.paymentInfo.amount").alias("amount_raw"),
        F.coalesce(
            J.get(out_v, "$.headerInfo.corrId"), J.get(out_v, "$.corrId"),
            F.concat(F.lit("record_"), F.col("record_index").cast("string")),
        ).alias("error_corr_id"),
    )
    h = F.col("hits")
    amount = F.col("amount_raw")
    corr, ptype = F.col("corr_id"), F.col("payment_type_raw")
    checks = [
        (F.col("null_field").isNotNull(), F.lit(PARAM_NULL),
         F.concat(F.lit("Parameter "), F.col("null_field"), F.lit(" is null"))),
        (F.col("input_timestamp").isNull() | F.col("output_timestamp").isNull(), F.lit(BAD_DATETIME),
         F.lit("timestamp is not a valid date-time")),
        (F.col("input_kafka_partition").isNull() | F.col("input_kafka_offset").isNull(),
         F.lit(BAD_TEXT_REPRESENTATION), F.lit("partition or offset is not an integer")),
        (out_v.isNull(), F.lit(BAD_JSON_SHAPE), F.lit("output_json is not valid JSON")),
        (h.isNull(), F.lit(BAD_JSON_SHAPE), F.lit("searchCheckResultKCKH is not an array")),
        (amount.isNotNull() & ~amount.rlike(DECIMAL_TEXT), F.lit(BAD_TEXT_REPRESENTATION),
         F.lit("amount is not a decimal")),
        (F.exists(h, lambda x: ~x["auto_login_valid"]), F.lit(BAD_TEXT_REPRESENTATION),
         F.lit("autoLogin is not a boolean")),
        ((F.char_length(corr) > 100) | (F.char_length(ptype) > 20), F.lit(TOO_LONG),
         F.lit("corrId over 100 or paymentType over 20 characters")),
        (corr.isNull() | ptype.isNull(), F.lit(MISSING_VALUE), F.lit("corrId or paymentType is missing")),
        (F.exists(h, lambda x: x["phrases_not_array"] | x["match_not_array"]), F.lit(BAD_JSON_SHAPE),
         F.lit("phrasesToExclude or match is not an array")),
        (F.exists(h, lambda x: F.exists(x["matches"], lambda m: m["algorithm_length"] > 100)),
         F.lit(TOO_LONG), F.lit("algorithm over 100 characters")),
    ]
    code = F.lit(None).cast("string")
    message = F.lit(None).cast("string")
    for cond, c, msg in reversed(checks):
        code = F.when(F.coalesce(cond, F.lit(False)), c).otherwise(code)
        message = F.when(F.coalesce(cond, F.lit(False)), msg).otherwise(message)
    return staged.select("*", code.alias("error_code"), message.alias("error_message"))


def dead_letters(checked: DataFrame) -> DataFrame:
    """Rejected envelopes, kept whole with code, message and correlation id."""
    return rows_where(checked, F.col("error_code").isNotNull()).select(
        "batch_id",
        "record_index",
        "received_at",
        "error_code",
        "error_message",
        F.col("error_corr_id").alias("corr_id"),
        "input_json",
        "output_json",
        F.col("input_kafka_partition").alias("kafka_partition"),
        F.col("input_kafka_offset").alias("kafka_offset"),
        "input_timestamp_text",
        "output_timestamp_text",
        "raw_partition",
        "raw_offset",
        "input_kafka_headers",
        "output_kafka_headers",
        F.concat(F.lit("batch "), F.col("batch_id").cast("string"), F.lit(" record "),
                 F.col("record_index").cast("string")).alias("function_context"),
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Accepted envelopes with their keys, day and payment-level rule outputs."""
    h = F.col("hits")
    in_v = F.col("in_doc")
    payment = [F.coalesce(J.get(in_v, path), F.lit("")).alias(name) for name, path in PAYMENT_FIELDS]
    key = F.concat_ws(":", F.col("batch_id").cast("string"), F.col("record_index").cast("string"))
    if "result_key" in checked.columns:
        key = F.coalesce(F.col("result_key"), key)
    return rows_where(checked, F.col("error_code").isNull()).select(
        key.alias("result_id"),
        F.to_date("output_timestamp").alias("date"),
        "corr_id",
        "input_timestamp",
        "output_timestamp",
        F.coalesce(F.col("payment_type_raw"), F.lit("")).alias("payment_type"),
        rules.payment_resolution(h).alias("resolution"),
        rules.bypass_flag(h).alias("has_bypass"),
        rules.list_codes(h).alias("list_codes"),
        F.trim(F.col("amount_raw")).alias("amount"),
        *payment,
        "input_kafka_partition",
        "input_kafka_offset",
        "input_kafka_headers",
        "output_kafka_headers",
        "input_json",
        "output_json",
        "batch_id",
        "record_index",
        F.col("received_at").alias("created_date"),
        F.size(h).alias("hit_count"),
        "hits",
    )


RESULT_COLUMNS = (
    "result_id", "date", "corr_id", "input_timestamp", "output_timestamp", "payment_type", "resolution",
    "has_bypass", "list_codes", "amount", *[name for name, _ in PAYMENT_FIELDS],
    "input_kafka_partition", "input_kafka_offset", "input_kafka_headers", "output_kafka_headers",
    "input_json", "output_json", "batch_id", "record_index", "created_date", "hit_count",
)

HIT_COLUMNS = (
    "result_id", "hit_index", "date", "timestamp", "list_code", "name_figurant", "president_group",
    "auto_login", "resolution", "bypass_name", "is_bypass", "has_exclusion", "exclusion_phrase",
    "exclusion_name_list", "match_count", "hit_json", "batch_id",
)

MATCH_COLUMNS = (
    "result_id", "hit_index", "match_index", "date", "timestamp", "algorithm", "match_value",
    "match_payment_field", "match_payment_value", "match_json", "batch_id",
)


def results_of(acc: DataFrame) -> DataFrame:
    """The results fact table: one row per accepted envelope."""
    return acc.select(*RESULT_COLUMNS)


def hits_of(acc: DataFrame) -> DataFrame:
    """The hits fact table: one row per element of each accepted response's hits."""
    exploded = acc.select("result_id", "date", "output_timestamp", "batch_id", F.explode("hits").alias("h"))
    return exploded.select(
        "result_id", F.col("h.hit_index"), "date", F.col("output_timestamp").alias("timestamp"),
        F.col("h.list_code"), F.col("h.name_figurant"), F.col("h.president_group"), F.col("h.auto_login"),
        F.col("h.resolution"), F.col("h.bypass_name"), F.col("h.is_bypass"), F.col("h.has_exclusion"),
        F.col("h.exclusion_phrase"), F.col("h.exclusion_name_list"), F.col("h.match_count"),
        F.col("h.hit_json"), "batch_id",
    )


def matches_of(acc: DataFrame) -> DataFrame:
    """The matches fact table: one row per element of each accepted hit's match array."""
    hits = acc.select("result_id", "date", "output_timestamp", "batch_id", F.explode("hits").alias("h"))
    exploded = hits.select(
        "result_id", "date", "output_timestamp", "batch_id", F.col("h.hit_index").alias("hit_index"),
        F.explode("h.matches").alias("m"),
    )
    return exploded.select(
        "result_id", "hit_index", F.col("m.match_index"), "date", F.col("output_timestamp").alias("timestamp"),
        F.col("m.algorithm"), F.col("m.match_value"), F.col("m.match_payment_field"),
        F.col("m.match_payment_value"), F.col("m.match_json"), "batch_id",
    )


def batch_summary(parsed: DataFrame, checked: DataFrame) -> DataFrame:
    """Per valid batch: total, accepted and rejected records, rejected indexes ascending."""
    per_batch = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("error_code").isNull()).alias("success_count"),
        F.count_if(F.col("error_code").isNotNull()).alias("error_count"),
        F.array_sort(F.collect_list(F.when(F.col("error_code").isNotNull(), F.col("record_index")))).alias("error_ids"),
    )
    return per_batch.select(
        "batch_id",
        F.col("total_records").cast("bigint"),
        F.col("success_count").cast("bigint"),
        F.col("error_count").cast("bigint"),
        F.col("error_ids").cast("array<int>"),
    )


def parse_parallelism(spark) -> int:
    """Tasks for the parsing stage: JSON parsing is CPU-bound, so use every core."""
    return max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread_for_parsing(latest: DataFrame, source: DataFrame) -> DataFrame:
    """The latest batches, spread over every core when the source is read in fewer tasks than that.

    A large input is read in many splits and is parsed where it is read;
    only a small one (a few row groups, so a few tasks) is worth shuffling
    so that parsing does not run on a few cores.
    """
    n = parse_parallelism(source.sparkSession)
    if source.rdd.getNumPartitions() >= n:
        return latest
    return latest.repartition(n, "batch_id")


class Ingest:
    """The staged DataFrames of one ingest over a set of batches, with the latest or every copy of each."""

    def __init__(self, batches: DataFrame, every_copy: bool = False):
        self.parsed = parse_batches(spread_for_parsing(batches if every_copy else latest_batches(batches), batches))
        self.envelopes = unpack(self.parsed)
        self.checked = check(self.envelopes)
        self.accepted = accepted(self.checked)

    def persist(self) -> "Ingest":
        """Keep the checked envelopes for several writes; each is parsed once."""
        self.checked = self.checked.persist()
        self.accepted = accepted(self.checked)
        return self

    def unpersist(self) -> None:
        self.checked.unpersist()

    @property
    def results(self) -> DataFrame:
        return results_of(self.accepted)

    @property
    def hits(self) -> DataFrame:
        return hits_of(self.accepted)

    @property
    def matches(self) -> DataFrame:
        return matches_of(self.accepted)

    @property
    def dead_letters(self) -> DataFrame:
        return dead_letters(self.checked).unionByName(refused_batches(self.parsed), allowMissingColumns=True)

    @property
    def envelope_dead_letters(self) -> DataFrame:
        return dead_letters(self.checked)

    @property
    def summary(self) -> DataFrame:
        return batch_summary(self.parsed, self.checked)
