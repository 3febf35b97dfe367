"""Named jobs over the ingest stages and the fact tables they produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions import rules
from vigil.functions.periods import normalise
from vigil.operators import ingest as I
from vigil.operators import reports as R
from vigil.plans.common import DEFAULT_END, DEFAULT_START, ingest, pick
from vigil.sources import tables


def unpack_batches(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of every valid batch with a 1-based index and typed envelope fields."""
    return pick(ingest(spark, root).envelopes,
                "batch_id record_index input_timestamp_text output_timestamp_text input_json output_json "
                "input_kafka_partition raw_partition input_kafka_offset input_kafka_headers output_kafka_headers")


def validate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Per envelope, the first required field that is null, if any."""
    env = ingest(spark, root).envelopes
    field = I.first_null_field()
    return env.select("batch_id", "record_index",
                      F.when(field.isNotNull(), F.lit(I.PARAM_NULL)).alias("error_code"),
                      field.alias("null_field"))


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected envelope with its error code and correlation id."""
    return pick(ingest(spark, root).envelope_dead_letters,
                "batch_id record_index error_code corr_id input_json output_json kafka_partition kafka_offset")


RESULT_CONTRACT = ("result_id date corr_id input_timestamp output_timestamp payment_type resolution has_bypass "
                   "list_codes amount payer_inn payer_name receiver_name payment_purpose")


def flatten_results(spark: SparkSession, root: str) -> DataFrame:
    """One results row per accepted envelope."""
    return pick(ingest(spark, root).results, RESULT_CONTRACT)


def explode_hits(spark: SparkSession, root: str) -> DataFrame:
    """One row per hit of each accepted envelope."""
    return pick(ingest(spark, root).hits,
                "result_id hit_index date list_code name_figurant president_group auto_login resolution "
                "bypass_name is_bypass has_exclusion exclusion_phrase exclusion_name_list")


def explode_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per match of each accepted hit."""
    return pick(ingest(spark, root).matches,
                "result_id hit_index match_index date algorithm match_value match_payment_field "
                "match_payment_value")


def scan_period(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Results of a normalised period; an end before the start selects nothing."""
    return pick(R.in_period(ingest(spark, root).results, start, end), "result_id date corr_id resolution")


def _response_hits(spark: SparkSession, root: str) -> DataFrame:
    """Responses, one per broker position, with their parsed hits."""
    resp = tables.screening_responses(spark, root).dropDuplicates(["msg_partition", "msg_offset"])
    doc = J.parse(F.col("value"))
    return resp.select("msg_partition", "msg_offset", doc.alias("doc")).filter(F.col("doc").isNotNull()).select(
        "msg_partition", "msg_offset", rules.hit_structs(F.col("doc")).alias("hits"),
        J.present(F.col("doc"), rules.HITS).alias("hits_present"))


def classify_hits(spark: SparkSession, root: str) -> DataFrame:
    """Resolution of every raw hit of every response."""
    df = _response_hits(spark, root).select("msg_partition", "msg_offset", F.explode("hits").alias("h"))
    return df.select("msg_partition", "msg_offset", F.col("h.hit_index"), F.col("h.resolution"))


def classify_payments(spark: SparkSession, root: str) -> DataFrame:
    """Resolution of every parseable response from its hits."""
    return _response_hits(spark, root).select(
        "msg_partition", "msg_offset", rules.payment_resolution(F.col("hits")).alias("resolution"))


def flag_bypass(spark: SparkSession, root: str) -> DataFrame:
    """Whether any hit of each parseable response carries a bypass name."""
    return _response_hits(spark, root).select(
        "msg_partition", "msg_offset", rules.bypass_flag(F.col("hits")).alias("has_bypass"))


def collect_list_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct list codes of each response whose hits are an array or missing."""
    return _response_hits(spark, root).filter(F.col("hits").isNotNull()).select(
        "msg_partition", "msg_offset", rules.list_codes(F.col("hits")).alias("list_codes"))


def extract_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Stored exclusion flag, phrase text and name list of every raw hit."""
    df = _response_hits(spark, root).select("msg_partition", "msg_offset", F.explode("hits").alias("h"))
    return df.select("msg_partition", "msg_offset", F.col("h.hit_index"), F.col("h.has_exclusion"),
                     F.col("h.exclusion_phrase"), F.col("h.exclusion_name_list"))


def hit_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.hit_count_distribution(ingest(spark, root).results)


def match_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.match_count_distribution(ingest(spark, root).hits)


def period_or_none(start, end):
    return normalise(start, end)
