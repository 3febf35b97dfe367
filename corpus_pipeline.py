"""Training sequences from raw documents, in five stages.

Each stage takes what the one before it kept, and is written before the next begins:
poor documents go, one document of each near-duplicate group stays, strings
that occur more than once are removed, the sources are mixed to their target
weights, and the mixture is packed into sequences of fixed length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.mixing import mixed_documents
from vigil.llm.near_duplicates import without_near_duplicates
from vigil.llm.packing import pack_sequences
from vigil.llm.quality import fit_quality, keep_quality
from vigil.llm.queries import word_tokenizer
from vigil.llm.repeated_bytes import remove_repeated_bytes
from vigil.llm.repeated_passages import remove_repeated_passages
from vigil.llm.storage import discard, listing, stored
from vigil.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the number of characters in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, fitted on the labelled ones."""
    return keep_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 400 bytes or more that occur elsewhere too, then all but the first copy of passages of 50 words or more."""
    with listing(done := []):
        rest = remove_repeated_bytes(docs)
    rest = stored(rest, "without-repeated-bytes")
    discard(spark, done)
    return _counted(remove_repeated_passages(rest, window=50))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its weight."""
    return _counted(mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixture into sequences of at most 2,048 tokens, with the token ids to train on."""
    return pack_sequences(docs, word_tokenizer(), with_ids=True)


_inner_tables: list[str] = []


def _stage(work: Stage) -> Stage:
    """Free the space of the tables that the stage before made for itself, whose result is written by now."""

    def begin(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _inner_tables)
        with listing(_inner_tables):
            return work(spark, docs, sf_dir)

    return begin


STAGES = [
    ("quality rules", _stage(keep_good_documents)),
    ("near duplicates", _stage(keep_one_of_each)),
    ("repeated text", _stage(drop_repeated_text)),
    ("source mixture", _stage(mix_to_weights)),
    ("packing", _stage(pack)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under `sf_dir`; each result is stored in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    discard(spark, _inner_tables)
    return docs
