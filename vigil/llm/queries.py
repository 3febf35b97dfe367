"""Named corpus jobs: each reads the tables under a folder, `<folder>/<table>.parquet`, and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bpe_automaton import decode_ids, encode_texts
from vigil.llm.fill_middle import fill_in_middle, restore_texts
from vigil.llm.html_text import extract_text
from vigil.llm.mixing import mix_sources
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.neighbours import nearest_vectors
from vigil.llm.packing import pack_sequences
from vigil.llm.quality import COUNTS, fit_quality, judge_quality
from vigil.llm.repeated_bytes import repeat_digests
from vigil.llm.repeated_passages import passage_digests
from vigil.llm.sharding import shard_documents
from vigil.llm.storage import small_table
from vigil.llm.url_rules import judge_urls
from vigil.llm.whitening import whiten_vectors
from vigil.sources.tables import read_table

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into sequences of at most 2,048 tokens."""
    return pack_sequences(read_table(spark, root, "documents"), word_tokenizer())


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url with the rule that decides and its verdict."""
    rules = small_table(spark, URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mixture of all sources takes of each document."""
    return mix_sources(read_table(spark, root, "documents")).drop("spans")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = read_table(spark, root, "documents")
    return judge_quality(docs, fit_quality(docs, read_table(spark, root, "labels"))).select("doc_id", *COUNTS, "base_failed", "kept", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_vectors(read_table(spark, root, "embeddings"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of all documents with nearly equal bytes."""
    return shard_documents(read_table(spark, root, "documents"), shards=8).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), size=4, percent=85)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words left once passages of 20 words that occur earlier are removed."""
    return passage_digests(read_table(spark, root, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes left once strings of 400 bytes that occur elsewhere are removed."""
    return repeat_digests(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the four main components, scaled to variance 1."""
    return whiten_vectors(read_table(spark, root, "embeddings"))


def fill_in_middle_samples(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle sample and of the text restored from it."""
    samples = restore_texts(fill_in_middle(read_table(spark, root, "documents")))
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), word_tokenizer()), word_tokenizer())
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
