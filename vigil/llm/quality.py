"""Quality rules: cheap counts per document and a hashed n-gram likelihood ratio.

The raw corpus and the trusted documents (labelled good) each get a
multinomial over hashed 4-byte n-grams. A document's score is the mean
log-likelihood ratio of its n-grams, so long and short texts compare. The
threshold is the one that best separates the labelled documents.

The raw counts cover every document. Labelled documents are only needed to fit,
and a sample of bounded size is used (`sample`).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.kernels import Block, SpanHash, blocks, covered, mix, words

GRAM = 4
BUCKET_BITS = 14
SCALE = 1 << 20
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityModel(NamedTuple):
    """Scaled log-likelihood ratio of each n-gram bucket, and the least mean ratio that passes."""

    weights: np.ndarray
    threshold: float


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram at each byte; the last three bytes start none."""
    wide = data.astype(np.uint32)
    gram = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _row_sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[np.maximum(begin, end)] - total[begin]


def repeated(row: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which items have an equal one (earlier or later) in the same row."""
    key = mix(digest ^ mix(row.astype(np.uint64)))
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(key), bool)
    return twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key


def _repeated_lines(block: Block, spans: SpanHash, word_start: np.ndarray) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate((block.offsets[:-1], breaks + 1)))
    row = np.searchsorted(block.offsets, start, "right") - 1
    end = np.append(start[1:], len(block.data))
    end = end - np.isin(end - 1, breaks) * (end > start)
    filled = (np.searchsorted(word_start, end) > np.searchsorted(word_start, start)) & (row < len(block.offsets) - 1)
    row, digest = row[filled], spans(start[filled], end[filled])
    again = repeated(row, digest)
    row, digest = row[again], digest[again]
    firsts = np.unique(np.stack((row.astype(np.uint64), digest)), axis=1)[0].astype(np.int64)
    texts = len(block.offsets) - 1
    return np.bincount(row, minlength=texts) - np.bincount(firsts, minlength=texts)


def measure(block: Block) -> dict[str, np.ndarray]:
    """The counts of each text of a block."""
    found, spans, texts = words(block), SpanHash(block.data), len(block.offsets) - 1
    points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    row = np.repeat(np.arange(texts), np.diff(found.first))
    in_windows = np.zeros(len(row), np.int64)
    if len(row) >= 5:
        at = np.flatnonzero(row[4:] == row[:-4])
        twice = at[repeated(row[at], SpanHash(spans(found.start, found.end))(at, at + 5))]
        in_windows = covered(twice, twice + 5, len(row))
    return {
        "n_words": np.diff(found.first),
        "word_chars": _row_sums(points[found.end] - points[found.start], found.first[:-1], found.first[1:]),
        "n_symbols": _row_sums(SYMBOLS[block.data], block.offsets[:-1], block.offsets[1:]),
        "n_dup_lines": _repeated_lines(block, spans, found.start),
        "n_repeat_words": _row_sums(in_windows, found.first[:-1], found.first[1:]),
    }


def fails_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or over a fifth of the words in repeated five-word windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def score(block: Block, weights: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio of each text's n-grams; 0 without any. Sums are of integers, so reruns agree."""
    if len(block.data) < GRAM:
        return np.zeros(len(block.offsets) - 1)
    begin, end = block.offsets[:-1], block.offsets[1:] - GRAM + 1
    begin = np.minimum(begin, len(block.data) - GRAM + 1)
    return _row_sums(weights[_buckets(block.data)], begin, end) / np.maximum(end - begin, 1) / SCALE


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> QualityModel:
    """Fit the n-gram ratio on all of `docs` (doc_id, text) and on labelled ones (doc_id, quality, toxic).

    Of the labels, the `sample` documents with the least hash of their id are
    used; a document with contradicting labels counts as bad. Documents that the
    base counts reject don't move the threshold. Without good or bad labels
    the threshold lets everything pass.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for block in blocks(batches):
            if len(block.data) < GRAM:
                continue
            good = np.asarray(block.rows.column("good").fill_null(0)) - np.asarray(block.rows.column("toxic").fill_null(0)) > 0
            lengths = np.diff(block.offsets)
            inside = np.repeat(block.offsets[1:], lengths)[: -GRAM + 1] - np.arange(len(block.data) - GRAM + 1) >= GRAM
            gram, trusted = _buckets(block.data), np.repeat(good, lengths)[: -GRAM + 1]
            total[0] += np.bincount(gram[inside], minlength=1 << BUCKET_BITS)
            total[1] += np.bincount(gram[inside & trusted], minlength=1 << BUCKET_BITS)
        kind, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(bucket), pa.array(total[kind, bucket])], ["kind", "bucket", "n"])

    counts = np.ones((2, 1 << BUCKET_BITS))
    for kind, bucket, n in texts.mapInArrow(count, "kind long, bucket long, n long").groupBy("kind", "bucket").agg(F.sum("n")).collect():
        counts[kind, bucket] += n
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    weights = np.round((share[1] - share[0]) * SCALE).astype(np.int64)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            passed = ~fails_base(measure(block))
            yield pa.RecordBatch.from_arrays([block.rows.column("good").filter(pa.array(passed)).cast(pa.int64()), pa.array(score(block, weights)[passed])], ["good", "score"])

    rated = texts.where("good is not null").mapInArrow(rate, "good long, score double").collect()
    return QualityModel(weights, _best_cut([r.score for r in rated if r.good > 0], [r.score for r in rated if r.good <= 0]))


def _best_cut(good: list[float], bad: list[float]) -> float:
    """The cut with the highest share of good scores above plus bad ones below, midway between its neighbours."""
    if not good or not bad:
        return -np.inf
    good, bad = np.sort(good), np.sort(bad)
    places = np.unique(np.concatenate((good, bad)))
    cuts = np.concatenate(([places[0] - 1], (places[1:] + places[:-1]) / 2))
    gain = np.searchsorted(bad, cuts) / len(bad) - np.searchsorted(good, cuts) / len(good)
    return float(cuts[np.argmax(gain)])


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Counts and verdict of every document: doc_id, the five counts, base_failed, score, kept.

    Null and empty texts have no words and fail. Repeated rows are judged alike,
    and other columns of `docs` are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts = measure(block)
            failed, ratio = fails_base(counts), score(block, model.weights)
            columns = [block.rows.column("doc_id"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(failed), pa.array(~failed & (ratio >= model.threshold)), pa.array(ratio)], ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    kinds = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, f"doc_id long, {kinds}, base_failed boolean, kept boolean, score double")


def keep_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text passes.

    Null and empty texts fail, repeated rows stay or go together, and no rows give no rows.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.rows.filter(pa.array(~fails_base(measure(block)) & (score(block, model.weights) >= model.threshold)))

    return docs.mapInArrow(keep, docs.schema)
