"""Removal of long byte strings that occur more than once, by a depth-limited radix sort.

Suffixes are told apart from the most significant digit on, and only as deep as
the threshold: first by an anchor (a short string that every equal window
shares), then by the bytes common to a few neighbouring suffixes, last by all
bytes up to the threshold. After each pass only suffixes that still share their
group go on, and neighbours whose joint text is repeated leave as a whole. What is
left in one group at the end are exactly the repeated windows.

Groups are only counted, never gathered, so a string that a third of all
documents hold costs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.kernels import Block, SpanHash, anchors, blocks, covered, signed
from vigil.llm.storage import own_names, stored, text_key, with_company

ANCHOR_BYTES = 32
NEIGHBOURS = 16
_SPAN = "key long, start long, count long, anchor long, digit long, whole long"


class Repeats(NamedTuple):
    """Texts that may hold repeated windows (key, text), and runs of such windows (key, start, count)."""

    texts: DataFrame
    runs: DataFrame


def _rows(block: Block, row: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray, digit: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    """Runs of windows as rows, with places counted from the start of their text."""
    first = block.offsets[row]
    columns = [block.rows.column("key").take(pa.array(row)), *(pa.array(x) for x in (start - first, count, anchor - first, signed(digit), signed(whole)))]
    return pa.RecordBatch.from_arrays(columns, ["key", "start", "count", "anchor", "digit", "whole"])


def _runs_of(block: Block) -> tuple[np.ndarray, ...]:
    """The listed runs of a block: text row, start, count, anchor, with places in the block."""
    runs = block.rows.column("runs")
    row = np.repeat(np.arange(len(runs)), np.asarray(runs.value_lengths()))
    fields = runs.flatten().flatten()
    start, count, anchor = (np.asarray(x) for x in fields)
    return row, start + block.offsets[row], count, anchor + block.offsets[row]


def _sift(rows: DataFrame, name: str) -> DataFrame:
    """Drop the runs that are alone with their digit; mark those whose whole text is repeated as `done`.

    `open` runs need the next digit: those not done, and of each repeated text one
    run that others may still share windows with.
    """
    alive = stored(with_company(rows, "digit"), name)
    again = alive.groupBy("whole").agg(F.count("*").alias("times"), F.min(F.struct("key", "start")).alias("first")).where("times > 1")
    marked = alive.join(again, "whole", "left").select("key", "start", "count", "anchor", "digit", F.col("times").isNotNull().alias("done"), (F.struct("key", "start") == F.col("first")).alias("leads"))
    marked = stored(marked, f"{name}-marked")
    unsettled = marked.where("not done").select("digit").distinct().withColumn("unsettled", F.lit(True))
    return marked.join(unsettled, "digit", "left").select("key", "start", "count", "anchor", "done", F.expr("not done or (leads and unsettled is not null)").alias("open"))


def find_repeats(docs: DataFrame, window: int = 400) -> Repeats:
    """Every window of `window` bytes (UTF-8, within one text) that also starts elsewhere in `docs` (doc_id, text)."""
    texts = docs.where(F.octet_length("text") >= window).select(text_key().alias("key"), "text")

    def first_digit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            spans = SpanHash(block.data)
            found = anchors(spans, block.offsets, window, ANCHOR_BYTES)
            yield _rows(block, found.row, found.start, found.count, found.position, found.digest, spans(found.start, found.start + found.count - 1 + window))

    def next_digit(width: int) -> Callable:
        """Cut runs where the distance to their anchor is a multiple of `width`, so that equal windows meet in like pieces."""

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                row, start, count, anchor = _runs_of(block)
                near, far = (anchor - start - count + 1) // width, (anchor - start) // width
                many = far - near + 1
                at = np.repeat(np.arange(len(row)), many)
                place = near[at] + np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
                begin = np.maximum(start[at], anchor[at] - place * width - width + 1)
                last = np.minimum(start[at] + count[at] - 1, anchor[at] - place * width)
                spans, common = SpanHash(block.data), anchor[at] - place * width
                yield _rows(block, row[at], begin, last - begin + 1, anchor[at], spans(common, common - width + 1 + window), spans(begin, last + window))

        return part

    first = stored(_sift(stored(texts.mapInArrow(first_digit, _SPAN), "first-digit"), "first-groups"), "first-runs")
    place = F.struct("start", "count", "anchor")
    listed = first.groupBy("key").agg(F.collect_list(F.when(F.col("open"), place)).alias("runs"))
    # Rows that are repeated as they stand are done by now, so one of each is enough.
    suspects = stored(texts.join(listed, "key").dropDuplicates(["key"]), "suspects")
    second = stored(_sift(suspects.where("size(runs) > 0").mapInArrow(next_digit(NEIGHBOURS), _SPAN), "second-groups"), "second-runs")
    listed = second.where("open").groupBy("key").agg(F.collect_list(place).alias("runs"))
    third = with_company(suspects.select("key", "text").join(listed, "key").mapInArrow(next_digit(1), _SPAN), "digit")
    runs = [x.select("key", "start", "count") for x in (first.where("done"), second.where("done"), third)]
    return Repeats(suspects.select("key", "text"), runs[0].unionByName(runs[1]).unionByName(runs[2]))


def cut_repeats(repeats: Repeats, window: int = 400, as_text: bool = False) -> DataFrame:
    """What is left of each text with repeated windows: key, n_removed, n_spans (maximal removed runs) and kept.

    `kept` holds bytes, or with `as_text` a string without the characters that were cut in two.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            row = np.repeat(np.arange(len(block.offsets) - 1), np.asarray(block.rows.column("runs").value_lengths()))
            start, count = (np.asarray(x) for x in block.rows.column("runs").flatten().flatten())
            start = start + block.offsets[row]
            gone = covered(start, start + count - 1 + window, len(block.data))
            edge = np.ones(len(gone) + 1, bool)
            edge[1:-1] = ~gone[:-1]
            edge[block.offsets] = True
            total, begun = np.concatenate(([0], np.cumsum(gone))), np.concatenate(([0], np.cumsum(gone & edge[:-1])))
            kept, at = block.data[~gone].tobytes(), block.offsets - total[block.offsets]
            counts = [pa.array(np.diff(x[block.offsets])) for x in (total, begun)]
            left = [kept[a:b] for a, b in zip(at[:-1], at[1:])]
            left = pa.array([x.decode("utf-8", "ignore") for x in left], pa.string()) if as_text else pa.array(left, pa.binary())
            yield pa.RecordBatch.from_arrays([block.rows.column("key"), *counts, left], ["key", "n_removed", "n_spans", "kept"])

    listed = repeats.runs.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return repeats.texts.join(listed, "key").mapInArrow(cut, f"key long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")


@own_names
def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """The rows of `docs` without any byte that lies in a repeated window.

    All copies of a repeated string go, the first included. Bytes of a character
    that was cut in two are dropped, and so are documents of which nothing is left.
    """
    left = cut_repeats(find_repeats(docs, window), window, as_text=True).select(F.col("key").alias("_cut_key"), F.col("kept").alias("_left"))
    text = F.coalesce(F.col("_left"), F.col("text"))
    return docs.join(left, text_key() == F.col("_cut_key"), "left").withColumn("text", text).where("_cut_key is null or text != ''").select(docs.columns)


def repeat_digests(docs: DataFrame, window: int = 400) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of what is left.

    A null text counts as empty. Rows with equal id and text are copies of each
    other, other columns are ignored, and texts shorter than the window stay whole.
    """
    changed = cut_repeats(find_repeats(docs, window), window).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("left_sha256"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    whole = docs.select("doc_id", text_key().alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return whole.join(changed, "key", "left").select("doc_id", "n_bytes", number("n_removed"), number("n_spans"), F.coalesce("left_sha256", "sha256").alias("kept_sha256"))
