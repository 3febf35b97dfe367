"""Removal of repeated word passages with prefix-partitioned suffix trees.

A suffix matters only as deep as the threshold, and a passage that occurs twice
brings its anchor (its run of a few words with the least hash) along. So the
suffixes are grouped by anchor as their prefix; a prefix that occurs once has no
repeats below it and is dropped. Of equal stretches only the earliest enters a tree.
Each group's subtree is then built in the memory of one task from its sorted
suffixes, and internal nodes at least as deep as the threshold are the repeats.
A group too large for a task gets prefixes as long as the threshold, each of
which is such a node by itself and is only counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.kernels import Block, SpanHash, Words, anchors, blocks, covered, signed, words
from vigil.llm.storage import own_names, stored, text_key, with_company

PREFIX_WORDS = 6
#: Most stretches of one prefix that a single task takes, and about how many it takes in all, for windows of 20 words.
GROUP_STRETCHES, TASK_STRETCHES = 2_000, 20_000


def _word_spans(block: Block) -> tuple[Words, SpanHash]:
    found = words(block)
    return found, SpanHash(SpanHash(block.data)(found.start, found.end))


def _listed(block: Block, column: str) -> tuple[np.ndarray, ...]:
    """Text row and fields of the structs in a list column."""
    values = block.rows.column(column)
    return np.repeat(np.arange(len(values)), np.asarray(values.value_lengths())), *(np.asarray(x) for x in values.flatten().flatten())


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))


def _earlier(suffixes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Leaves of deep nodes other than the earliest.

    Each row of `suffixes` is a suffix as codes of its first `window` words, and `owner`
    ranks the rows by where they start. Sorted suffixes and the depth that neighbours
    share are the subtree; neighbours that share `window` words hang from one deep node.
    """
    order = np.lexsort((owner, *suffixes.T[::-1]))
    depth = np.logical_and.accumulate(suffixes[order[1:]] == suffixes[order[:-1]], axis=1).sum(axis=1)
    return order[1:][depth >= window]


def find_passages(docs: DataFrame, window: int = 20) -> tuple[DataFrame, DataFrame]:
    """Texts that may hold repeated passages (key, text), and runs of their windows that also start earlier (key, start, count).

    Earlier is in a document with a smaller doc_id, or before in the same one.
    """
    texts = docs.where("text is not null").select(text_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, spans = _word_spans(block)
            runs = anchors(spans, found.first, window, PREFIX_WORDS)
            yield _batch(key=block.rows.column("key").take(pa.array(runs.row)), start=runs.start - found.first[runs.row], count=runs.count, prefix=signed(runs.digest))

    grown = with_company(texts.mapInArrow(prefixes, "key long, start long, count long, prefix long"), "prefix")
    listed = grown.groupBy("key").agg(F.collect_list(F.struct("start", "count", "prefix")).alias("runs"))
    suspects = stored(texts.join(listed, "key").dropDuplicates(["key"]), "suspects")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, spans = _word_spans(block)
            row, start, count, prefix = _listed(block, "runs")
            begin, take = found.first[row] + start, pa.array(row)
            whole = signed(spans(begin, begin + count - 1 + window))
            yield _batch(key=block.rows.column("key").take(take), doc_id=block.rows.column("doc_id").take(take), start=start, count=count, prefix=prefix, whole=whole)

    place = F.struct("doc_id", "key", "start")
    found = stored(suspects.mapInArrow(stretches, "key long, doc_id long, start long, count long, prefix long, whole long"), "stretches")
    firsts = found.groupBy("prefix", "whole").agg(F.min(F.struct("doc_id", "key", "start", "count")).alias("first"), F.count("*").alias("times"))
    firsts = stored(firsts, "first-stretches")
    again = found.join(firsts.where("times > 1").select("whole", "first"), "whole").where(place > F.struct("first.doc_id", "first.key", "first.start")).select("key", "start", "count")

    sizes = firsts.groupBy("prefix").agg(F.count("*").alias("many")).where("many > 1")
    growing = stored(firsts.join(sizes, "prefix").select("first.key", "first.start", "first.count", "prefix", (F.col("many") > GROUP_STRETCHES).alias("deep")), "growing")
    listed = growing.groupBy("key").agg(F.collect_list(F.struct("start", "count", "prefix", F.col("deep").cast("int").alias("deep"))).alias("runs"))
    open_texts = suspects.select("key", "doc_id", "text").join(listed, "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, raw = words(block), block.data.tobytes()
            row, start, count, prefix, deep = (x[_listed(block, "runs")[4] == 0] for x in _listed(block, "runs"))
            first, last = found.first[row] + start, found.first[row] + start + count - 2 + window
            text = pa.array([raw[a:b] for a, b in zip(found.start[first].tolist(), found.end[last].tolist())], pa.binary()).cast(pa.string())
            take = pa.array(row)
            yield _batch(key=block.rows.column("key").take(take), doc_id=block.rows.column("doc_id").take(take), start=start, count=count, prefix=prefix, text=text)

    def subtree(group: pa.Table) -> pa.Table:
        out = []
        ordered = group.sort_by("prefix").combine_chunks()
        for block in blocks(iter(ordered.to_batches()), size=1 << 40):
            found = words(block)
            count, at = np.asarray(block.rows.column("count")), SpanHash(block.data)(found.start, found.end)
            row = np.repeat(np.arange(len(count)), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = np.asarray(block.rows.column("start"))[row] + offset
            ids = [np.asarray(block.rows.column(c).fill_null(-(1 << 63)))[row] for c in ("key", "doc_id")]
            rank = np.empty(len(row), np.int64)
            rank[np.lexsort((start, *ids))] = np.arange(len(row))
            later = _earlier(at[(found.first[row] + offset)[:, None] + np.arange(window)], rank, window)
            out.append(_batch(key=ids[0][later], start=start[later], count=np.ones(len(later), np.int64)))
        return pa.Table.from_batches(out)

    def deepest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, spans = _word_spans(block)
            row, start, count, _, deep = _listed(block, "runs")
            row, start, count = (x[deep == 1] for x in (row, start, count))
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row, start = np.repeat(row, count), np.repeat(start, count) + offset
            begin, take = found.first[row] + start, pa.array(row)
            yield _batch(key=block.rows.column("key").take(take), doc_id=block.rows.column("doc_id").take(take), start=start, prefix=signed(spans(begin, begin + window)))

    # A stretch has up to `window` suffixes of `window` words each, so a task's memory grows with the square.
    tasks = F.pmod("prefix", F.lit(growing.where("not deep").count() * window**2 // (TASK_STRETCHES * 20**2) + 1))
    runs = "key long, start long, count long"
    shallow = open_texts.mapInArrow(cut, "key long, doc_id long, start long, count long, prefix long, text string")
    from_trees = shallow.groupBy(tasks.alias("task")).applyInArrow(subtree, runs)
    long_prefixes = open_texts.where("exists(runs, r -> r.deep = 1)").mapInArrow(deepest, "key long, doc_id long, start long, prefix long")
    earliest = long_prefixes.groupBy("prefix").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    from_nodes = long_prefixes.join(earliest, "prefix").where(place > F.col("first")).select("key", "start", F.lit(1).cast("long").alias("count"))
    return suspects.select("key", "text"), again.unionByName(from_trees).unionByName(from_nodes)


def cut_passages(texts: DataFrame, runs: DataFrame, window: int = 20, in_place: bool = False) -> DataFrame:
    """What is left of each text with repeated passages: key, n_removed (words) and kept.

    `kept` holds the words joined by one space, or with `in_place` the text as it stands around the passages.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, raw = words(block), block.data.tobytes()
            row, start, count = _listed(block, "runs")
            start = start + found.first[row]
            gone = covered(start, start + count - 1 + window, len(found.start))
            removed, kept = np.concatenate(([0], np.cumsum(gone))), []
            if in_place:
                until = np.minimum(np.append(found.start, len(block.data))[start + count - 1 + window], block.offsets[row + 1])
                stays = ~covered(found.start[start], until, len(block.data))
                at, rest = np.concatenate(([0], np.cumsum(stays)))[block.offsets], block.data[stays].tobytes()
                kept = [rest[a:b] for a, b in zip(at[:-1], at[1:])]
            for a, b in () if in_place else zip(found.first[:-1], found.first[1:]):
                left = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([raw[x:y] for x, y in zip(found.start[left].tolist(), found.end[left].tolist())]))
            yield _batch(key=block.rows.column("key"), n_removed=np.diff(removed[found.first]), kept=pa.array(kept, pa.binary()).cast(pa.string()))

    listed = runs.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return texts.join(listed, "key").mapInArrow(cut, "key long, n_removed long, kept string")


@own_names
def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """The rows of `docs` without the passages of `window` words or more that also start earlier.

    The earliest copy of a passage stays, and so does the white space of the rest.
    Documents of which no word is left are dropped.
    """
    left = cut_passages(*find_passages(docs, window), window, in_place=True).select(F.col("key").alias("_cut_key"), F.col("kept").alias("_left"))
    text = F.coalesce(F.col("_left"), F.col("text"))
    return docs.join(left, text_key() == F.col("_cut_key"), "left").withColumn("text", text).where(F.col("_cut_key").isNull() | text.rlike(r"\S")).select(docs.columns)


def passage_digests(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the SHA-256 of the words left, joined by one space.

    Words are parted by ASCII white space. A null text has none. Rows with equal
    id and text are one document, which isn't earlier than itself; other columns are ignored.
    """
    changed = cut_passages(*find_passages(docs, window), window).select("key", "n_removed", F.sha2("kept", 256).alias("left_sha256"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [(text or b"").split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
            digest = pa.array([hashlib.sha256(b" ".join(x)).hexdigest() for x in split], pa.string())
            yield _batch(doc_id=batch.column("doc_id"), key=batch.column("key"), n_words=pa.array(map(len, split), pa.int64()), sha256=digest)

    every = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("key"), "text").mapInArrow(whole, "doc_id long, key long, n_words long, sha256 string")
    return every.join(changed, "key", "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("left_sha256", "sha256").alias("kept_sha256"))
