"""Near-duplicate documents: an exact n-gram Jaccard join on grouped prefixes.

With all shingles in one order, two similar sets must share one of their first few.
The order puts rare shingles first, so that passages which many documents
hold hardly ever stand in a prefix. Documents with equal sets enter as one, and
those with the same prefix and size form a group with a leader. Only components are
asked for, so each document is first compared with its leader, and each leader with one leader
per shared shingle; then every pair of documents that still share a prefix shingle
across components is compared too. Pairs whose prefixes differ too much are left
out before any text is read. No pair is written out inside a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.kernels import Block, SpanHash, blocks, signed, words
from vigil.llm.storage import own_names, stored, text_key

#: Hash slots in which shingles are counted to order them. Bounds what is sent to the tasks.
SLOTS = 1 << 22


def _lower(block: Block) -> Block:
    upper = (block.data >= 65) & (block.data <= 90)
    return block._replace(data=np.where(upper, block.data + np.uint8(32), block.data))


def _shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hash of every shingle; a shorter text is one shingle."""
    found = words(block)
    word = SpanHash(block.data)(found.start, found.end)
    count = np.diff(found.first)
    many = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), many)
    begin = found.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    end = np.minimum(begin + size, found.first[row + 1])
    return row, SpanHash(word)(begin, end)


def _slot(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(5) & np.uint64(SLOTS - 1)).astype(np.int64)


def _unique(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values of each row, in order."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of unsigned values before each place, modulo 2^64 (never as floats, which would round them)."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each of SLOTS hash slots are: 0 up to the mean, then three levels for each doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(SLOTS, np.int64)
        for block in map(_lower, blocks(batches)):
            np.add.at(times, _slot(_shingles(block, size)[1]), 1)
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(times[used])], ["slot", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")), "shingle-counts").toArrow()
    times = np.ones(SLOTS)
    times[np.asarray(counts["slot"])] = np.asarray(counts["n"])
    return np.clip(3 * np.log2(times / times.mean()), 0, 31).astype(np.uint8)


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, number of different shingles, a digest of them all, and the first few in the common order."""
    level = shingle_levels(docs, size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_lower, blocks(batches)):
            row, shingle = _shingles(block, size)
            row, ordered = _unique(row, level[_slot(shingle)].astype(np.uint64) << np.uint64(59) | shingle >> np.uint64(5))
            texts = len(block.offsets) - 1
            many = np.bincount(row, minlength=texts)
            first = np.cumsum(many) - many
            digest = _running(ordered * (ordered | np.uint64(1)))
            length = np.where(many, many + (-percent * many) // 100 + 1, 0)
            taken = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
            # With the top bit turned, signed numbers have the order of the unsigned ones.
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(signed(ordered[taken] ^ np.uint64(1 << 63))))
            head = _running(ordered[taken] * (ordered[taken] | np.uint64(1)))
            ends = np.cumsum(length)
            columns = [block.rows.column("doc_id"), pa.array(many), pa.array(signed(digest[first + many] - digest[first])), pa.array(signed(head[ends] - head[ends - length])), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "digest", "head", "prefix"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(cut, "doc_id long, n long, digest long, head long, prefix array<long>")


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that can share `percent` of their union, judged by the prefixes in `sets` (doc_id, n, prefix).

    A shingle that comes before the end of the other document's prefix without
    being in it is missing there, which bounds what the two can share. No linked pair is lost.
    """
    one, other = (sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("prefix").alias(f"prefix_{x}")) for x in "ab")

    def most(own: str, other: str) -> Column:
        before_end = F.filter(f"prefix_{own}", lambda x: x <= F.element_at(f"prefix_{other}", -1))
        return F.col(f"n_{own}") - F.size(F.array_except(before_end, f"prefix_{other}"))

    enough = (100 + percent) * F.least(most("a", "b"), most("b", "a")) >= percent * (F.col("n_a") + F.col("n_b"))
    return pairs.join(one, "a").join(other, "b").where(enough).select("a", "b").distinct()


def linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose shingle sets share `percent` of their union."""
    with_texts = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc_id").alias("b"), "text"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in blocks(batches):
            other = next(blocks(iter([one.rows]), "text_a", 1 << 40))
            sets = [_unique(*_shingles(_lower(x), size)) for x in (one, other)]
            counts = [np.bincount(x[0], minlength=one.rows.num_rows) for x in sets]
            row, value = (np.concatenate(x) for x in zip(*sets))
            union = np.bincount(_unique(row, value)[0], minlength=one.rows.num_rows)
            yield one.rows.select(["a", "b"]).filter(pa.array(100 * (counts[0] + counts[1] - union) >= percent * union))

    return with_texts.select("a", "b", "text_a", "text").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of `links` (a, b) can reach: node, component."""
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a"), "left").select("node", F.col("component").alias("old"), F.least("component", "near").alias("reached"))
        further = labels.select(F.col("node").alias("reached"), F.col("component").alias("further"))
        moved = stored(lower.join(further, "reached", "left").select("node", "old", F.least("reached", "further").alias("component")), "components")
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document (doc_id, text) under links between similar ones.

    A document's set has its different shingles of `size` words (A-Z in lower case), or all
    its words as one shingle if it has fewer. Two link if they share at least
    `percent` of their union. Returns doc_id, n_shingles and component_id, the
    smallest doc_id that can be reached. A null text or one without words links with nothing.
    Rows that share a doc_id are one node; other columns are ignored.
    """
    sets = stored(prefixes(docs, size, percent), "prefixes")
    filled = sets.where("n > 0 and doc_id is not null")
    classes = stored(filled.groupBy("n", "digest").agg(F.min("doc_id").alias("doc_id"), F.any_value("head").alias("head"), F.any_value("prefix").alias("prefix")), "classes")
    leaders = classes.groupBy("n", "head").agg(F.min("doc_id").alias("leader"))
    places = classes.join(leaders, ["n", "head"]).select("doc_id", "leader", "n", F.posexplode("prefix").alias("place", "shingle"))
    several = classes.select("doc_id", F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("times")).where("times > 1")
    shared = stored(places.join(several, "shingle").select("shingle", "place", "doc_id", "leader", "n", "pivot"), "shared-shingles")

    tried = shared.select("leader", "doc_id").union(shared.select("pivot", "leader")).where("leader != doc_id")
    tried = tried.select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b")).distinct()
    shared_ids = shared.select("doc_id").distinct()
    shared_sets = stored(classes.join(shared_ids, "doc_id").select("doc_id", "n", "prefix"), "shared-prefixes")
    tried = stored(plausible(tried, shared_sets, percent), "leader-pairs")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = stored(ids.join(shared_ids, "doc_id"), "shared-texts")
    links = stored(linked(tried, texts, size, percent), "leader-links")

    placed = shared.select("shingle", "place", "doc_id", "n").join(components(links), F.col("doc_id") == F.col("node"), "left").select("shingle", "place", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    placed = stored(placed, "placed-shingles")
    apart = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    placed = placed.join(apart, "shingle")
    one, other = (placed.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "n", "place", "component"))) for x in "ab")
    # Two similar sets have enough left from the first shingle that they share.
    left = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    close = (F.col("component_a") < F.col("component_b")) & ((100 + percent) * left >= percent * (F.col("n_a") + F.col("n_b")))
    rest = one.join(other, "shingle").where(close).select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()
    rest = stored(plausible(rest.join(tried, ["a", "b"], "left_anti"), shared_sets, percent), "other-pairs")
    rest = linked(rest, texts, size, percent)

    reached = components(links.unionByName(rest)).select(F.col("node").alias("first_id"), "component")
    firsts = classes.select("n", "digest", F.col("doc_id").alias("first_id")).join(reached, "first_id", "left").select("n", "digest", F.coalesce("component", "first_id").alias("component"))
    return sets.join(firsts, ["n", "digest"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


@own_names
def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` with one document of each component, the one with the smallest doc_id.

    Of rows with equal id and text one stays. Rows without an id are all kept.
    """
    copies = near_duplicates(docs, size, percent).where("component_id != doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    once = docs.withColumn("_key", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(text_key()))
    return once.join(copies, F.col("doc_id").cast("long") == F.col("_copy"), "left_anti").dropDuplicates(["doc_id", "_key"]).drop("_key")
