"""Mixing sources to target weights.

The words of each source are one long stream, cut into blocks of fixed length.
Every output shard has the same number of slots and draws from a multinomial how
many of them each source fills. What one shard takes is no longer open to the next,
so all shards together meet the targets. The slots of a source walk through a pseudorandom permutation
of its blocks, anew for each pass. Slots and blocks then meet by block number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.kernels import blocks, mix, words
from vigil.llm.storage import own_names, running_total, stored

SLOTS_PER_TASK_ROW = 1 << 16
SLOTS_PER_TASK = 1 << 19


class SourceShare(NamedTuple):
    """What the mixture takes of one source: `slots` blocks of its `blocks`, for about `target` words."""

    source_id: int
    source: str | None
    source_size: int
    target: float
    blocks: int
    slots: int


def rotating_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, ... for sources in order of code points, null last."""
    return [1.0 + i % 3 for i in range(len(sources))]


def target_sizes(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of `sizes` by weight; what a source would get beyond `most` times its size goes to the others."""
    targets, rest, taking = [0.0] * len(sizes), float(sum(sizes)), [i for i, x in enumerate(sizes) if x and weights[i] > 0]
    while taking:
        each = rest / sum(weights[i] for i in taking)
        full = [i for i in taking if weights[i] * each > most * sizes[i]]
        for i in full or taking:
            targets[i] = most * sizes[i] if full else weights[i] * each
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        taking = [i for i in taking if i not in set(full)]
    return targets


def permuted(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1, one for each key, puts each index: a Feistel network, walked until it lands inside."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + (key[todo] * np.uint64(4) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def numbered(docs: DataFrame) -> DataFrame:
    """Every row with a number of its own in `_row`, since a doc_id can be null or shared. Numbers last once they are stored."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def sized_documents(rows: DataFrame) -> DataFrame:
    """Number, doc_id, source, digest and number of words of every document; one without words has its row number for a digest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            row, doc_id, source, digest, _ = block.rows.columns
            size = np.diff(words(block).first).astype(np.int64)
            digest = np.where(size > 0, np.asarray(digest), np.asarray(row))
            yield pa.RecordBatch.from_arrays([row, doc_id, source, pa.array(digest), pa.array(size)], ["_row", "doc_id", "source", "digest", "size"])

    rows = rows.select("_row", F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("digest"), "text")
    return rows.mapInArrow(count, "_row long, doc_id long, source string, digest long, size long")


def plan_mixture(sized: DataFrame, weights: Callable[[list[str | None]], list[float]], block: int, most: float) -> list[SourceShare]:
    """The share of each source; one row per source reaches the driver."""
    found = sorted(((r[0], int(r[1])) for r in sized.groupBy("source").agg(F.sum("size")).collect()), key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [x[1] for x in found]
    plan = []
    for i, target in enumerate(target_sizes(sizes, weights([x[0] for x in found]), most)):
        many = -(-sizes[i] // block)
        plan.append(SourceShare(i, found[i][0], sizes[i], target, many, round(target / max(sizes[i], 1) * many)))
    return plan


def draw_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """How many slots each source (column) fills in each shard (row).

    The shards differ by one slot at most, and the columns add up to `slots`. A shard draws by the
    shares of the slots still open; what a source can't fill any more is drawn again from the others.
    """
    rng, left = np.random.default_rng(seed), np.array(slots, np.int64)
    counts = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        free = int(left.sum()) // (shards - shard)
        while free:
            drawn = np.minimum(rng.multinomial(free, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            free -= int(drawn.sum())
    return counts


def draw_slots(spark, plan: list[SourceShare], shards: int, seed: int) -> DataFrame:
    """Every slot of the mixture: source_id, shard, slot and the block that fills it."""
    counts, ranges = draw_counts([share.slots for share in plan], shards, seed), []
    for share, many in zip(plan, counts.T):
        ends = np.cumsum(many)
        ranges += [(share.source_id, shard, int(b - n), int(b), share.blocks) for shard, (n, b) in enumerate(zip(many, ends)) if n]
    rows = spark.createDataFrame(ranges or [(0, 0, 0, 0, 1)], "source_id int, shard int, first long, last long, blocks long")
    rows = rows.where("last > first").withColumn("first", F.explode(F.sequence("first", F.col("last") - 1, F.lit(SLOTS_PER_TASK_ROW))))
    # The ranges are tiny next to the slots they become, so Spark would put them all in one task if it chose the number.
    rows = rows.repartition(1 + int(counts.sum()) // SLOTS_PER_TASK, "source_id", "first")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                slot = np.arange(r["first"], min(r["last"], r["first"] + SLOTS_PER_TASK_ROW))
                passes = (slot // r["blocks"]).astype(np.uint64) + np.uint64((seed * 1_000_003 + r["source_id"]) << 8)
                at = permuted(slot % r["blocks"], r["blocks"], passes)
                same = [pa.array(np.full(len(slot), r[c], np.int32)) for c in ("source_id", "shard")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(slot), pa.array(at)], ["source_id", "shard", "slot", "block"])

    return rows.mapInArrow(fill, "source_id int, shard int, slot long, block long")


def place_blocks(
    rows: DataFrame,
    weights: Callable[[list[str | None]], list[float]] = rotating_weights,
    most: float = 3.0,
    block: int = 128,
    shards: int = 64,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The two sides of a mixture: stretches of numbered documents by source_id and block, and the slots that take the blocks.

    A stretch is the part [begin, end) of a document's words that lies in the block; a document without words has one in block -1.
    """
    spark, sized = rows.sparkSession, stored(sized_documents(rows), "sizes")
    plan = plan_mixture(sized, weights, block, most)
    shares = F.broadcast(spark.createDataFrame(plan or [SourceShare(0, None, 0, 0.0, 0, 0)], "source_id int, of_source string, source_size long, target double, blocks long, slots long").drop("blocks", "slots"))
    placed = running_total(sized, ["source"], ["doc_id", "size", "digest"], F.col("size"), "position", ties=("_row",)).join(shares, F.col("source").eqNullSafe(F.col("of_source")))
    first, last = F.floor(F.col("position") / block), F.floor((F.col("position") + F.col("size") - 1) / block)
    stretches = placed.withColumn("block", F.explode(F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(F.lit(-1).cast("long")))))
    begin = F.greatest(F.lit(0), F.col("block") * block - F.col("position"))
    end = F.least(F.col("size"), (F.col("block") + 1) * block - F.col("position"))
    return stretches.withColumns({"begin": begin, "end": end}), draw_slots(spark, plan, shards, seed)


def mix_rows(rows: DataFrame, **options) -> DataFrame:
    """How often the mixture takes each stretch of every numbered document (_row, doc_id, source, text).

    Returns _row, doc_id, size, source_size, target, taken (words, repeats counted),
    spans: word ranges [begin, end) with the number of times they are taken, and shards: the output shards that hold any of them. A
    document without words (or with a null text) has none; a null source is a source like others.
    Repeated rows are documents of their own, no rows give no rows, and a
    rerun over the same rows takes the same words. For the options see place_blocks.
    """
    stretches, slots = place_blocks(rows, **options)
    # Slots grow with the corpus, but Spark judges them by the few ranges they come from and would broadcast them.
    takes = slots.groupBy("source_id", "block").agg(F.count("*").alias("times"), F.collect_list("shard").alias("held")).hint("merge")
    span = F.struct("begin", "end", "times")
    return (
        stretches.join(takes, ["source_id", "block"], "left")
        .groupBy("_row", "doc_id", "source_id", "position", "size", "source_size", "target")
        .agg(
            F.coalesce(F.sum((F.col("end") - F.col("begin")) * F.col("times")), F.lit(0)).alias("taken"),
            F.sort_array(F.collect_list(F.when(F.col("times") > 0, span))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("held")))).alias("shards"),
        )
        .select("_row", "doc_id", "size", "source_size", "target", "taken", "spans", "shards")
    )


def mixed_shards(docs: DataFrame, **options) -> DataFrame:
    """What each output shard holds: shard, source, slot, doc_id and the word range [begin, end) that lies in the slot's block.

    A block that is taken several times has a row for each. No documents, or none with words, give no rows.
    """
    stretches, slots = place_blocks(numbered(docs), **options)
    return stretches.join(slots.hint("merge"), ["source_id", "block"]).select("shard", "source", "slot", "doc_id", "begin", "end")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """What mix_rows says of each row of `docs` (doc_id, source, text), one row for each, without the numbers."""
    return mix_rows(numbered(docs), **options).drop("_row")


@own_names
def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture as documents: the rows of `docs`, each as often as any of its words is taken.

    The n-th copy of a row holds the words taken n times or more; a copy with all words keeps
    the text as it was. Rows with a null or shared doc_id are documents of their own.
    The rows are stored with their numbers first, so that each meets its own words again.
    """
    rows, columns = stored(numbered(docs), "mixture-rows"), docs.columns
    taken = mix_rows(rows, **options).where("taken > 0").select("_row", F.col("spans").alias("_taken"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, raw, take, texts = words(block), block.data.tobytes(), [], []
            for i, given in enumerate(block.rows.column("_taken").to_pylist()):
                a, b = found.first[i], found.first[i + 1]
                times = np.zeros(b - a, np.int64)
                for span in given:
                    times[span["begin"] : span["end"]] = span["times"]
                for copy in range(int(times.max(initial=0))):
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], times > copy, [False])).astype(np.int8)))
                    if len(edges) == 2 and edges[1] - edges[0] == b - a:
                        parts = [raw[block.offsets[i] : block.offsets[i + 1]]]
                    else:
                        parts = [raw[found.start[a + x] : found.end[a + y - 1]] for x, y in zip(edges[::2], edges[1::2])]
                    take.append(i)
                    texts.append(b" ".join(parts).decode())
            kept = block.rows.take(pa.array(take, pa.int64()))
            at = kept.schema.get_field_index("text")
            yield kept.set_column(at, kept.schema.field(at), pa.array(texts, kept.schema.field(at).type)).select(columns)

    return rows.join(taken, "_row").mapInArrow(cut, docs.schema)
