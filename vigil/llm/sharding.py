"""Balanced shards by k-d tree partitioning, with DataFrame operations only.

A node is split at the weighted median of its widest metadata dimension, so
that each side gets bytes in proportion to its shards, until every leaf is one shard.
Medians come from histograms over all rows, refined around the cut until the
bucket that is cut weighs next to nothing.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import running_total, small_table, stored

VALUE_BITS, TEXT_BITS, ROW_BITS = 24, 20, 18
CODE_BITS = VALUE_BITS + TEXT_BITS + ROW_BITS
# Histograms get finer in these steps: how many low bits of the code a bucket spans. At ROW_BITS it holds one text.
SPANS = (CODE_BITS, 50, 38, 26, ROW_BITS, 6, 0)


def _hash_bits(bits: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << bits))


def _cuts(rows: DataFrame, nodes: dict[int, tuple[int, int]], tolerance: float, split_above: float) -> dict[int, int]:
    """For each node with (first shard, shards), the code below which rows go left."""
    low, cuts, weight, below = dict.fromkeys(nodes, 0), {}, {}, dict.fromkeys(nodes, 0)
    for width, shift in pairwise(SPANS):
        still = [n for n in nodes if n not in cuts]
        if not still:
            break
        bounds = small_table(rows.sparkSession, [(n, low[n]) for n in still], "node long, low long")
        near = rows.join(F.broadcast(bounds), "node").where((F.col("code") >= F.col("low")) & (F.col("code") < F.col("low") + (1 << width)))
        found: dict[int, list] = {n: [] for n in still}
        for r in near.groupBy("node", F.shiftright(F.col("code") - F.col("low"), shift).alias("bucket")).agg(F.sum("size").alias("size")).collect():
            found[r["node"]].append((r["bucket"], r["size"]))
        for n in still:
            if not found[n]:
                cuts[n] = low[n]
                continue
            total = weight.setdefault(n, sum(x[1] for x in found[n]))
            want = total * (nodes[n][1] // 2) / nodes[n][1]
            for bucket, size in sorted(found[n]):
                if below[n] + size >= want:
                    break
                below[n] += size
            at = low[n] + (bucket << shift)
            if size <= (split_above if shift == ROW_BITS else tolerance) * total or not shift:
                cuts[n] = at + (1 << shift) * (want - below[n] > below[n] + size - want)
            low[n] = at
    return cuts


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.001, split_above: float = 0.005) -> DataFrame:
    """Put every document (doc_id, text) into one of `shards` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, shard and slot,
    its place in the shard. The dimensions are the length and the script, as bytes per
    character. Both follow from the text, so equal texts lie together whatever their other columns say, unless
    their group weighs more than `split_above` of the bytes at a cut; then the cut goes through the group. A null
    text counts as empty; repeated rows are rows of their own; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    table = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            size.alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.least(F.log2(size.cast("double")) / 40, F.lit(1.0)).alias("length"),
            (F.coalesce(F.try_divide(F.octet_length(text), F.char_length(text)), F.lit(1.0)) / 4).alias("script"),
        ),
        "sizes",
    )
    dimensions = ("length", "script")
    rows, nodes, leaves = table.withColumn("node", F.lit(1).cast("long")), {1: (0, shards)}, {}
    spread: dict[str, float] = {}
    tie = F.shiftleft(_hash_bits(TEXT_BITS, "text_crc32", "size"), ROW_BITS) + _hash_bits(ROW_BITS, "doc_id")
    while nodes := {n: x for n, x in nodes.items() if x[1] > 1 or leaves.update({n: x[0]})}:
        widths = rows.groupBy("node").agg(*(F.coalesce(F.max(d) - F.min(d), F.lit(0.0)).alias(d) for d in dimensions)).collect()
        spread = spread or {d: max([r[d] for r in widths] + [1e-9]) for d in dimensions}
        widest = {r["node"]: max(dimensions, key=lambda d, r=r: r[d] / spread[d]) for r in widths}
        chosen = small_table(rows.sparkSession, [(n, dimensions.index(widest.get(n, "length"))) for n in nodes], "node long, dimension int")
        value = F.when(F.col("dimension") == 0, F.col("length")).otherwise(F.col("script"))
        place = F.least((value * (1 << VALUE_BITS)).cast("long"), F.lit((1 << VALUE_BITS) - 1))
        coded = rows.join(F.broadcast(chosen), "node", "left").withColumn("code", F.shiftleft(place, TEXT_BITS + ROW_BITS) + tie)
        cuts = _cuts(coded, nodes, tolerance, split_above)
        sides = small_table(rows.sparkSession, list(cuts.items()), "node long, cut long")
        right = F.when(F.col("code") >= F.col("cut"), 1).otherwise(0)
        rows = coded.join(F.broadcast(sides), "node", "left").withColumn("node", F.when(F.col("cut").isNull(), F.col("node")).otherwise(F.col("node") * 2 + right)).select(*table.columns, "node")
        nodes = {child: part for n, (first, many) in nodes.items() for child, part in ((2 * n, (first, many // 2)), (2 * n + 1, (first + many // 2, many - many // 2)))}
    names = small_table(rows.sparkSession, list(leaves.items()), "node long, shard int")
    sharded = rows.join(F.broadcast(names), "node").select("doc_id", "size", "text_crc32", "shard")
    return running_total(sharded, ["shard"], ["doc_id", "text_crc32"], F.lit(1), "slot")
