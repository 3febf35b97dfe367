"""Nearest neighbours by cosine with shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several shifted
Hilbert curves, each dealt out in ranges. A query's window on every curve gives
its first neighbours, and with them the score that any better one must reach.
High-dimensional vectors without clusters have few true neighbours in these
windows, so the search is then completed: queries visit the blocks of the first
curve, leave out those that are too far to hold a better vector, and rerank the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored

AXES, BITS = 8, 7
ROUNDING = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of `cells` (integers below 2^bits) on the Hilbert curve through their cube."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        top, low = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            far = (x[axis] & top) > 0
            swap = np.where(far, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(far, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row and in double precision, so that equal vectors have equal scores."""
    norm = lambda x: np.sqrt(np.sum(x * x, axis=1))
    return np.sum(a * b, axis=1) / (norm(a) * norm(b))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt(np.sum(x * x, axis=1, keepdims=True))


def _best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best vector ids of each query, each at its best score: highest score first, then the smaller id."""
    order = np.lexsort((-score, vector, query))
    order = order[np.flatnonzero(np.concatenate(([True], (np.diff(query[order]) != 0) | (np.diff(vector[order]) != 0))))] if len(order) else order
    order = order[np.lexsort((vector[order], -score[order], query[order]))]
    first = np.flatnonzero(np.concatenate(([True], np.diff(query[order]) != 0))) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < k]


def _found(query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(vector, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])


def _once(near: DataFrame) -> DataFrame:
    """Each neighbour of a query once, at its best score."""
    return near.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that have a cosine: finite, not all zero, and of the most common length."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.where("vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return vectors.where(F.size("embedding") == (length["n"] if length else 0))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5, curves: int = 4, window: int = 100, complete: bool = True, seed: int = 11) -> DataFrame:
    """The k nearest other vectors of each vector whose id is divisible by `every`.

    Takes vec_id and embedding; returns query_id, rank (from 1), vec_id and score.
    Null, zero or non-finite vectors take no part, nor do those of another length
    than most. Rows with the query's own id are left out; ties go to the smaller
    id. With fewer than k others all are returned. Repeated rows count once: a query has k
    different neighbours however often it or they occur. If an id has several vectors, each
    of them is searched and found, and the best score between two ids counts. `complete=False` keeps to the windows on the curves.
    """
    vectors = usable_vectors(vectors)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch.column("embedding")))
            random = np.random.default_rng(seed)
            for curve in range(curves):
                flat = unit @ random.standard_normal((unit.shape[1], AXES)) / 6 + 0.5 + random.uniform(-0.1, 0.1, AXES)
                key = hilbert_keys(np.clip(flat * (1 << BITS), 0, (1 << BITS) - 1), BITS)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), curve, np.int32)), pa.array(key), *batch.columns], ["curve", "key", *batch.schema.names])

    placed = vectors.mapInArrow(order, "curve int, key long, vec_id long, embedding array<double>")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, curve, matrix = np.asarray(batch.column("vec_id")), np.asarray(batch.column("curve")), _matrix(batch.column("embedding"))
            asked = np.flatnonzero(ids % every == 0)
            a = np.repeat(asked, 2 * window)
            b = (asked[:, None] + np.delete(np.arange(-window, window + 1), window)).ravel()
            near = (b >= 0) & (b < len(ids))
            a, b = a[near], b[near]
            other = (ids[a] != ids[b]) & (curve[a] == curve[b])
            a, b = a[other], b[other]
            score = _cosine(matrix[a], matrix[b])
            best = _best(ids[a], ids[b], score, k)
            yield _found(ids[a][best], ids[b][best], score[best])

    pairs = "query_id long, vec_id long, score double"
    sorted_curves = placed.repartitionByRange(parts, "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    near = _once(sorted_curves.mapInArrow(look_around, pairs))
    if complete:
        near = _once(_complete(stored(near, "window-neighbours"), placed.where("curve = 0"), vectors, every, k, parts))
    ordered = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), F.col("vec_id")))), 1, k)
    return near.groupBy("query_id").agg(ordered.alias("best")).select("query_id", F.posexplode("best").alias("rank", "x")).select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", (-F.col("x.far")).alias("score"))


def _complete(near: DataFrame, curve: DataFrame, vectors: DataFrame, every: int, k: int, parts: int, pack: int = 1024) -> DataFrame:
    """Every vector at least as near as the k-th found so far, from the blocks that can hold one."""
    least = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.element_at(F.sort_array(F.collect_list("score"), asc=False), k)).alias("least"))
    asked = vectors.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id", "embedding"]).join(least, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "embedding", F.coalesce("least", F.lit(-2.0)).alias("least"))

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, pack):
                some = batch.slice(at, pack)
                columns = [np.asarray(some.column("vec_id")), _matrix(some.column("embedding")), *([np.asarray(some.column("least"))] if "least" in some.schema.names else [])]
                new = np.concatenate(([True], (np.diff(columns[0]) != 0) | (columns[1][1:] != columns[1][:-1]).any(axis=1)))
                yield pa.RecordBatch.from_arrays([pa.array([x[new].tobytes()], pa.binary()) for x in columns], ["ids", "matrix", "least"][: len(columns)])

    blocks = curve.repartitionByRange(parts, "key", "vec_id").sortWithinPartitions("key", "vec_id").select("vec_id", "embedding").mapInArrow(packs, "ids binary, matrix binary")
    blocks = stored(blocks.withColumn("part", F.spark_partition_id()), "vector-blocks")
    queries = asked.mapInArrow(packs, "ids binary, matrix binary, least binary").select(F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), "least")
    last = blocks.agg(F.coalesce(F.max("part"), F.lit(0))).head()[0]
    visits = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last))))

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids, least = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["least"])
                matrix, queries = np.frombuffer(row["matrix"]).reshape(len(ids), -1), np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
                unit, asking = _unit(matrix), _unit(queries)
                centre = _unit(unit.sum(axis=0, keepdims=True) + 1e-30)
                radius = np.arccos(np.clip(np.min(unit @ centre.T), -1, 1))
                nearest = np.cos(np.maximum(0, np.arccos(np.clip(asking @ centre.T, -1, 1))[:, 0] - radius))
                open_ = np.flatnonzero(nearest >= least - 1e-6)
                score = asking[open_] @ unit.T
                score[query_ids[open_][:, None] == ids] = -3
                by_id = np.argsort(ids, kind="stable")
                first = np.flatnonzero(np.concatenate(([True], np.diff(ids[by_id]) != 0)))
                if len(first) > k:
                    single = score if len(first) == len(ids) else np.maximum.reduceat(score[:, by_id], first, axis=1)
                    least = np.maximum(least[open_], np.partition(single, len(first) - k, axis=1)[:, len(first) - k])
                else:
                    least = least[open_]
                a, b = np.nonzero((score >= least[:, None] - ROUNDING) & (score > -3))
                a = open_[a]
                exact = _cosine(queries[a], matrix[b])
                best = _best(query_ids[a], ids[b], exact, k)
                yield _found(query_ids[a][best], ids[b][best], exact[best])

    return visits.join(blocks, "part").select("ids", "matrix", "query_ids", "queries", "least").mapInArrow(rerank, "query_id long, vec_id long, score double")
