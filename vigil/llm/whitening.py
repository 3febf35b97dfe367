"""Principal components and whitening of vectors.

Vectors are rounded to whole steps, so that equal ones can be told and sums
are exact. The scatter of the centred vectors is summed in the tasks; only this
matrix, dimensions by dimensions, comes to the driver. Its pivoted Cholesky
factor is rotated by one-sided Jacobi steps until its columns are orthogonal:
their squared lengths are the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored

BOUND = 1 << 31
ROUNDING = 1e-12
SUMS = "i int, j int, value double"


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with matrix = L L', its rows in the matrix's own order and a column for each step.

    Each step takes the dimension with the largest rest, until no rest is above rounding.
    """
    rest, columns = matrix.astype(float).copy(), []
    least = ROUNDING * np.trace(matrix) if len(matrix) else 0.0
    while len(columns) < len(matrix) and rest[at := int(np.argmax(np.diag(rest))), at] > least:
        column = rest[:, at] / np.sqrt(rest[at, at])
        columns.append(column)
        rest -= np.outer(column, column)
    return np.stack(columns, 1) if columns else np.zeros((len(matrix), 0))


def _rounds(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of columns once, in rounds of pairs that share no column."""
    seats = np.arange(size + size % 2)
    for _ in range(len(seats) - 1):
        a, b = seats[: len(seats) // 2], seats[::-1][: len(seats) // 2]
        real = (a < size) & (b < size)
        yield a[real], b[real]
        seats = np.concatenate((seats[:1], seats[-1:], seats[1:-1]))


def jacobi_components(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of factor @ factor.T."""
    columns = factor.copy()
    for _ in range(sweeps):
        turned = False
        for a, b in _rounds(columns.shape[1]):
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            open_ = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            if not open_.any():
                continue
            turned = True
            ratio = np.where(open_, (yy - xx) / (2 * np.where(open_, xy, 1)), 0)
            tangent = np.where(open_, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
        if not turned:
            break
    values = (columns * columns).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


def stepped_vectors(vectors: DataFrame, steps: int) -> DataFrame:
    """vec_id and x, the vector in whole steps of 1/`steps`, of every row whose vector is all finite numbers."""
    finite = "embedding is not null and forall(embedding, e -> e is not null and abs(e) < double('infinity'))"
    x = F.transform("embedding", lambda e: F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), F.floor(F.greatest(F.lit(-2.0 * BOUND), F.least(F.lit(2.0 * BOUND), e * steps))))).cast("long"))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(finite).select("vec_id", x.alias("x"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of `size` numbers; shorter ones end in zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    matrix = np.zeros((len(column), size), np.int64)
    matrix[np.arange(size) < lengths[:, None]] = np.asarray(column.flatten())
    return matrix


def _summed(rows: DataFrame, make) -> np.ndarray:
    """The sum over all rows of the square matrices that `make` gives for a batch."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((make(batch.column("x")) for batch in batches if batch.num_rows), np.zeros(()))
        if total.ndim:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "value"])

    sums = rows.select("x").mapInArrow(parts, SUMS).groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    matrix = np.zeros((int(sums["i"].max()) + 1,) * 2 if len(sums) else (0, 0))
    matrix[sums["i"], sums["j"]] = sums["value"]
    return matrix


def whiten_vectors(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Centre the vectors (vec_id, embedding), project them on their main components and scale each to variance 1.

    Vectors count in whole steps of 1/`steps`, rounded down. The fit covers each different vector
    once, however often it is repeated. Returns for every row and component (from 1, by falling
    variance): n (different vectors), deviation (squared distance to the mean times n squared,
    exact; null beyond the range of a long), whitened, explained (share of the variance) and
    identity_error, the largest difference between the covariance of `whitened` and
    the identity. Rows whose vector is null or holds nulls or numbers that are not finite are
    left out. Shorter vectors count as ending in zeros; numbers beyond 2^31 steps count as
    2^31. Dimensions of no variance give no components: equal vectors or no rows give no rows.
    """
    rows = stepped_vectors(vectors, steps)
    fit = stored(rows.select("x").distinct(), "different-vectors")
    total = fit.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.sum("value").alias("value")).collect()
    n, size = fit.count(), max((r["i"] for r in total), default=-1) + 1
    sums = np.zeros(size, np.int64)
    sums[[r["i"] for r in total]] = [r["value"] for r in total]
    whole, part = (sums // n, sums % n / n) if n else (sums, sums)

    def scatter(column: pa.Array) -> np.ndarray:
        centred = (_matrix(column, size) - whole) - part
        return centred.T @ centred

    covariance = _summed(fit, scatter) / max(n, 1)
    values, directions = jacobi_components(pivoted_cholesky(covariance))
    scale = directions[:, :components] / np.sqrt(values[:components])
    kept = scale.shape[1]

    def spread(column: pa.Array) -> np.ndarray:
        white = np.column_stack((np.ones(len(column)), ((_matrix(column, size) - whole) - part) @ scale))
        return white.T @ white

    error = 0.0
    if kept:
        moments = _summed(fit, spread) / n
        error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(kept)).max())
    explained = values[:kept] / max(np.trace(covariance), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            white = ((x - whole) - part) @ scale
            far = (x.astype(float) * n - sums) ** 2
            fits = far.sum(1) < 2.0**62
            apart = np.where(fits[:, None], x, 0) * n - np.where(fits[:, None], sums, 0)
            many = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(many), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), many)),
                    pa.array(np.full(many * kept, n)),
                    pa.array(np.repeat((apart * apart).sum(1), kept), mask=np.repeat(~fits, kept)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(explained, many)),
                    pa.array(np.full(many * kept, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
