"""Whitening against an eigenvalue routine, on made-up vectors."""

import math

import numpy as np

from vigil.llm.whitening import jacobi_components, pivoted_cholesky, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def whitened(spark, rows, **settings):
    return whiten_vectors(spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA), **settings).toPandas().sort_values(["vec_id", "component"])


def test_factor_and_components():
    random = np.random.default_rng(1)
    for size, rank in ((1, 1), (5, 5), (8, 3), (9, 9)):
        half = random.standard_normal((size, rank)) * 10.0 ** random.integers(-2, 3, rank)
        factor = pivoted_cholesky(half @ half.T)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, half @ half.T)
        values, directions = jacobi_components(factor)
        assert np.allclose(values, np.linalg.eigvalsh(half @ half.T)[::-1][:rank])
        assert np.allclose(directions.T @ directions, np.eye(rank)) and np.allclose(directions * values @ directions.T, half @ half.T)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((200, 6)) @ random.standard_normal((6, 6)) + 30).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [math.nan] * 6), (903, [math.inf] + [0.0] * 5)]
    copies = [(1000 + i, vectors[3].tolist()) for i in range(300)]
    found = whitened(spark, rows + odd + copies)
    x = np.floor(vectors.astype(float) * 256)
    different = np.unique(x, axis=0)
    n, mean = len(different), different.mean(0)
    values, directions = np.linalg.eigh((different - mean).T @ (different - mean) / n)
    expected = (x - mean) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(found) == 4 * 500 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    own = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(own[:200] * np.sign((own[:200] * expected).sum(0)), expected) and (own[200:] == own[3]).all()
    exact = ((n * x - different.sum(0)) ** 2).sum(1)
    assert (found["deviation"].to_numpy()[:800:4] == exact).all()
    assert np.allclose(found["explained"][:4], values[:-5:-1] / values.sum())


def test_odd_tables(spark):
    assert whitened(spark, [(1, None)]).empty and whitened(spark, [(1, []), (2, [])]).empty
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]).empty
    short = whitened(spark, [(1, [1.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert short["whitened"].abs().round(9).tolist() == [1, 1, 1] and short["component"].tolist() == [1, 1, 1]
    huge = whitened(spark, [(1, [1e38]), (2, [-1e38]), (3, [0.0])])
    assert len(huge) == 3 and huge["deviation"].isna().tolist() == [True, True, False]
