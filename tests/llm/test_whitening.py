"""Whitening of vectors against a library's eigenvectors.  All vectors are made up."""

import numpy as np
import pytest

from logflow.llm.whitening import count_above, main_directions, tridiagonal, whiten

SCHEMA = "vec_id bigint, embedding array<double>, n int"


@pytest.mark.parametrize("size, most", [(1, 8), (3, 8), (9, 8), (64, 8), (200, 5)])
def test_main_directions(size, most):
    random = np.random.default_rng(size)
    x = random.normal(size=(500, size)) * random.uniform(0.1, 3, size)
    matrix = np.cov(x.T, bias=True).reshape(size, size)
    values, vectors = main_directions(matrix, most)
    want, axes = np.linalg.eigh(matrix)
    assert np.allclose(values, want[::-1][:most], rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes[:, ::-1][:, :most]).sum(0)), 1, atol=1e-12)


def test_equal_eigenvalues_are_all_counted():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    matrix = turn @ np.diag([5.0, 2, 2, 2, 1, 0]) @ turn.T
    reduced = tridiagonal(matrix)
    assert [count_above(reduced, x) for x in (6, 4, 1.5, 0.5, -1)] == [0, 1, 4, 5, 6]
    values, vectors = main_directions(matrix, 2)
    assert np.allclose(values, [5, 2])
    assert np.allclose(matrix @ vectors, vectors * values)


def test_whitened_table(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(300, 5)) @ random.normal(size=(5, 12)) / 4 + random.normal(size=12) / 9
    x[:, 11] = 0.25
    x[7] = x[8]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1, None, 1), (2, [], 1), (3, [0.5] * 11 + [None], 1), (4, [float("nan")] * 12, 1),
           (5, [float("inf")] * 12, 1), (6, [1e300] * 12, 1)]
    other = [(None, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)]
    got = whiten(spark.createDataFrame(rows + odd + other, SCHEMA)).collect()
    short = [r for r in got if r.vec_id is None]
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in short] == [
        (2, 0, [None, None], None)] * 2
    got = sorted((r for r in got if r.vec_id is not None), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == list(range(300))
    whole = np.floor(1024 * x).astype(int) + 100_000
    assert [r.deviation for r in got] == ((300 * whole - whole.sum(0)) ** 2).sum(1).tolist()
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (whole - whole.mean(0)) @ axes / np.sqrt(values)
    mine = np.array([r.whitened for r in got])
    assert np.allclose(mine, want * np.sign((mine * want).sum(0)), atol=1e-8)
    assert np.allclose(got[0].explained, values / np.cov(whole.T, bias=True).trace())
    assert max(r.identity_error for r in got) < 1e-9


def test_large_numbers_stay_exact(spark):
    rows = [(i, [2.0**29 * (i % 2), 1.0], 1) for i in range(40)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.deviation for r in got} == {None}
    assert {round(abs(r.whitened[0]), 9) for r in got} == {1.0}


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([(1, None, 1)], SCHEMA)).count() == 0
