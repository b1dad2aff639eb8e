"""Whitening against numpy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from transitloom.llm import whitening
from transitloom.llm.frames import send_package


@pytest.mark.parametrize("size, falling", [(6, True), (90, True), (90, False)])
def test_eigenvectors(size, falling):
    chance = np.random.default_rng(2)
    turn = np.linalg.qr(chance.standard_normal((size, size)))[0]
    matrix = turn * (1 / np.arange(1, size + 1) if falling else 1 + chance.random(size) / 5) @ turn.T
    values, vectors = whitening.jacobi_davidson(lambda x: matrix @ x, size, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], atol=1e-13, rtol=0)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_whitened_vectors(spark):
    send_package(spark)
    chance = np.random.default_rng(4)
    known = np.floor(chance.standard_normal((300, 12)) @ chance.standard_normal((12, 12)) * 50).astype(int) + 1_000_000
    rows = [(k, v.tolist(), "x") for k, v in enumerate(known)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, None] * 6, "x")]
    short = [(1000, [3, 4], "x"), (1001, [5, 9], "x"), (None, [6, 1], "x"), (1002, [7], "x"), (1003, [7], "x")]
    df = spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<long>, Whitened string").repartition(3)
    out = [r for r in whitening.whiten(df, 5).collect()]
    mine = {(r.vec_id, r.component): r for r in out if r.n == 300}
    assert len(mine) == 1500 and {r.vec_id for r in out if r.n != 300} == {1000, 1001, None}
    n, away = 300, known - known.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / n)
    for c in range(1, 6):
        want = away @ vectors[:, -c] / np.sqrt(values[-c])
        got = np.array([mine[k, c].whitened for k in range(n)])
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-9
        assert mine[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    assert [mine[k, 1].deviation for k in range(n)] == ((n * known - known.sum(0)) ** 2).sum(1).tolist()
    assert max(r.identity_error for r in out) < 1e-9


def test_fractions_and_unusable_vectors(spark):
    send_package(spark)
    rows = [(k, [k / 7, (k * k % 11) / 3]) for k in range(20)] + [(50, [float("nan"), 1.0]), (51, [1.0, float("inf")]), (52, [1.0, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = whitening.whiten(df).collect()
    assert len(out) == 40 and {r.n for r in out} == {20}
    assert whitening.whiten(df.where("false")).count() == 0
    assert whitening.whiten(df.where("vec_id = 3")).count() == 0  # a single vector has no variance


def test_large_distances_are_exact_or_null():
    rows = np.array([[0, 0], [2**33, 0]])
    assert whitening.squared_distances(rows, 2, rows.sum(0)).to_pylist() == [None, None]
    rows = np.array([[0, 0], [2**30, 2**31]])
    assert whitening.squared_distances(rows, 2, rows.sum(0)).to_pylist() == [2**60 + 2**62] * 2
