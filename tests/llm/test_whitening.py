"""Eigenpairs against numpy's, and whitened vectors against a plain computation.  All vectors are made up for the tests."""

import os

import numpy as np
import pytest

from staylens.llm.contour import Inertia, largest
from staylens.llm.jobs import whitened_job
from staylens.llm.whitening import whiten

SPECTRA = {
    "spread": np.logspace(6, -6, 64), "one": np.r_[4.0, np.zeros(20)], "equal": np.ones(30), "two steps": np.r_[np.full(20, 5.0), np.ones(40)],
    "close": np.r_[5 + 1e-9 * np.arange(20), np.ones(10)], "short": np.array([3.0, 3.0, 1e-5, 0.0]), "none": np.zeros(5), "single": np.ones(1),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs(name):
    spectrum = SPECTRA[name]
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(spectrum),) * 2))
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = largest(matrix, 16)
    expected = [x for x in sorted(spectrum, reverse=True)[:16] if x > 1e-12 * spectrum.sum()]
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-13 * spectrum.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(spectrum.max(), 1e-300))


def test_inertia_of_small_whole_matrices():
    rng = np.random.default_rng(4)
    for _ in range(300):
        n = rng.integers(1, 9)
        matrix = rng.integers(-2, 3, (n, n))
        matrix, shift = matrix + matrix.T, rng.normal()
        assert Inertia(matrix).above(shift)[0] == (np.linalg.eigvalsh(matrix) >= shift).sum()


def check(found, vec_ids, x, components=16):
    """``found`` holds the whitened rows of the whole vectors ``x``."""
    distinct = np.unique(x, axis=0)
    n, centre = len(distinct), distinct.mean(axis=0)
    values, directions = np.linalg.eigh((distinct - centre).T @ (distinct - centre) / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    found = found.toPandas().sort_values(["vec_id", "component"])
    assert found.vec_id.tolist() == np.repeat(np.sort(vec_ids), len(values)).tolist()
    assert found.component.tolist() == list(range(1, len(values) + 1)) * len(x)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    order = np.argsort(vec_ids, kind="stable")
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, distinct.sum(axis=0))) for row in x[order]]
    assert found.deviation.tolist() == np.repeat(exact, len(values)).tolist()
    white = found.whitened.to_numpy().reshape(len(x), -1)
    expected = (x[order] - centre) @ directions / np.sqrt(values)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-6)
    assert np.allclose(found.explained.to_numpy().reshape(len(x), -1), values / ((distinct - centre) ** 2).sum() * n, rtol=1e-9)


def test_whitened_like_plain_numbers(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(-40, 40, (300, 5)) * [9, 5, 3, 2, 1] + 1_000_000
    x[200:] = x[7]  # a third of all rows are copies
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [], ""), (902, [1, None, 3, 4, 5], ""), (903, [1, 2], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<long>, n string")
    check(whiten(table), np.arange(300), x)
    assert whiten(table, components=2).groupBy("vec_id").count().where("count = 2").count() == 300
    assert whiten(table.limit(0)).count() == whiten(table.where("vec_id >= 200 and vec_id < 900")).count() == 0


def test_embeddings_table(spark, data_dir):
    for scale in ("odd", "sf0.01"):
        table = spark.read.parquet(f"{data_dir}/{scale}/embeddings.parquet").toPandas()
        usable = [v is not None and len(v) > 0 and np.isfinite(np.array(v, dtype=float)).all() for v in table.embedding]
        x = np.floor(64 * np.stack(table.embedding[usable]).astype(float)).astype(int) + 1_000_000
        check(whitened_job(spark, os.path.join(data_dir, scale)), table.vec_id[usable].to_numpy(), x)
