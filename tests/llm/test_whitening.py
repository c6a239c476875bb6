"""Whitening against plain numpy, with clustered eigenvalues and odd rows."""

import numpy as np
import pytest

from contrail.llm.whitening import eigenvectors, embedding_whitening, fit_whitening, identity_error, usable, whiten


def turned(values, seed=3):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))
    matrix = turn * values @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.geomspace(1e-9, 1e6, 30), np.ones(12), np.array([5.0]), np.zeros(4),
    np.concatenate((1 + np.arange(8) * 1e-9, 7 + np.arange(5) * 1e-7, [3.0, 3.0, 2e-3])),
])
def test_eigenvectors_are_right_to_double_precision(values):
    matrix = turned(values)
    found, vectors = eigenvectors(matrix)
    size = max(np.abs(values).max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * size * len(values), rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size * len(values)


def test_near_eigenvalues_keep_their_own_vectors():
    values = np.array([4.0, 4 - 1e-6, 4 - 2e-6, 1.0, 0.5])
    turn, _ = np.linalg.qr(np.random.default_rng(8).normal(size=(5, 5)))
    matrix = turn * values @ turn.T
    _, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(np.abs(np.einsum("ij,ij->j", vectors, turn)) - 1).max() < 1e-12
    assert np.abs(np.abs(vectors.T @ turn) - np.eye(5)).max() < 1e-8


def test_whitened_vectors(spark):
    random = np.random.default_rng(7)
    rows = random.normal(size=(900, 6)) @ random.normal(size=(6, 6)) + 5
    data = [(v.tolist(),) for v in rows] + [(rows[0].tolist(),)] * 500  # one vector repeated often
    table = spark.createDataFrame(data, "vector array<double>")
    fitted = fit_whitening(table)
    got = np.stack([r["whitened"] for r in whiten(table, fitted).where("whitened IS NOT NULL").collect()])
    assert len(got) == 1400 and fitted.count == 900 and identity_error(table, fitted) < 1e-10
    values, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    plain = (rows - rows.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    signs = np.sign(plain[0] * got[0])
    assert np.allclose(np.sort(plain * signs, axis=0), np.sort(got[np.unique(got[:, 0], return_index=True)[1]], axis=0))


def test_odd_rows(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, vector string, n int"
    rows = [(1, [0.5, 0.25]), (1, [0.5, 0.25]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 0.0]),
            (None, [0.0, 0.0]), (6, [-0.001, 1.0]), (7, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], schema)
    assert usable(table).count() == 4
    table.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    got = embedding_whitening(spark, f"{tmp_path}/some").toPandas()
    whole = np.array([[128, 64], [0, 0], [-1, 256]])
    assert len(got) == 8 and set(got["component"]) == {1, 2} and set(got["n"]) == {3} and (got["identity_error"] < 1e-12).all()
    assert set(got["deviation"]) == set(((3 * whole - whole.sum(axis=0)) ** 2).sum(axis=1))
    for name, kept in (("equal", "vec_id = 1"), ("none", "vec_id = 2")):
        table.where(kept).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert embedding_whitening(spark, f"{tmp_path}/{name}").count() == 0
