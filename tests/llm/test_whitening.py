"""Whitening against a decomposition of the whole matrix on one machine."""

from __future__ import annotations

import numpy as np
import pytest

from slotwise.llm.whitening import fit_whitening, whiten


def plain_whitening(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct = np.unique(rows, axis=0).astype(np.float64)
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    return values[::-1], vectors[:, ::-1]


def table(spark, rows, kind="bigint"):
    return spark.createDataFrame([(i, x, "clash") for i, x in enumerate(rows)], f"vec_id long, embedding array<{kind}>, whitening string").repartition(4)


def test_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(300, 9)) * [90, 70, 50, 30, 20, 12, 8, 5, 3]).astype(np.int64) + 1_000_000
    rows = np.concatenate([rows, rows[:7], np.repeat(rows[:1], 50, axis=0)])
    values, vectors = plain_whitening(rows)
    docs = table(spark, rows.tolist())
    model = fit_whitening(docs, most=6)
    assert model.n == 300 and model.sums == np.unique(rows, axis=0).sum(axis=0).tolist()
    np.testing.assert_allclose(model.variances, values[:6], rtol=1e-10)
    assert model.total_variance == pytest.approx(values.sum(), rel=1e-12) and model.error < 1e-10
    np.testing.assert_allclose(np.abs(model.components.T @ vectors[:, :6]), np.eye(6), atol=1e-9)
    mean = np.unique(rows, axis=0).mean(axis=0)
    for row in whiten(docs, model).collect():
        expected = (rows[row["vec_id"]] - mean) @ model.components / np.sqrt(values[:6])
        np.testing.assert_allclose(row["whitened"], expected, atol=1e-7)


def test_badly_conditioned_and_flat_directions(spark):
    rng = np.random.default_rng(3)
    steep = rng.normal(size=(200, 5)) * [1e6, 1e3, 1, 1e-3, 1e-5]
    turned = steep @ np.linalg.qr(rng.normal(size=(5, 5)))[0]
    model = fit_whitening(table(spark, turned.tolist(), "double"))
    sizes = np.linalg.svd(turned - turned.mean(axis=0), compute_uv=False)
    np.testing.assert_allclose(np.sqrt(model.variances * 200), sizes, rtol=1e-4)
    assert model.error < 1e-4

    flat = np.floor(rng.normal(size=(60, 3)) * 50).astype(np.int64) @ np.array([[1, 0, 1, 2, 0], [0, 1, 1, 0, 0], [0, 0, 0, 1, 0]])
    model = fit_whitening(table(spark, flat.tolist()))
    assert len(model.variances) == 3 and model.error < 1e-9
    np.testing.assert_allclose(model.variances, plain_whitening(flat)[0][:3], rtol=1e-9)


def test_odd_vectors(spark):
    rows = [[1.0, 2.0], [3.0, 1.0], None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [5.0, 5.0], [1.0, 2.0]]
    docs = table(spark, rows, "double")
    model = fit_whitening(docs)
    found = {r["vec_id"]: r["whitened"] for r in whiten(docs, model).collect()}
    assert model.n == 3 and {i for i, x in found.items() if x is not None} == {0, 1, 7, 8} and found[0] == found[8]
    assert fit_whitening(table(spark, rows[2:6], "double")) is None
    alone = fit_whitening(table(spark, [[1.0, 2.0]] * 3, "double"))
    assert alone.components.shape == (2, 0) and whiten(docs, alone).filter("size(whitened) = 0").count() == 4
