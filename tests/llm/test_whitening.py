"""Eigenvectors against numpy's, and whitened rows against a plain computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tradeflow.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 200])
def test_components_equal_full_decomposition(size):
    draw = np.random.default_rng(size)
    sample = draw.standard_normal((size + 50, size)) * np.linspace(1, 5, size)
    matrix = sample.T @ sample
    values, vectors = leading_components(matrix)
    expected, columns = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:4], rtol=1e-13)
    assert np.allclose(np.abs(np.sum(vectors * columns.T[::-1][:4], 1)), 1, atol=1e-12)


def test_equal_and_missing_eigenvalues():
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.standard_normal((30, 30)))[0]
    for spectrum in ([9, 9, 9, 9, 9], [5, 5 - 1e-9, 2, 2], [7], [1e-9] * 30, [1, 1, 1]):
        full = np.zeros(30)
        full[: len(spectrum)] = spectrum
        for matrix in (turn * full @ turn.T, np.diag(full)):
            values, vectors = leading_components(matrix)
            kept = min(4, len(spectrum))
            assert np.allclose(values, spectrum[:kept], rtol=1e-9)
            assert np.allclose(vectors @ vectors.T, np.eye(kept), atol=1e-12)
            assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-12 * spectrum[0] * 10)


def test_rows_equal_plain_computation(spark):
    draw = np.random.default_rng(1)
    made = (draw.standard_normal((400, 6)) * [9, 7, 5, 3, 1, 0.5] - 0.3).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(made)]
    rows += [(500 + i, made[0].tolist(), None) for i in range(300)] + [(None, made[1].tolist(), "x")]
    odd = [(900, None, ""), (901, [1.0, None] * 3, ""), (902, [math.nan] * 6, ""), (903, [-math.inf] * 6, "")]
    found = whiten(spark, spark.createDataFrame(rows + odd, SCHEMA).repartition(7)).collect()
    x = np.floor(256 * made.astype(float)).astype(int)
    n, total = len(x), x.sum(0)
    assert len({tuple(v) for v in x}) == n
    centred = x - total / n
    spread = centred.T @ centred / n
    values, columns = np.linalg.eigh(spread)
    assert len(found) == 4 * len(rows)
    sign = {}
    for r in found:
        i = 1 if r.id is None else r.id if r.id < 400 else 0
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total))
        plain = centred[i] @ columns[:, -r.component] / math.sqrt(values[-r.component])
        sign.setdefault(r.component, np.sign(plain * r.whitened))
        assert r.whitened == pytest.approx(plain * sign[r.component], abs=1e-10)
        assert r.explained == pytest.approx(values[-r.component] / np.trace(spread))
        assert r.identity_error < 1e-9


def test_empty_equal_short_and_huge_vectors(spark):
    make = lambda rows: spark.createDataFrame([(i, v, None) for i, v in enumerate(rows)], SCHEMA)
    assert whiten(spark, make([])).collect() == []
    assert whiten(spark, make([[1.0, 2.0]] * 3)).collect() == []
    assert whiten(spark, make([[], None])).collect() == []
    found = whiten(spark, make([[1.0], [1.0, 1.0], [1.0, 2.0]])).collect()
    assert sorted((r.id, r.component, r.deviation, round(r.whitened**2, 9)) for r in found) == [(0, 1, 768**2, 1.5), (1, 1, 0, 0), (2, 1, 768**2, 1.5)]
    huge = whiten(spark, make([[1e15], [-1e15], [1e30]])).collect()
    assert len(huge) == 3 and all(r.deviation is None for r in huge)
