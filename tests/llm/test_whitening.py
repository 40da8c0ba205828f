"""Whitening against a direct decomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from donorlens.llm.spectrum import Spectrum
from donorlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n int"


def rows_of(vectors) -> list[tuple]:
    return [(i, v if v is None else [None if c is None else float(c) for c in v], 1, "x", 2) for i, v in enumerate(vectors)]


def scatter(x: np.ndarray) -> np.ndarray:
    return (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))


def made_up_matrices() -> dict[str, np.ndarray]:
    draw = np.random.default_rng(3)
    return {
        "full rank": draw.normal(size=(500, 12)) * np.arange(1, 13),
        "few directions": draw.integers(-5, 5, (300, 2)) @ draw.integers(-5, 5, (2, 9)).astype(float),
        "equal eigenvalues": np.repeat(np.vstack([np.eye(6), -np.eye(6)]), 9, axis=0),
        "one point": np.ones((40, 5)),
        "very different scales": draw.normal(size=(400, 8)) * 10.0 ** np.arange(-4, 4),
    }


@pytest.mark.parametrize("name", made_up_matrices())
def test_spectrum_equals_the_scatter(name):
    x = made_up_matrices()[name]
    parts = []
    for cut in (x[:7], x[7:8], x[8:]):
        spectrum = Spectrum(x.shape[1])
        for start in range(0, len(cut), 50):
            spectrum.add(cut[start : start + 50])
        parts.append(spectrum)
    whole = parts[0]
    for part in parts[1:]:
        whole.merge(part)
    expected = scatter(x)
    found = whole.basis @ np.diag(whole.values) @ whole.basis.T
    assert whole.count == len(x) and np.allclose(whole.mean, x.mean(axis=0))
    assert np.abs(found - expected).max(initial=0) <= 1e-12 * max(1.0, np.abs(expected).max())
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(whole.basis.shape[1]), atol=1e-12)


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    draw = np.random.default_rng(4)
    good = (draw.normal(size=(700, 6)) * [9, 7, 5, 3, 2, 1]).astype(np.float32).tolist()
    # A third of all rows repeat one vector; the others at the end can't be used.
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5]
    vectors = [*good, *[good[0]] * 300, *odd]
    df = spark.createDataFrame([*rows_of(vectors), (None, good[1], None, None, None)], SCHEMA).repartition(5)
    found = whiten(df).collect()
    assert len(found) == 4 * 1001

    x = np.floor(256 * np.array(good, np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions / np.sqrt(values)
    got = np.full((1000, 4), np.nan)
    for r in found:
        i = 1 if r["vec_id"] is None else r["vec_id"]
        at = x[0 if 700 <= i < 1000 else i]
        assert r["n"] == n and r["deviation"] == int(((n * at - sums) ** 2).sum())
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-12)
        assert r["identity_error"] < 1e-10
        got[i, r["component"] - 1] = r["whitened"]
    for k in range(4):
        sign = np.sign(got[:700, k] @ expected[:, k])
        assert np.abs(sign * got[:700, k] - expected[:, k]).max() < 1e-10
        assert np.all(got[700:, k] == got[0, k])


def test_vectors_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = whiten(spark.createDataFrame(rows_of([[1.0, 2.0]] * 3), SCHEMA)).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"], r["explained"]) for r in alone) == [
        (i, k, 1, 0, None, 0.0) for i in range(3) for k in (1, 2)
    ]
    line = whiten(spark.createDataFrame(rows_of([[0.0, 1.0], [4.0, 1.0]]), SCHEMA)).orderBy("vec_id", "component").collect()
    assert [None if r["whitened"] is None else abs(r["whitened"]) for r in line] == [1.0, None, 1.0, None]
    huge = whiten(spark.createDataFrame(rows_of([[1e12, 0.0], [0.0, 1.0]]), SCHEMA)).collect()
    assert all(r["deviation"] is None for r in huge) and {abs(r["whitened"]) for r in huge if r["component"] == 1} == {1.0}
