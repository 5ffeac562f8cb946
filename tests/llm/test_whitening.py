"""Whitening against numpy's eigendecomposition of the whole table; all vectors are made up for the test."""

import numpy as np
import pytest

from markbook.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def spread(seed, rows, width):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(rows, width)) @ np.diag(np.linspace(1, 3, width)) @ np.linalg.qr(rng.normal(size=(width, width)))[0]


@pytest.mark.parametrize("copies", [0, 150])
def test_updates_equal_full_decomposition(copies):
    rows = np.floor(1024 * spread(1, 400, 12)).astype(np.int64) + 100_000
    rows[:copies] = rows[0]
    parts = []
    for piece in (rows[:1], rows[1:170], rows[170:]):
        part = whitening.Spectrum.empty(12)
        for i in range(0, len(piece), 50):
            part.add_rows(piece[i:i + 50])
        parts.append(part)
    whole = parts[0]
    for part in parts[1:]:
        whole.add_spectrum(part)
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert whole.count == len(rows) and (whole.sums == rows.sum(axis=0)).all()
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-11 * np.abs(scatter).max())


def test_secular_roots():
    poles, weights = np.array([0.0, 1.0, 1.5, 4.0]), np.array([0.3, 1e-9, 0.2, 2.0])
    base, distance = whitening.secular_roots(poles, weights)
    want = np.linalg.eigvalsh(np.diag(poles) + np.sqrt(np.outer(weights, weights)))
    assert np.allclose(poles[base] + distance, want, atol=1e-12)


def test_table(spark):
    """Null vectors, null and non-finite entries and odd widths are left out; repeated rows count."""
    good = [(i, v.tolist(), "n", "c") for i, v in enumerate(spread(2, 300, 10).astype(np.float32))]
    good += [good[3], (None, good[4][1], "n", "c")]
    bad = [(900, None), (901, [None] * 10), (902, [float("nan")] * 10), (903, [float("inf")] * 10), (904, []), (905, [1.0])]
    table = spark.createDataFrame(good + [(*b, "n", "c") for b in bad], SCHEMA).repartition(5)
    got = whitening.whitened_vectors(table).toPandas()

    x = np.floor(1024 * np.array([r[1] for r in good], dtype=np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    deviation = ((n * x - sums)**2).sum(axis=1)
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-10
    for i in (0, 7, 200):
        mine = got[got.vec_id == i].sort_values("component")
        assert np.allclose(np.abs(mine.whitened), np.abs(want[i]), atol=1e-8)
        assert np.allclose(mine.explained, values[::-1][:8] / values.sum(), rtol=1e-9)
        assert set(mine.deviation) == {deviation[i]}
    assert len(got[got.vec_id == 3]) == 16


def test_nothing_to_whiten(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], "n", "c"), (2, [0.5, 0.25], "n", "c")], SCHEMA)
    empty = whitening.whitened_vectors(one.limit(0))
    assert whitening.whitened_vectors(one).count() == 0 and empty.count() == 0
    assert empty.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], "n", "c") for i in range(50)]
    got = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(got.component) == {1} and abs(got.explained.iloc[0] - 1) < 1e-12
