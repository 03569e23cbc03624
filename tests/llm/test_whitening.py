import numpy as np
import pytest

from ledgerlens.llm.whitening import finite, fit_whitening, quantised, whiten


def table(spark, vectors):
    rows = [(i, None if v is None else [int(x) for x in v], 1.0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened double").repartition(5)


def check(found, x, components):
    """Compares with an eigendecomposition of the covariance matrix."""
    n, sums = len(x), x.sum(axis=0)
    apart = (x - sums / n)
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    got = np.array([r.whitened for r in sorted(found, key=lambda r: r.vec_id)])
    expected = apart @ axes / np.sqrt(values)
    expected *= np.sign((got * expected).sum(axis=0))
    assert got == pytest.approx(expected, abs=1e-6)
    assert found[0].explained == pytest.approx(values / np.trace(apart.T @ apart / n))
    assert [r.deviation for r in sorted(found, key=lambda r: r.vec_id)] == [sum(int(d) ** 2 for d in n * v - sums) for v in x]
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9


def test_equals_an_eigendecomposition(spark):
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(500, 12)) @ draw.normal(size=(12, 12)) * 64).astype(int) + 1_000_000
    check(whiten(table(spark, [*x]), 5).collect(), x, 5)


def test_very_unequal_and_dependent_dimensions(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(-9, 10, (300, 6)) * np.array([1, 10, 1000, 100_000, 1, 1])
    x[:, 4], x[:, 5] = 7, x[:, 0] + x[:, 1]
    found = whiten(table(spark, [*x])).collect()
    assert len(found[0].whitened) == 4 and found[0].identity_error < 1e-6
    check(found, x, 4)


def test_odd_rows(spark):
    found = whiten(table(spark, [[1, 2], None, [], [3, 2], [3, 2]])).collect()
    assert sorted((r.vec_id, r.n, r.deviation) for r in found) == [(0, 3, 16), (3, 3, 4), (4, 3, 4)]
    assert fit_whitening(table(spark, [[5, 5], [5, 5]]).select("vector")) is None
    assert whiten(table(spark, [None])).collect() == []
    with pytest.raises(Exception, match="dimensions"):
        whiten(table(spark, [[1, 2], [1, 2, 3]]).coalesce(1))
    with pytest.raises(Exception, match="dimensions"):
        whiten(table(spark, [[1, 2], [1, 2, 3]]).repartition(2, "vec_id").coalesce(2))


def test_entries(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), ([None, 1.0],), (None,)]
    kept = spark.createDataFrame(rows, "v array<float>").where(finite("v")).select(quantised("v").alias("v")).collect()
    assert [r.v for r in kept] == [[1_000_032, 999_999]]
