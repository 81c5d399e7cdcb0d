"""Whitening and its eigenvalue solver against plain numpy, on vectors made up for the tests."""

import numpy as np
import pytest

from rental_warehouse.llm.eigen import count_above, largest_eigenpairs, _tridiagonal
from rental_warehouse.llm.whitening import fixed_point, whiten


def _matrices():
    rng = np.random.default_rng(5)
    full = np.cov(rng.standard_normal((40, 400)))
    turn, _ = np.linalg.qr(full)
    thin = rng.standard_normal((40, 6))
    yield "full", full
    yield "repeated values", turn @ np.diag([9.0] * 5 + [3.0] * 20 + [1.0] * 15) @ turn.T
    yield "low rank", thin @ thin.T
    yield "negative", -full
    yield "diagonal", np.diag(np.arange(40.0))
    yield "identity", np.eye(40)
    yield "one", np.array([[4.0]])
    yield "zero", np.zeros((3, 3))


@pytest.mark.parametrize("matrix", [pytest.param((m + m.T) / 2, id=name) for name, m in _matrices()])
def test_largest_eigenpairs(matrix):
    values, vectors = largest_eigenpairs(matrix, 32)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    scale = max(1.0, np.abs(want).max())
    assert np.allclose(values, want[:32], rtol=0, atol=1e-12 * scale)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-11 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-12)
    middle = (want[0] + want[-1]) / 2 + 0.01 * scale
    assert count_above(_tridiagonal(matrix), middle)[0] == (want > middle).sum()


def _frame(spark, vectors, steps=64, offset=1_000_000):
    rows = [(i, v, 0, 0.0) for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component int, whitened double").withColumn(
        "vector", fixed_point("embedding", steps, offset)).repartition(5)


def test_equals_numpy(spark):
    rng = np.random.default_rng(7)
    entries = (rng.standard_normal((300, 40)) * np.linspace(3, 0.3, 40) + 5).astype(np.float32)
    nan, infinite = float("nan"), float("inf")
    left_out = [None, [], [1.0] * 39 + [None], [1.0] * 39 + [nan], [1.0] * 39 + [infinite], [-infinite] + [1.0] * 39, [1.0] * 41]
    vectors = [(i, v.tolist()) for i, v in enumerate(entries)] + [(0, entries[0].tolist()), (None, entries[1].tolist())]
    got = whiten(_frame(spark, vectors + [(1000 + i, v) for i, v in enumerate(left_out)])).toPandas()

    x = np.floor(np.array([v for _, v in vectors], dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    deviation = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    white = centred @ directions / np.sqrt(values)

    assert len(got) == n * 32 and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    for component, rows in got.groupby("component"):
        assert np.allclose(rows["explained"], values[component - 1] / np.trace(centred.T @ centred / n), rtol=1e-9)
        by_id = rows[rows["vec_id"].between(1, 299)].sort_values("vec_id")
        assert by_id["deviation"].tolist() == deviation[1:300]
        want = white[1:300, component - 1]
        sign = np.sign(want[0] * by_id["whitened"].iloc[0])
        assert np.allclose(by_id["whitened"] * sign, want, atol=1e-8)


def test_few_dimensions_and_constant_ones(spark):
    got = whiten(_frame(spark, [(i, [float(i), 1.0, float(i % 3)]) for i in range(50)])).toPandas()
    assert set(got["component"]) == {1, 2} and len(got) == 100


def test_deviations_beyond_long_are_an_error(spark):
    with pytest.raises(Exception, match="int too large|too big|Overflow"):
        whiten(_frame(spark, [(i, [float(i % 2) * 1e8, 0.0]) for i in range(50)])).collect()


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]], ids=["none", "null", "one", "equal"])
def test_nothing_to_fit(spark, vectors):
    assert whiten(_frame(spark, vectors)).collect() == []
