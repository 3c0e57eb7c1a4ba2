"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from clickscope.llm.whitening import exact_deviations, leading_eigenpairs, whiten_vectors


@pytest.mark.parametrize("size,count,decay", [(64, 800, 0.0), (200, 900, 0.01), (20, 300, 0.0), (40, 12, 0.0)])
def test_eigenpairs_reach_double_precision(size, count, decay):
    x = np.random.default_rng(size).standard_normal((count, size)) * np.exp(-decay * np.arange(size))
    x -= x.mean(axis=0)
    values, vectors = leading_eigenpairs(lambda c: x.T @ (x @ c) / count, size, 32)
    expected, dense = np.linalg.eigh(x.T @ x / count)
    expected, dense = expected[::-1], dense[:, ::-1]
    assert len(values) == min(32, size) and np.allclose(values, expected[: len(values)], rtol=0, atol=1e-13 * expected[0])
    real = min(len(values), count - 1)
    assert np.abs(np.abs((vectors[:, :real] * dense[:, :real]).sum(axis=0)) - 1).max() < 1e-12


def test_equal_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((90, 90)))[0]
    matrix = (turn * np.repeat([5.0, 3.0, 1.0], 30)) @ turn.T
    values, vectors = leading_eigenpairs(lambda c: matrix @ c, 90, 40)
    assert np.allclose(values, np.repeat([5.0, 3.0], [30, 10])) and np.allclose(matrix @ vectors, vectors * values)
    assert np.allclose(vectors.T @ vectors, np.eye(40))


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    good = (draw.standard_normal((500, 40)) * np.linspace(0.1, 1, 40)).tolist()
    rows = [(i, x) for i, x in enumerate(good)] + [(500, good[0]), (None, good[1])]
    odd = [(900, None), (901, []), (902, [None] * 40), (903, [float("nan")] * 40), (904, [float("inf")] * 40), (905, [1.0] * 3), (906, [1e300] * 40)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, embedding array<double>, component int").repartition(4)
    found = whiten_vectors(vectors).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, dense = np.linalg.eigh(centred.T @ centred / n)
    values, dense = values[::-1][:32], dense[:, ::-1][:, :32]
    assert len(found) == 32 * n and (found.n == n).all() and found.identity_error.max() < 1e-10 and found.identity_error.nunique() == 1
    for component, rows_of_it in found.groupby("component"):
        assert np.allclose(rows_of_it.explained, values[component - 1] / np.square(centred).sum() * n)
        mine = rows_of_it.set_index("vec_id").whitened.loc[range(500)].to_numpy()
        plain = (centred @ dense[:, component - 1] / np.sqrt(values[component - 1]))[:500]
        assert min(np.abs(mine - plain).max(), np.abs(mine + plain).max()) < 1e-9
    whole = x.astype(int)
    exact = dict(zip((r[0] for r in rows), ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert {r.vec_id: r.deviation for r in found.dropna().itertuples()}.items() <= exact.items()


def test_vectors_without_components(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    line = whiten_vectors(spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], schema)).collect()
    assert [r.component for r in line] == [1] * 4 and sorted(abs(r.whitened) for r in line) == pytest.approx([0.2**0.5] * 2 + [1.8**0.5] * 2)


def test_deviations_stay_exact():
    x = np.array([[1_000_000, 1_000_040], [999_000, 1_000_000]])
    assert exact_deviations(x, 2, (1_999_000, 2_000_040)) == [1000**2 + 40**2] * 2
    count = 10**9
    assert exact_deviations(x, count, (count * 1_000_000, count * 1_000_000)) == [None, None]
    assert exact_deviations(x, 10**7, (10**13 - 3, 10**13)) == [9 + (40 * 10**7) ** 2, None]
