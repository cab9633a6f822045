"""Whitened embeddings against numpy on the same vectors."""

import numpy as np
import pytest

from adfeeds.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, rows int, vector string"


def whitened(spark, rows, staging, **options):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    vectors = table.withColumn("vector", whitening.grid_vector(table["embedding"]))
    return whitening.whiten(vectors, staging, **options).collect()


@pytest.mark.parametrize("by_rows", [False, True])
def test_components_equal_a_direct_decomposition(spark, staging, by_rows):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0.25]
    odd = [(None, points[0].tolist()), (7, None), (8, [1.0, None, 0.0, 0.0, 0.0]), (9, [float("nan")] * 5), (10, [float("inf")] * 5), (11, []), (12, [1.0])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(100 + i, points[3].tolist()) for i in range(40)] + [(3, points[3].tolist())] + odd
    found = whitened(spark, rows, staging, components=3, by_rows=by_rows)

    grid = np.floor(64 * points).astype(int) + 1_000_000
    fitted = np.array([*grid, *([grid[3]] * 41 + [grid[0]] if by_rows else [])])
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T, bias=True)
    variance, axes = np.linalg.eigh(covariance)
    assert len(found) == 3 * 102 and {r["n"] for r in found} == {n}
    assert sorted({r["vec_id"] for r in found}, key=str) == sorted([*range(60), *range(100, 140), None], key=str)
    ids = {i: grid[i] for i in range(60)} | {100 + i: grid[3] for i in range(40)} | {None: grid[0]}
    for k in (1, 2, 3):
        part = [r for r in found if r["component"] == k]
        x = np.array([ids[r["vec_id"]] for r in part])
        assert [int(r["deviation"]) for r in part] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        expected = (x - sums / n) @ axes[:, -k] / np.sqrt(variance[-k])
        values = np.array([r["whitened"] for r in part])
        assert np.allclose(values, expected * np.sign(expected[0] * values[0]), atol=1e-9)
        assert np.allclose([r["explained"] for r in part], variance[-k] / variance.sum())
        assert all(r["identity_error"] < 1e-9 for r in part)


def test_vectors_without_spread_have_no_whitened_value(spark, staging):
    found = whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0, 2.0])], staging)
    assert [(r["component"], r["whitened"] is None) for r in sorted(found)] == [(1, False), (2, True)] * 3
    one = whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])], f"{staging}-one")
    assert len(one) == 4 and all(r["whitened"] is None and r["deviation"] == 0 for r in one)
    assert whitened(spark, [(1, None)], f"{staging}-none") == []


def test_deviation_stays_exact_beyond_64_bits():
    n, sums = 10**12, np.array([10**18 + 7])
    assert whitening.spread(np.array([[10**6 + 300]]), n, sums) == [(n * (10**6 + 300) - 10**18 - 7) ** 2]
