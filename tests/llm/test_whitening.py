"""Whitening against direct computation. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from flightdeck.llm.whitening import covariance, finite, fixed_point, whitened


def table(spark, rows):
    return spark.createDataFrame([(n, row, "clash") for n, row in enumerate(rows)], "vec_id bigint, vector array<bigint>, whitened string")


@pytest.mark.parametrize("spread", [40, 1 << 30])
def test_whitened_vectors_match_direct_computation(spark, spread):
    random_ = np.random.default_rng(6)
    vectors = (random_.normal(size=(300, 6)) @ random_.normal(size=(6, 6)) * spread).astype(np.int64) + 10**12
    rows = sorted(whitened(table(spark, [*vectors.tolist(), None, [], [1, 2]]), components=4).collect())
    centred = (300 * vectors.astype(object) - vectors.astype(object).sum(axis=0))
    assert [int(row.deviation) for row in rows] == [int(d) for d in (centred * centred).sum(axis=1)]
    values, axes = np.linalg.eigh(np.cov(centred.astype(float) / 300, rowvar=False, bias=True))
    direct = centred.astype(float) / 300 @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([row.whitened for row in rows])
    np.testing.assert_allclose(found * np.sign((found * direct).sum(axis=0)), direct, atol=1e-8)
    np.testing.assert_allclose(rows[0].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert {row.n for row in rows} == {300} and 0 < rows[0].identity_error < 1e-9


def test_directions_without_variance_have_no_value(spark):
    rows = whitened(table(spark, [[n, 2 * n, 5] for n in range(4)])).collect()
    assert all(row.whitened[0] is not None and row.whitened[1:] == [None, None] for row in rows)
    same = whitened(table(spark, [[3, 4]] * 2)).collect()
    assert [(row.whitened, row.explained, int(row.deviation)) for row in same] == [([None, None], [None, None], 0)] * 2


def test_empty_table(spark):
    assert whitened(table(spark, [])).collect() == []
    assert whitened(table(spark, [None])).collect() == []


def test_covariance_from_squares():
    # Two vectors, (1, 4) and (2, 0), worked by hand; 29 is the sum of the squares of 1 + 4 and 2 + 0.
    assert covariance(2, [3, 4], [5, 29, 16]).tolist() == [[0.25, -1.0], [-1.0, 4.0]]


def test_fixed_point_and_finite(spark):
    rows = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([None],), (None,), ([float("-inf")],)], "v array<double>")
    assert [r[0] for r in rows.where(finite("v")).select(fixed_point("v", 64)).collect()] == [[32, -1]]
