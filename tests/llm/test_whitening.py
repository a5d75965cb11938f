"""Whitening of embeddings against a direct computation on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from flagrank.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def _rows(spark, vectors):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_whitened_vectors_match_a_direct_computation(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(400, 5)) @ draw.normal(size=(5, 5)) * 3).astype(np.float32).tolist()
    good += [good[0]] * 200  # one vector has a third of all rows
    bad = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, [], [1.0, 2.0]]
    found = whiten(_rows(spark, good + bad), components=4).toPandas()
    assert set(found.vec_id) == set(range(600)) and set(found.component) == {1, 2, 3, 4}

    x = np.floor(64 * np.array(good, np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    e, axes = np.linalg.eigh(centred.T @ centred / n)
    for component, own in found.groupby("component"):
        own = own.sort_values("vec_id")
        expected = centred @ axes[:, -component] / np.sqrt(e[-component])
        assert np.allclose(own.whitened * np.sign(own.whitened.iloc[0] * expected[0]), expected, atol=1e-9)
        assert own.explained.iloc[0] == pytest.approx(e[-component] / e.sum())
        assert own.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert found.n.eq(n).all() and found.identity_error.max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    assert whiten(_rows(spark, [])).count() == 0
    assert whiten(_rows(spark, [None])).count() == 0
    assert whiten(_rows(spark, [[1.0, 2.0]] * 3)).count() == 0
    line = whiten(_rows(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).collect()
    assert {r.component for r in line} == {1} and len(line) == 3
