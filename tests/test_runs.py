"""Reports on stored runs. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest

from flagrank.plans.runs import class_auc, in_service, metric_confidence
from flagrank.session import new_work_dir
from flagrank.sources.tables import MODEL_RUN_SCHEMA, SCORE_SCHEMA


def _tables(spark, scores, labels=("a", "b")):
    root = new_work_dir(spark, "runs")
    spark.createDataFrame(scores, SCORE_SCHEMA).write.parquet(f"{root}/case_scores.parquet")
    run = (1, "random_forest", None, None, None, None, datetime(2025, 1, 1), list(labels), [])
    spark.createDataFrame([run], MODEL_RUN_SCHEMA).write.parquet(f"{root}/model_runs.parquet")
    return root


def test_the_latest_trained_run_serves(spark):
    at = lambda *t: datetime(2025, 3, *t, tzinfo=timezone.utc)
    runs = [(1, at(2, 12)), (2, at(5, 0)), (3, at(5, 0)), (4, at(5, 6)), (5, at(30))]
    times = [at(1), at(2, 11), at(2, 12), at(4), at(5, 0), at(5, 5), at(5, 6), at(9), at(20)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        arrivals = spark.createDataFrame(list(enumerate(times)), "id long, arrived_at timestamp")
        found = in_service(arrivals, spark.createDataFrame(runs, "run_id long, trained_at timestamp"), "arrived_at")
        assert [r.run_id for r in found.orderBy("id").collect()] == [None, None, 1, 1, 3, 3, 4, 4, 4]
        none = in_service(arrivals, spark.createDataFrame([], "run_id long, trained_at timestamp"), "arrived_at")
        assert [r.run_id for r in none.collect()] == [None] * len(times)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_auc_counts_pairs_and_halves_ties(spark):
    scores = [(0.0, [0.9, 0.1]), (0.0, [0.4, 0.6]), (1.0, [0.4, 0.6]), (1.0, [0.2]), (1.0, [0.9, None]), (5.0, [0.0, 1.0])]
    root = _tables(spark, [(1, k, label, 0.0, probs) for k, (label, probs) in enumerate(scores)] + [(1, 9, None, 0.0, [1.0, 0.0])])
    found = {r.label: r for r in class_auc(spark, root).collect()}
    pairs = lambda label, score: np.mean(
        [(score(p) > score(q)) + (score(p) == score(q)) / 2 for a, p in scores if a == label for b, q in scores if b != label]
    )
    for label, name in ((0.0, "a"), (1.0, "b"), (5.0, None)):
        score = lambda probs: (probs[int(label)] if int(label) < len(probs) else 0) or 0
        assert found[label].auc == pytest.approx(pairs(label, score)) and found[label].class_name == name
        assert found[label].n_positive + found[label].n_negative == 6


def test_intervals_match_resampled_rows(spark):
    draw = np.random.default_rng(4)
    label = draw.integers(0, 4, 400)
    given = np.where(draw.random(400) < 0.7, label, draw.integers(0, 5, 400))
    rows = [(1, k, float(a), float(b), []) for k, (a, b) in enumerate(zip(label, given))] + [(2, k, 1.0, 1.0, []) for k in range(5)]
    found = {(r.run_id, r.metric): r for r in metric_confidence(spark, _tables(spark, rows)).collect()}

    def metrics(a, b):
        f1 = {c: 2 * np.sum((a == c) & (b == c)) / (np.sum(a == c) + np.sum(b == c)) for c in np.unique(a)}
        return np.mean(a == b), np.mean([f1[c] for c in a])

    samples = np.array([metrics(label[k], given[k]) for k in (draw.integers(0, 400, 400) for _ in range(4000))])
    for at, metric in enumerate(("accuracy", "weighted_f1")):
        row, limits = found[1, metric], np.quantile(samples[:, at], [0.025, 0.975])
        assert row.value == pytest.approx(metrics(label, given)[at]) and row.n_cases == 400
        assert np.allclose([row.lower, row.upper], limits, atol=(limits[1] - limits[0]) / 10 + 1 / 400)
        assert found[2, metric][3:] == (1.0, 1.0, 1.0)
