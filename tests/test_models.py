"""Properties of fitted models and of the jobs built on them.

MLlib fits have no SQL statement to compare with, so these tests check laws:
probabilities sum to 1, rank 1 is the prediction, accuracy clears a floor, a
reloaded model predicts the same, and the stream answers as the batch does.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flagrank.operators import models as md
from flagrank.operators.labels import label_dictionary
from flagrank.operators.validation import clean_rows
from flagrank.plans import  training
from flagrank.sources.tables import  read_training_cases


@pytest.fixture(scope="module")
def forest(spark, sf001):
    return training.fit_on_training(spark, sf001, "random_forest")


def _argmax_lowest(probs):
    best = max(probs)
    return float(probs.index(best))


def test_forest_labels_follow_frequency_order(spark, sf001, forest):
    model, features = forest
    cases = read_training_cases(spark, sf001)
    clean = clean_rows(cases, features)
    expected = [r.class_name for r in label_dictionary(clean).orderBy("label").collect()]
    assert md.model_labels(model) == expected
    assert md.model_features(model) == features and len(features) == 131


def test_forest_probabilities_and_accuracy(spark, sf001, forest):
    model, features = forest
    scored = md.predict(model, training._holdout_scoreable(spark, sf001, features)).select("prediction", "probs").collect()
    n_classes = len(md.model_labels(model))
    for r in scored:
        assert len(r.probs) == n_classes
        assert abs(sum(r.probs) - 1.0) < 1e-9
        assert min(r.probs) >= 0.0
        assert r.prediction == _argmax_lowest(list(r.probs))
    metrics = {r.metric: r.value for r in training.evaluate(model, training._holdout_labelled(spark, sf001, features)).collect()}
    assert metrics["accuracy"] > 0.8
    assert metrics["weighted_recall"] == pytest.approx(metrics["accuracy"], abs=1e-12)


def test_decision_tree_reaches_at_most_32_classes(spark, sf001):
    out = training.decision_tree_fit(spark, sf001)
    assert out.select("prediction").distinct().count() <= 32
    row = out.select(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x).alias("s")).agg(F.max(F.abs(F.col("s") - 1))).first()
    assert row[0] < 1e-9


def test_logistic_probabilities_positive(spark, sf0001):
    out = training.logistic_regression_fit(spark, sf0001)
    assert out.where(F.array_min("probs") <= 0).count() == 0
    worst = out.select(F.abs(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x) - 1).alias("d")).agg(F.max("d")).first()[0]
    assert worst < 1e-9


def test_estimator_comparison_laws(spark, sf0001):
    rows = training.estimator_holdout_comparison(spark, sf0001).collect()
    assert len(rows) == 12
    assert len({r.n_scored for r in rows}) == 1
    by = {(r.model, r.metric): r.value for r in rows}
    for name in training.ESTIMATORS:
        assert by[(name, "weighted_recall")] == pytest.approx(by[(name, "accuracy")], abs=1e-12)
    assert all(0.0 <= r.value <= 1.0 for r in rows)


def test_tree_depth_sweep_laws(spark, sf0001):
    rows = {r.max_depth: r for r in training.tree_depth_sweep(spark, sf0001).collect()}
    assert sorted(rows) == [5, 10, 15, 20, 25, 30]
    assert rows[5].n_predicted_classes <= 32
    assert all(0.0 <= r.accuracy <= 1.0 for r in rows.values())


def test_holdout_jobs_laws(spark, sf0001):
    cases = read_training_cases(spark, sf0001)
    classes = {r.prognosis for r in cases.select("prognosis").distinct().collect()}
    predicted = training.holdout_prediction(spark, sf0001)
    assert predicted.where(F.col("predicted_class").isNull()).count() == 0
    assert {r.predicted_class for r in predicted.select("predicted_class").distinct().collect()} <= classes
    probs = training.class_probabilities(spark, sf0001)
    assert probs.count() == predicted.count() == probs.select("case_id").distinct().count()
    sums = probs.select(F.abs(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x) - 1).alias("d"))
    assert sums.agg(F.max("d")).first()[0] < 1e-9
    same = training.model_save_reload(spark, sf0001)
    assert same.where("prediction_saved <> prediction_reloaded").count() == 0
    assert same.count() == predicted.count()


def test_holdout_evaluations_laws(spark, sf0001):
    for job in (training.tree_holdout_evaluate, training.logistic_holdout_evaluate):
        got = {r.metric: r.value for r in job(spark, sf0001).collect()}
        assert set(got) == {"accuracy", "weighted_precision", "weighted_recall", "weighted_f1"}
        assert got["weighted_recall"] == pytest.approx(got["accuracy"], abs=1e-12)
        assert all(0.0 <= v <= 1.0 for v in got.values())


def test_random_forest_fit_scores_own_rows(spark, sf0001):
    out = training.random_forest_fit(spark, sf0001)
    cases = read_training_cases(spark, sf0001)
    _, features = training._training(spark, sf0001)
    assert out.count() == clean_rows(cases, features).count()
    first = out.first()
    assert len(first.probs) == len(md.model_labels(training.fit_on_training(spark, sf0001)[0]))


def test_fit_without_clean_rows_fails_clearly(spark, odd):
    # Every row of the odd tables holds at least one null indicator.
    cases, features = training._training(spark, odd)
    with pytest.raises(md.NoTrainingRows):
        md.fit_pipeline(clean_rows(cases, features), features, md.decision_tree())


def test_training_rows_are_spread_when_a_partition_holds_too_many(spark):
    rows = spark.range(0, 1000, numPartitions=1).select(F.col("id"))
    assert md.spread_rows(rows, 1000, 300).rdd.getNumPartitions() == 4
    assert md.spread_rows(rows.repartition(6), 1000, 300).rdd.getNumPartitions() == 6


def test_packed_cases_hold_no_vector_for_invalid_indicators(spark):
    rows = spark.createDataFrame([(1, 1, 0), (2, None, 0), (3, 2, 1)], "case_id long, a int, b int")
    packed = {r.case_id: r.features for r in md.packed_cases(rows, ["a", "b"]).collect()}
    assert packed[1].toArray().tolist() == [1.0, 0.0] and packed[2] is None and packed[3] is None


def test_fit_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([("x", 1, 0), ("y", 0, 1)] * 10, 2).map(counted)
    cases = spark.createDataFrame(rows, "prognosis string, a int, b int")
    model = md.fit_pipeline(cases, ["a", "b"], md.decision_tree())
    assert md.model_labels(model) == ["x", "y"] and read.value == 20


def test_only_spread_rows_are_kept_in_memory_for_a_fit(spark):
    kept = lambda: len(spark.sparkContext._jsc.getPersistentRDDs())
    before, during = kept(), []

    class Tree:
        def fit(self, train):
            assert train.rdd.getNumPartitions() == 4 and train.count() == 20
            during.append(kept())
            return md.decision_tree().fit(train)

    cases = spark.createDataFrame([("x", 1, 0), ("y", 0, 1)] * 10, "prognosis string, a int, b int").coalesce(1)
    md.fit_pipelines(cases, ["a", "b"], [Tree()], rows_per_task=5)
    assert during == [before + 1]
