"""Laws of jobs that write side outputs or whose result is statistical."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flagrank.operators.models import model_features, model_labels, predict
from flagrank.plans import profiling, scores as scores_jobs, training
from flagrank.session import new_work_dir
from flagrank.sources.tables import SCORE_SCHEMA, read_holdout_cases, read_scores, read_training_cases


def test_random_split_share_within_four_deviations(spark, sf001):
    rows = {r.side: r.n_rows for r in training.random_train_test_split(spark, sf001).collect()}
    n = read_training_cases(spark, sf001).count()
    assert sum(rows.values()) == n
    assert abs(rows["train"] / n - 0.8) <= 4 * math.sqrt(0.16 / n)


def test_duplicate_law(spark, odd):
    cases, path = read_training_cases(spark, odd), new_work_dir(spark, "distinct_law")
    dups = profiling.duplicate_case_rows(spark, odd, out_dir=path).collect()
    kept = spark.read.parquet(path).drop("n_copies")
    assert sum(r.n_copies for r in dups) - len(dups) == cases.count() - kept.count()
    assert kept.exceptAll(cases.distinct()).count() == 0


def test_union_keeps_every_row(spark, odd):
    out = profiling.case_union_by_name(spark, odd)
    n_train = read_training_cases(spark, odd).count()
    n_hold = read_holdout_cases(spark, odd).count()
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts == {"train": n_train, "holdout": n_hold}


def test_profile_class_counts_sum_to_rows(spark, odd):
    rows = profiling.training_data_profile(spark, odd).collect()
    total = [r.value for r in rows if r.section == "shape" and r.item == "rows"][0]
    assert sum(r.value for r in rows if r.section == "class") == total
    assert len([r for r in rows if r.section == "nulls"]) == 134


def test_preview_is_a_stable_top_n(spark, odd):
    a = [tuple(r) for r in profiling.preview_rows(spark, odd).collect()]
    ids = sorted(r.case_id for r in read_training_cases(spark, odd).select("case_id").collect())[:20]
    assert [r[0] for r in a] == ids


def test_keyed_split_one_row_per_id(spark, odd):
    out = training.keyed_train_test_split(spark, odd)
    assert out.count() == read_training_cases(spark, odd).select("case_id").distinct().count()


def test_top_five_hit_rate_on_literal_rows(spark):
    root = new_work_dir(spark, "hit_rate")
    scores = [(1, 1, 1.0, 0.0, [0.5, 0.5, 0.0]), (1, 2, 2.0, 0.0, [1.0, 0.0, 0.0]), (1, 4, 3.0, 0.0, [1.0]), (1, 3, None, 0.0, [1.0, 0.0, 0.0])]
    spark.createDataFrame(scores, SCORE_SCHEMA).write.parquet(f"{root}/case_scores.parquet")
    spark.createDataFrame([(1, ["a", "b"])], "run_id long, labels array<string>").write.parquet(f"{root}/model_runs.parquet")
    rows = sorted(tuple(r) for r in scores_jobs.top_five_hit_rate(spark, root, k=2).collect())
    assert rows == [(1, 1.0, "b", 1, 0, 1, 1.0), (1, 2.0, None, 1, 0, 0, 0.0), (1, 3.0, None, 1, 0, 0, 0.0)]


def _cases(spark, root, rows):
    table = spark.createDataFrame(rows, "case_id long, a int, prognosis string, recorded_at timestamp")
    table.write.parquet(f"{root}/symptom_cases.parquet")


def test_late_cases_on_literal_rows(spark):
    root, day = new_work_dir(spark, "late"), lambda h: datetime(2025, 1, 2, h)
    _cases(spark, root, [(1, 0, "x", day(5)), (2, 0, "x", day(9)), (3, 0, "x", day(5)), (4, 0, None, day(8)), (5, 0, "x", None)])
    lines = [(10, 1, 1), (11, 1, 2), (12, 1, 5), (13, 1, 3), (14, 1, 4), (15, 1, 1)]
    spark.createDataFrame(lines, "delivery_id long, file_id long, case_id long").write.parquet(
        f"{root}/case_deliveries.parquet"
    )
    for block in (1, 3, 100):
        rows = profiling.late_case_audit(spark, root, block=block).collect()
        assert {(r.class_name, r.n_cases, r.n_late) for r in rows} == {("x", 3, 1), (None, 1, 0)}


def test_stratified_split_leaves_every_class_test_cases(spark):
    root = new_work_dir(spark, "strata")
    _cases(spark, root, [(i, 0, "many", None) for i in range(13)] + [(20, 0, "two", None), (21, 0, "two", None)] + [(30, 0, "one", None)] * 2)
    rows = {r.class_name: (r.n_cases, r.n_train, r.n_test) for r in training.stratified_keyed_split(spark, root).collect()}
    assert rows == {"many": (13, 10, 3), "two": (2, 1, 1), "one": (1, 1, 0)}


def test_leakage_report_matches_nulls_and_column_names(spark):
    root = new_work_dir(spark, "leakage")
    kinds = "case_id long, a int, b int, prognosis string, recorded_at timestamp"
    training = [(1, 1, 0, "x", None), (2, 1, 0, "y", None), (3, None, 1, "x", None)]
    spark.createDataFrame(training, kinds).write.parquet(f"{root}/symptom_cases.parquet")
    holdout = [(7, 1, 0, "x", None), (8, None, 1, "x", None), (9, 0, 1, "x", None)]
    table = spark.createDataFrame(holdout, kinds).select("b", "prognosis", "a", "case_id", "recorded_at")
    table.write.parquet(f"{root}/holdout_cases.parquet")
    scores = [(1, 7, 0.0, 0.0, [1.0]), (1, 8, 0.0, 1.0, [1.0]), (1, 9, 0.0, 0.0, [1.0]), (1, 6, 0.0, 0.0, [1.0])]
    spark.createDataFrame(scores, SCORE_SCHEMA).write.parquet(f"{root}/case_scores.parquet")
    rows = {tuple(r) for r in scores_jobs.holdout_leakage_report(spark, root).collect()}
    assert rows == {(1, True, 2, 1, 0.5), (1, False, 1, 1, 1.0)}


def test_feature_importance_ranks_the_telling_indicator_first(spark):
    root = new_work_dir(spark, "importance")
    rows = [(k, k % 2, k // 2 % 2, 0, "xy"[k % 2], None) for k in range(200)]
    table = spark.createDataFrame(rows, "case_id long, a int, b int, same int, prognosis string, recorded_at timestamp")
    table.write.parquet(f"{root}/symptom_cases.parquet")
    found = [tuple(r) for r in training.forest_feature_importance(spark, root).orderBy("rank").collect()]
    assert [r[0] for r in found] == [1, 2, 3] and found[0][1] == "a" and found[-1][1:] == ("same", 0.0)
    assert sum(r[2] for r in found) == pytest.approx(1)


def test_training_table_merges_spellings_and_sets_cases_aside(spark):
    # Made-up cases: copies, spellings of one class, and unusable rows.
    rows = [(1, 1, "Flu"), (1, 1, "Flu"), (2, 0, " flu\t"), (3, 1, "flu"), (4, 1, "Bad  cold"), (5, 1, "bad cold"),
            (6, None, "Flu"), (7, 2, "Flu"), (8, 1, " \n"), (9, 0, None)]
    tables, out = new_work_dir(spark, "spelling_cases"), new_work_dir(spark, "spelling_out")
    df = spark.createDataFrame(rows, "case_id long, cough int, prognosis string").withColumn("recorded_at", F.lit(None).cast("timestamp"))
    df.write.parquet(f"{tables}/symptom_cases.parquet")
    found = profiling.training_table_build(spark, tables, out)
    assert {(r.case_id, r.class_name, r.n_set) for r in found.collect()} == {
        (1, "flu", 1), (2, "flu", 0), (3, "flu", 1), (4, "Bad cold", 1), (5, "Bad cold", 1)
    }
    aside = spark.read.parquet(f"{out}/cases/outcome=quarantined").collect()
    assert {r.case_id: r.reason for r in aside} == {6: "null_flag", 7: "non_binary_flag", 8: "null_class", 9: "null_class"}
    assert {(r.spelling, r.class_name, r.n_cases) for r in spark.read.parquet(f"{out}/spellings").collect()} == {
        ("Flu", "flu", 1), ("flu", "flu", 1), (" flu\t", "flu", 1), ("Bad  cold", "Bad cold", 1), ("bad cold", "Bad cold", 1)
    }


def test_models_are_compared_on_cases_that_all_have_scored(spark):
    # Made-up predictions; the runs number their classes differently.
    new = spark.createDataFrame([(1, "a", "a"), (2, "b", "a"), (3, "b", "b")], "case_id long, true_class string, predicted_class string")
    scores = spark.createDataFrame([(1, 1, 0.0), (1, 2, 1.0), (1, 3, 1.0), (2, 1, 1.0), (2, 2, 1.0)], "run_id long, case_id long, prediction double")
    scores = scores.union(spark.createDataFrame([(3, 1, 0.0)], scores.schema))  # a run without an entry
    runs = spark.createDataFrame([(1, "decision_tree", ["a", "b"]), (2, "random_forest", ["b", "a"])], "run_id long, estimator string, labels array<string>")
    found = {r.model: r for r in training.compare_on_holdout(new, scores, runs).collect()}
    assert {m: (r.estimator, r.n_scored, r.accuracy) for m, r in found.items()} == {
        "new": ("random_forest", 2, 0.5), "1": ("decision_tree", 2, 1.0), "2": ("random_forest", 2, 0.5)
    }
    assert found["new"].weighted_f1 == pytest.approx(1 / 3) and found["1"].weighted_f1 == 1.0
