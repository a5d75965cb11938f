"""Operators on small literal inputs, including odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F
from flagrank.operators import evaluation as ev
from flagrank.operators import profiling as prof
from flagrank.operators import ranking as rk
from flagrank.operators.labels import index_labels, label_dictionary
from flagrank.operators.vocabulary import ColumnMismatchError, CaseRoles, indicator_columns, union_by_name

PAIRS = [(0.0, 0.0)] * 4 + [(1.0, 1.0)] * 2 + [(0.0, 1.0), (1.0, 4.0), (2.0, 0.0), (2.0, 1.0)]


@pytest.fixture()
def pairs_df(spark):
    return spark.createDataFrame(PAIRS, "label double, prediction double")


def test_metrics_match_formulas_and_mllib(pairs_df):
    got = {r.metric: r.value for r in ev.metrics_report(pairs_df, group_cols=()).collect()}
    assert got["accuracy"] == pytest.approx(0.6)
    assert got["weighted_precision"] == pytest.approx(0.55)
    assert got["weighted_recall"] == pytest.approx(0.6)
    assert got["weighted_f1"] == pytest.approx(0.571429, abs=1e-6)
    names = {"accuracy": "accuracy", "weighted_precision": "weightedPrecision",
             "weighted_recall": "weightedRecall", "weighted_f1": "f1"}
    for ours, theirs in names.items():
        evaluator = MulticlassClassificationEvaluator(metricName=theirs)
        assert got[ours] == pytest.approx(evaluator.evaluate(pairs_df), abs=1e-12)


def test_dense_confusion_fills_zero_cells(pairs_df):
    dense = ev.dense_confusion(ev.pair_counts(pairs_df, group_cols=()), group_cols=())
    rows = dense.collect()
    assert len(rows) == 16
    assert {r.label for r in rows} == {0.0, 1.0, 2.0, 4.0}
    assert sum(r.n for r in rows) == len(PAIRS)
    assert {(r.label, r.prediction): r.n for r in rows}[(4.0, 4.0)] == 0


def test_per_class_never_predicted_and_only_predicted(pairs_df):
    stats = {r.class_index: r for r in ev.per_class(ev.class_stats(ev.pair_counts(pairs_df, ()), ())).collect()}
    assert stats[2.0].predicted == 0 and stats[2.0].precision == 0.0
    assert stats[4.0].support == 0 and stats[4.0].recall == 0.0


def test_top_confusions_order(pairs_df):
    top = ev.top_confusions(ev.pair_counts(pairs_df, ()), (), k=10).orderBy("rank").collect()
    assert [(r.label, r.prediction) for r in top] == [(0.0, 1.0), (1.0, 4.0), (2.0, 0.0), (2.0, 1.0)]


def test_label_order_frequency_then_binary_string(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "Z", "(q", "m", "m", "A", None]], "prognosis string")
    ours = [r.class_name for r in label_dictionary(df).orderBy("label").collect()]
    assert ours == ["m", "(q", "A", "Z", "b"]
    model, _ = index_labels(df)
    assert list(model.labels) == ours


def test_null_audit_counts_nulls_and_non_binary(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 7), (4, None)], "case_id bigint, flag int")
    rows = {r.column_name: r for r in prof.null_audit(df, ["flag"]).collect()}
    assert (rows["flag"].n_null, rows["flag"].n_non_binary) == (1, 1)
    assert (rows["case_id"].n_null, rows["case_id"].n_non_binary) == (0, None)


def test_feature_totals_all_null_column_gives_null(spark):
    df = spark.createDataFrame([(1, None, 2), (2, None, -1)], "case_id bigint, a int, b int")
    rows = {r.feature: r.n for r in prof.feature_totals(df, ["a", "b"]).collect()}
    assert rows == {"a": None, "b": 1}


def test_top_k_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([(1, [0.1, 0.3, 0.3, 0.0, 0.3, 0.0])], "case_id bigint, probs array<double>")
    rows = rk.top_k(df, 5).orderBy("rank").collect()
    assert [r.class_index for r in rows] == [1, 2, 4, 0, 3]
    short = spark.createDataFrame([(1, [0.6, 0.4])], "case_id bigint, probs array<double>")
    assert rk.top_k(short, 5).count() == 2


def test_top_k_equals_window_ranking(spark, sf001):
    from flagrank.sources.tables import read_scores

    scores = read_scores(spark, sf001)
    ours = rk.top_k(scores.select("run_id", "case_id", "probs"), 5).select("run_id", "case_id", "rank", "class_index")
    exploded = scores.select("run_id", "case_id", F.posexplode("probs").alias("class_index", "p"))
    order = Window.partitionBy("run_id", "case_id").orderBy(F.col("p").desc(), F.col("class_index").asc())
    theirs = exploded.withColumn("rank", F.row_number().over(order)).where("rank <= 5").select(
        "run_id", "case_id", "rank", "class_index"
    )
    assert ours.exceptAll(theirs).count() == 0 and theirs.exceptAll(ours).count() == 0


def test_catalogue_lookup_placeholders_and_collisions(spark):
    catalogue = spark.createDataFrame(
        [("Alpha", "da", ["s1"], "aa"), ("Beta ", "db", ["s2"], None), ("Gamma", "dg", ["s3"], "ag"),
         ("Gamma ", "dg2", ["s4"], "ag2")],
        "class_name string, description string, signs array<string>, advice string",
    )
    preds = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta"), (5, None)],
                                  "case_id bigint, class_name string")
    out = {r.case_id: r for r in rk.enrich(preds, rk.prepared_catalogue(catalogue)).collect()}
    assert len(out) == 5
    assert out[1].description == "da"
    assert (out[2].description, out[2].advice) == ("db", "No advices available.")
    assert out[3].description == "No description available." and out[3].signs == ["No symptoms listed."]
    assert out[4].description == "No description available."
    issues = {r.class_name: r.issue for r in rk.catalogue_issues(catalogue).collect()}
    assert issues == {"Beta ": "untrimmed_key", "Gamma": "duplicate_key", "Gamma ": "duplicate_key"}


def test_union_by_name_aligns_and_rejects_mismatch(spark):
    a = spark.createDataFrame([(1, 0, "x")], "case_id bigint, f int, prognosis string")
    b = spark.createDataFrame([("y", 1, 2)], "prognosis string, f int, case_id bigint")
    rows = union_by_name(a, b, b).collect()
    assert [tuple(r) for r in rows] == [(1, 0, "x"), (2, 1, "y"), (2, 1, "y")]
    c = spark.createDataFrame([(1, 0)], "case_id bigint, g int")
    with pytest.raises(ColumnMismatchError):
        union_by_name(a, c)


def test_indicator_columns_by_name(spark):
    df = spark.createDataFrame([(1, 0, 1, "x", None)], "case_id bigint, a int, `b (c)` int, prognosis string, recorded_at timestamp")
    assert indicator_columns(df, CaseRoles()) == ["a", "b (c)"]
    assert indicator_columns(df, CaseRoles(), exclude=["a"]) == ["b (c)"]


def test_conflicting_vectors_and_duplicates_on_literal_rows(spark):
    df = spark.createDataFrame(
        [(1, 1, 0, "x"), (2, 1, 0, "y"), (3, 1, 0, "x"), (4, 0, 1, "x"), (4, 0, 1, "x"), (5, None, 1, "z"), (6, 2, 0, "q")],
        "case_id bigint, a int, b int, prognosis string",
    )
    rows = prof.conflicting_vectors(df, ["a", "b"]).collect()
    assert [(r.set_features, r.n_rows, r.classes) for r in rows] == [(["a"], 3, ["x", "y"])]
    rows = prof.counted_rows(df).collect()
    assert len(rows) == 6 and [r.case_id for r in rows if r.n_copies > 1] == [4]


def test_rows_that_differ_in_where_the_null_is_are_no_copies(spark):
    df = spark.createDataFrame([(1, None, 1), (1, 1, None)], "case_id long, a int, b int")
    assert [r.n_copies for r in prof.counted_rows(df).collect()] == [1, 1]


def test_data_directory_is_given():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_indicator_packer_errors_or_skips_nulls(spark):
    from pyspark.ml.functions import vector_to_array

    from flagrank.operators.models import assembler

    df = spark.createDataFrame([(1, 1, 0), (2, None, 1), (3, 2, 1)], "case_id bigint, a int, b int")
    skipped = assembler(["a", "b"], handle_invalid="skip").transform(df)
    rows = {r.case_id: r.v for r in skipped.select("case_id", vector_to_array("features").alias("v")).collect()}
    assert rows == {1: [1.0, 0.0], 3: [2.0, 1.0]}
    with pytest.raises(Exception):
        assembler(["a", "b"]).transform(df).collect()


def test_indexer_dictionary_matches_data_dictionary(spark):
    from flagrank.operators.labels import indexer_dictionary

    df = spark.createDataFrame([(x,) for x in ["b", "a", "b", "c", "c", "c"]], "prognosis string")
    model, _ = index_labels(df)
    assert indexer_dictionary(spark, model).exceptAll(label_dictionary(df).drop("n")).count() == 0
