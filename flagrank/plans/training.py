"""Splitting, label indexing, model fitting and evaluation jobs.

Models are fitted on the clean rows of ``symptom_cases`` (class present, every
indicator 0 or 1) over the whole vocabulary, and evaluated on the clean rows
of ``holdout_cases`` whose class the model knows. Held-out tables are read
with the training vocabulary's schema, so their columns line up by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagrank.functions.columns import col, string_array
from flagrank.operators import evaluation as ev
from flagrank.operators import models as md
from flagrank.operators.labels import index_drift, index_labels, label_dictionary as _label_dictionary
from flagrank.operators.ranking import decode_labels, label_at, with_run_labels
from flagrank.operators.splitting import TRAIN, hash_bucket, keyed_side, random_side
from flagrank.operators.validation import clean_rows, scoreable_rows
from flagrank.operators.vocabulary import CaseRoles, indicator_columns, union_by_name
from flagrank.session import new_work_dir, require_free, stored as stored_table
from flagrank.sources.files import write_predictions
from flagrank.sources.models import load_model, save_model
from flagrank.sources.tables import read_case_csv, read_holdout_cases, read_model_runs, read_scores, read_training_cases

ROLES = CaseRoles()
ESTIMATORS = ("random_forest", "decision_tree", "logistic_regression")
PREDICTION_COLUMNS = ["label", "prediction", "true_class", "predicted_class"]


def _training(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    cases = read_training_cases(spark, tables_dir)
    return cases, indicator_columns(cases, ROLES)


def _estimator(name: str, max_depth: int = 5):
    if name == "random_forest":
        return md.random_forest(num_trees=100, max_depth=max_depth, seed=42)
    if name == "decision_tree":
        return md.decision_tree(max_depth=max_depth, seed=42)
    if name == "logistic_regression":
        return md.logistic_regression(max_iter=100, reg_param=0.0)
    raise ValueError(f"unknown estimator {name!r}")


def fit_on_training(
    spark: SparkSession, tables_dir: str, estimator: str = "random_forest", max_depth: int = 5
) -> tuple[PipelineModel, list[str]]:
    """Fit one estimator on all clean training rows; returns model and vocabulary."""
    cases, features = _training(spark, tables_dir)
    model = md.fit_pipeline(clean_rows(cases, features, ROLES.target), features, _estimator(estimator, max_depth))
    return model, features


# --- splits -----------------------------------------------------------------


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every distinct case id by a hash of the id, 80/20."""
    cases, _ = _training(spark, tables_dir)
    ids = cases.select(col(ROLES.id_col).alias("case_id")).distinct()
    return ids.select("case_id", hash_bucket(F.col("case_id")).alias("bucket"), keyed_side(F.col("case_id")).alias("side"))


KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT case_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT case_id, (('0x' || substr(md5('42:' || case_id::VARCHAR), 1, 8))::BIGINT % 100)::INT AS bucket
      FROM symptom_cases)
"""


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of a seeded, unkeyed 80/20 random split."""
    cases, _ = _training(spark, tables_dir)
    return cases.groupBy(random_side(0.8, 42).alias("side")).agg(F.count(F.lit(1)).alias("n_rows"))


# --- labels -----------------------------------------------------------------


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes with their frequency-ordered index and row count."""
    cases, _ = _training(spark, tables_dir)
    return _label_dictionary(cases, ROLES.target)


LABEL_DICTIONARY_SQL = """
SELECT prognosis AS class_name, (row_number() OVER (ORDER BY count(*) DESC, prognosis) - 1)::DOUBLE AS label,
       count(*)::BIGINT AS n
FROM symptom_cases WHERE prognosis IS NOT NULL GROUP BY prognosis
"""


def label_indexing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row with a class, with the fitted indexer's label."""
    cases, _ = _training(spark, tables_dir)
    _, indexed = index_labels(cases.select(col(ROLES.id_col), col(ROLES.target)), ROLES.target)
    return indexed.select(col(ROLES.id_col), col(ROLES.target), "label")


LABEL_INDEXING_SQL = f"""
WITH d AS ({LABEL_DICTIONARY_SQL})
SELECT case_id, prognosis, d.label FROM symptom_cases JOIN d ON prognosis = d.class_name
"""


def label_index_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes indexed differently on all pooled rows and on the training side."""
    cases, features = _training(spark, tables_dir)
    holdout = read_holdout_cases(spark, tables_dir, features)
    pooled = union_by_name(cases, holdout).select(col(ROLES.id_col), col(ROLES.target))
    full = _label_dictionary(pooled, ROLES.target)
    train_side = _label_dictionary(pooled.where(keyed_side(col(ROLES.id_col)) == TRAIN), ROLES.target)
    return index_drift(full, train_side)


LABEL_INDEX_DRIFT_SQL = """
WITH pooled AS (SELECT case_id, prognosis FROM symptom_cases UNION ALL SELECT case_id, prognosis FROM holdout_cases),
full_d AS (SELECT prognosis AS class_name, (row_number() OVER (ORDER BY count(*) DESC, prognosis) - 1)::DOUBLE AS label
           FROM pooled WHERE prognosis IS NOT NULL GROUP BY prognosis),
train_d AS (SELECT prognosis AS class_name, (row_number() OVER (ORDER BY count(*) DESC, prognosis) - 1)::DOUBLE AS label
            FROM pooled WHERE prognosis IS NOT NULL
              AND ('0x' || substr(md5('42:' || case_id::VARCHAR), 1, 8))::BIGINT % 100 < 80
            GROUP BY prognosis)
SELECT f.class_name, f.label AS full_label, t.label AS train_label
FROM full_d f LEFT JOIN train_d t USING (class_name)
WHERE t.label IS DISTINCT FROM f.label
"""


# --- features ---------------------------------------------------------------


def feature_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's indicators packed into one double vector, null rows skipped."""
    cases, features = _training(spark, tables_dir)
    return md.assembled_features(cases, features, ROLES.id_col)


FEATURE_ASSEMBLY_SQL = """
SELECT case_id, features FROM (
  SELECT case_id, [*COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at))]::DOUBLE[] AS features FROM symptom_cases)
WHERE len(list_filter(features, lambda x: x IS NULL)) = 0
"""


def model_feature_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names missing on either side between each run's features and the table."""
    _, features = _training(spark, tables_dir)
    vocab = string_array(features)
    runs = read_model_runs(spark, tables_dir)
    missing = runs.select(
        "run_id", F.explode(F.array_except("features", vocab)).alias("feature"), F.lit("missing_in_table").alias("issue")
    )
    ignored = runs.select(
        "run_id", F.explode(F.array_except(vocab, "features")).alias("feature"), F.lit("ignored_by_model").alias("issue")
    )
    return missing.unionByName(ignored)


MODEL_FEATURE_ALIGNMENT_SQL = """
WITH vocab AS (SELECT column_name AS feature FROM (DESCRIBE symptom_cases)
               WHERE column_name NOT IN ('case_id', 'prognosis', 'recorded_at')),
run_features AS (SELECT run_id, unnest(features) AS feature FROM model_runs)
SELECT DISTINCT run_id, feature, 'missing_in_table' AS issue FROM run_features
WHERE feature NOT IN (SELECT feature FROM vocab)
UNION ALL
SELECT r.run_id, v.feature, 'ignored_by_model' FROM model_runs r, vocab v
WHERE NOT list_contains(r.features, v.feature)
"""


# --- fits scored on their own training rows -----------------------------------


def _self_scores(model: PipelineModel, cases: DataFrame, features: Sequence[str]) -> DataFrame:
    scored = md.predict(model, clean_rows(cases, features, ROLES.target).drop(ROLES.target))
    return scored.select(col(ROLES.id_col), "prediction", "probs")


def random_forest_fit(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the 100-tree forest; score its own training rows."""
    cases, features = _training(spark, tables_dir)
    model = md.fit_pipeline(clean_rows(cases, features, ROLES.target), features, _estimator("random_forest"))
    save_model(model, model_dir or new_work_dir(spark, "random_forest"))
    return _self_scores(model, cases, features)


def decision_tree_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the depth-5 tree; score its own training rows."""
    cases, features = _training(spark, tables_dir)
    model = md.fit_pipeline(clean_rows(cases, features, ROLES.target), features, _estimator("decision_tree"))
    return _self_scores(model, cases, features)


def logistic_regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the multinomial logistic regression; score its own training rows."""
    cases, features = _training(spark, tables_dir)
    model = md.fit_pipeline(clean_rows(cases, features, ROLES.target), features, _estimator("logistic_regression"))
    return _self_scores(model, cases, features)


# --- held-out scoring ----------------------------------------------------------


def _holdout_scoreable(spark: SparkSession, tables_dir: str, features: Sequence[str]) -> DataFrame:
    """Held-out rows whose indicators are all 0/1, without their class column."""
    holdout = read_holdout_cases(spark, tables_dir, features)
    return scoreable_rows(holdout, features).drop(ROLES.target)


def holdout_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest prediction and predicted class name for every scoreable held-out row."""
    model, features = fit_on_training(spark, tables_dir, "random_forest")
    scored = md.predict(model, _holdout_scoreable(spark, tables_dir, features))
    named = decode_labels(scored, md.model_labels(model), "prediction", "predicted_class")
    return named.select(col(ROLES.id_col), "prediction", "predicted_class")


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full forest class-probability array for every scoreable held-out row."""
    model, features = fit_on_training(spark, tables_dir, "random_forest")
    scored = md.predict(model, _holdout_scoreable(spark, tables_dir, features))
    return scored.select(col(ROLES.id_col), "probs")


def _scorer(model: PipelineModel, suffix: str):
    """The model's packer and classifier, writing suffixed output columns, so
    two models can score the same rows in one pass."""
    packer = md.packer_of(model)
    packer = packer.copy({packer.outputCol: f"_features_{suffix}"})
    classifier = md.classifier_of(model).copy()
    classifier = (
        classifier.setFeaturesCol(f"_features_{suffix}")
        .setPredictionCol(f"prediction_{suffix}")
        .setProbabilityCol(f"_probability_{suffix}")
        .setRawPredictionCol(f"_raw_{suffix}")
    )
    return packer, classifier


def model_save_reload(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predictions of the fitted forest and of its saved-and-reloaded copy.

    Both models score each held-out row in the same pass (each with its own
    packer and classifier), so no join is needed to compare them.
    """
    model, features = fit_on_training(spark, tables_dir, "random_forest")
    root = model_dir or new_work_dir(spark, "random_forest")
    save_model(model, root)
    reloaded = load_model([root]).model
    rows = _holdout_scoreable(spark, tables_dir, features)
    for stage in (*_scorer(model, "saved"), *_scorer(reloaded, "reloaded")):
        rows = stage.transform(rows)
    return rows.select(col(ROLES.id_col), "prediction_saved", "prediction_reloaded")


# --- evaluation ---------------------------------------------------------------


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Weighted metrics ``(metric, value, n)`` of a model on labelled rows.

    Rows whose class the model never saw are skipped by its indexer.
    """
    scored = md.skipping_unseen(model).transform(rows)
    return ev.metrics_report(scored.select("label", "prediction"), group_cols=())


def _holdout_labelled(spark: SparkSession, tables_dir: str, features: Sequence[str]) -> DataFrame:
    holdout = read_holdout_cases(spark, tables_dir, features)
    return clean_rows(holdout, features, ROLES.target)


def _holdout_evaluate(spark: SparkSession, tables_dir: str, estimator: str) -> DataFrame:
    model, features = fit_on_training(spark, tables_dir, estimator)
    return evaluate(model, _holdout_labelled(spark, tables_dir, features)).select("metric", "value")


def tree_holdout_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 tree fitted on training rows, four weighted metrics on held-out rows."""
    return _holdout_evaluate(spark, tables_dir, "decision_tree")


def logistic_holdout_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression fitted on training rows, metrics on held-out rows."""
    return _holdout_evaluate(spark, tables_dir, "logistic_regression")


def predictions_of_all(models: dict, rows: DataFrame) -> DataFrame:
    """``(model, label, prediction)`` for every row and model, in one pass.

    The models share their indexer and packer, as :func:`fit_pipelines` makes
    them. Rows whose class the indexer never saw are skipped.
    """
    first = next(iter(models.values()))
    scored = md.indexer_of(md.skipping_unseen(first)).transform(rows)
    for i, model in enumerate(models.values()):
        for stage in _scorer(model, str(i)):
            scored = stage.transform(scored)
    each = [F.struct(F.lit(name).alias("model"), F.col(f"prediction_{i}").alias("prediction")) for i, name in enumerate(models)]
    return scored.select("label", F.inline(F.array(*each))).select("model", "label", "prediction")


def estimator_holdout_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest, tree and logistic regression on the same rows, compared on held-out rows."""
    cases, features = _training(spark, tables_dir)
    train = clean_rows(cases, features, ROLES.target)
    fitted = md.fit_pipelines(train, features, [_estimator(name) for name in ESTIMATORS])
    scored = predictions_of_all(dict(zip(ESTIMATORS, fitted)), _holdout_labelled(spark, tables_dir, features))
    return ev.metrics_report(scored, ("model",)).select("model", "metric", "value", F.col("n").alias("n_scored"))


def tree_depth_sweep(
    spark: SparkSession, tables_dir: str, depths: Sequence[int] = (5, 10, 15, 20, 25, 30)
) -> DataFrame:
    """Held-out accuracy and classes reached by decision trees of growing depth."""
    cases, features = _training(spark, tables_dir)
    train = clean_rows(cases, features, ROLES.target)
    fitted = md.fit_pipelines(train, features, [_estimator("decision_tree", depth) for depth in depths])
    scored = predictions_of_all(dict(zip(depths, fitted)), _holdout_labelled(spark, tables_dir, features))
    return scored.groupBy(F.col("model").cast("int").alias("max_depth")).agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count_distinct("prediction").alias("n_predicted_classes"),
    )


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators by impurity-based importance in the forest fitted on the training cases."""
    model, features = fit_on_training(spark, tables_dir, "random_forest")
    importance = md.classifier_of(model).featureImportances.toArray().tolist()
    ranked = sorted(zip(features, importance), key=lambda x: (-x[1], x[0].encode()))
    rows = [(rank, name, value) for rank, (name, value) in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def stratified_keyed_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train shares per class of the keyed split and of one evened out by class.

    Each class's cases are ordered by the bucket of their id; the last fifth,
    at least one of several, is for testing. Every case's side is written to
    ``out_dir``, a new folder. Places are counted within a bucket and added to
    what earlier buckets hold, so a large class is never one group.
    """
    cases, _ = _training(spark, tables_dir)
    ids = (
        cases.select(F.col("case_id"), col(ROLES.target).alias("class_name"))
        .filter("class_name is not null")
        .distinct()
        .withColumn("bucket", hash_bucket(F.col("case_id")))
    )
    by_bucket = Window.partitionBy("class_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        ids.groupBy("class_name", "bucket")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(by_bucket), F.lit(0)))
        .withColumn("n_cases", F.sum("n").over(Window.partitionBy("class_name")))
        .drop("n")
    )
    place = F.row_number().over(Window.partitionBy("class_name", "bucket").orderBy("case_id"))
    n_test = F.when(F.col("n_cases") == 1, 0).otherwise(F.greatest(F.lit(1), F.floor((2 * F.col("n_cases") + 5) / 10)))
    sides = ids.withColumn("place", place).join(counts, ["class_name", "bucket"]).select(
        "case_id",
        "class_name",
        "bucket",
        F.when(F.col("before") + F.col("place") <= F.col("n_cases") - n_test, TRAIN).otherwise("test").alias("side"),
    )
    path = out_dir or new_work_dir(spark, "stratified_split")
    sides.write.mode("errorifexists").parquet(path)
    trains = F.count_if(F.col("side") == TRAIN)
    return spark.read.schema(sides.schema).parquet(path).groupBy("class_name").agg(
        F.count("*").alias("n_cases"),
        (F.count_if(F.col("bucket") < 80) / F.count("*")).alias("keyed_train_share"),
        trains.alias("n_train"),
        (F.count("*") - trains).alias("n_test"),
        (trains / F.count("*")).alias("train_share"),
    )


def _forest_on_sides(
    pooled: DataFrame, side: Column, features: Sequence[str], keys: Sequence[str], model_dir: str, predictions_dir: str
) -> DataFrame:
    """Fit the forest on the rows whose ``side`` is training; store it and its
    predictions of the others, with ``keys``, which are returned."""
    require_free(pooled.sparkSession, model_dir, predictions_dir)
    model = md.fit_pipeline(pooled.where(side == TRAIN), features, _estimator("random_forest"))
    save_model(model, model_dir)
    labels = md.model_labels(model)
    scored = md.skipping_unseen(model).transform(pooled.where(side != TRAIN))
    named = decode_labels(decode_labels(scored, labels, "label", "true_class"), labels, "prediction", "predicted_class")
    predictions = named.select(*[col(k) for k in keys], *PREDICTION_COLUMNS)
    out = write_predictions(predictions, predictions_dir, predictions.columns)
    return pooled.sparkSession.read.schema(predictions.schema).parquet(out)


def _pooled_forest(cases: DataFrame, holdout: DataFrame, model_dir: str, predictions_dir: str) -> DataFrame:
    """The forest on the clean rows of both tables, split by key."""
    features = indicator_columns(cases, ROLES)
    pooled = clean_rows(union_by_name(cases, holdout), features, ROLES.target)
    return _forest_on_sides(pooled, keyed_side(col(ROLES.id_col)), features, [ROLES.id_col], model_dir, predictions_dir)


def forest_train_evaluate(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Pool both case tables, split 80/20 by key, fit the forest, evaluate the
    test side, and store the model and the test predictions.

    Both are written to new locations, so nothing stored before is touched; the
    keyed split gives the same sides on every run.
    """
    cases, features = _training(spark, tables_dir)
    holdout = read_holdout_cases(spark, tables_dir, features)
    stored = _pooled_forest(
        cases,
        holdout,
        model_dir or new_work_dir(spark, "forest_model"),
        predictions_dir or new_work_dir(spark, "forest_predictions"),
    )
    return ev.metrics_report(stored, group_cols=()).select("metric", "value")


def forest_from_csv(
    spark: SparkSession, training_csv: str, test_csv: str, out_dir: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Train and evaluate the forest from headered CSV exports of both case tables.

    The exports are pooled by column name and split by key, as the stored tables
    are. Returns the true and the predicted class of every test case whose class
    is in the training side. The fitted model, these predictions and their
    metrics go to ``model``, ``predictions`` and ``metrics`` below ``out_dir``,
    a new folder. See :func:`read_case_csv` for ``multi_line``.
    """
    root = out_dir or new_work_dir(spark, "forest_from_csv")
    training, test = (read_case_csv(spark, path, ROLES, multi_line) for path in (training_csv, test_csv))
    stored = _pooled_forest(training, test, f"{root}/model", f"{root}/predictions")
    ev.metrics_report(stored, group_cols=()).write.mode("errorifexists").parquet(f"{root}/metrics")
    return stored.select(col(ROLES.id_col), "true_class", "predicted_class")


def forest_from_plain_csv(
    spark: SparkSession, csv_paths: Sequence[str], out_dir: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Train and evaluate the forest from CSV files of indicators and a class only.

    The files are pooled by column name, rows without a class or with an invalid
    indicator are skipped, and each of the others trains with a probability of 0.8.
    Returns per class the rows used, those for training and for testing, and the
    test rows predicted right. The model, the predictions of all test rows whose
    class has training rows, and their metrics go to ``model``, ``predictions``
    and ``metrics`` below ``out_dir``, a new folder.
    """
    root = out_dir or new_work_dir(spark, "forest_from_plain_csv")
    tables = [read_case_csv(spark, path, ROLES, multi_line) for path in csv_paths]
    features = indicator_columns(tables[0], ROLES)
    pooled = clean_rows(reduce(union_by_name, tables), features, ROLES.target)
    # Stored, so that every later step sees the same random sides.
    sides = stored_table(pooled.withColumn("side", random_side()), "random_sides")
    predictions = _forest_on_sides(sides, F.col("side"), features, [], f"{root}/model", f"{root}/predictions")
    ev.metrics_report(predictions, group_cols=()).write.mode("errorifexists").parquet(f"{root}/metrics")
    trains = F.count_if(F.col("side") == TRAIN)
    counts = sides.groupBy(col(ROLES.target).alias("class_name")).agg(
        F.count("*").alias("n_rows"), trains.alias("n_train"), (F.count("*") - trains).alias("n_test")
    )
    correct = predictions.filter("true_class = predicted_class").groupBy(F.col("true_class").alias("class_name"))
    return counts.join(correct.agg(F.count("*").alias("n_correct")), "class_name", "left").fillna(0, ["n_correct"])


def compare_on_holdout(new: DataFrame, scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 of new predictions and of every stored run, over
    the held-out cases that all of them have scored.

    ``new`` has ``case_id, true_class, predicted_class``. Classes are compared by
    name, since each run numbers them in its own way.
    """
    old = with_run_labels(scores.join(runs.select("run_id"), "run_id", "left_semi"), runs).select(
        "case_id", F.col("run_id").cast("string").alias("model"), label_at(F.col("labels"), F.col("prediction")).alias("prediction")
    )
    n_runs = old.select("model").distinct().count()
    by_all = old.groupBy("case_id").agg(F.count_distinct("model").alias("n")).where(F.col("n") == n_runs)
    cases = new if n_runs == 0 else new.join(by_all, "case_id", "left_semi")
    label = F.col("true_class").alias("label")
    rows = cases.select(F.lit("new").alias("model"), label, F.col("predicted_class").alias("prediction")).unionByName(
        cases.join(old, "case_id").select("model", label, "prediction")
    )
    wide = ev.metrics_wide(ev.class_stats(ev.pair_counts(rows, ("model",)), ("model",)), ("model",))
    names = runs.select(F.col("run_id").cast("string").alias("model"), "estimator")
    return wide.join(names, "model", "left").select(
        "model",
        F.coalesce("estimator", F.lit("random_forest")).alias("estimator"),
        F.col("n").cast("bigint").alias("n_scored"),
        "accuracy",
        "weighted_f1",
    )


def retrain_and_publish(spark: SparkSession, tables_dir: str, serving_dir: str | None = None) -> DataFrame:
    """Retrain the forest and publish it only if no stored run beats it.

    All models are compared on the same held-out cases. The new model is saved at
    ``serving_dir``, a new folder, if no stored run has a higher weighted F1;
    otherwise nothing is written there.
    """
    serving_dir = serving_dir or new_work_dir(spark, "serving_model")
    require_free(spark, serving_dir)
    model, features = fit_on_training(spark, tables_dir)
    labels = md.model_labels(model)
    scored = md.skipping_unseen(model).transform(_holdout_labelled(spark, tables_dir, features))
    named = decode_labels(decode_labels(scored, labels, "label", "true_class"), labels, "prediction", "predicted_class")
    new = stored_table(named.select(col(ROLES.id_col), "true_class", "predicted_class"), "new_predictions")
    found = stored_table(compare_on_holdout(new, read_scores(spark, tables_dir), read_model_runs(spark, tables_dir)), "model_comparison")
    best = found.agg(
        F.max(F.when(F.col("model") == "new", F.col("weighted_f1"))).alias("new"),
        F.max(F.when(F.col("model") != "new", F.col("weighted_f1"))).alias("old"),
    ).first()
    publish = best.new is not None and (best.old is None or best.new >= best.old)
    if publish:
        save_model(model, serving_dir)
    return found.withColumn("published", (F.col("model") == "new") & F.lit(publish))
