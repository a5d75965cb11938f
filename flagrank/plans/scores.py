"""Jobs over stored class probabilities of earlier model runs.

``case_scores`` holds, per model run and held-out case, the true class index,
the predicted index and the full probability array; ``model_runs`` holds each
run's label dictionary. These jobs evaluate, rank, decode and annotate those
scores without refitting any model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.functions.text import card_detail, format_fixed, format_percent, headline, normal_key
from flagrank.operators import evaluation as ev
from flagrank.operators import ranking as rk
from flagrank.operators.vocabulary import indicator_columns
from flagrank.sources.tables import read_catalogue, read_holdout_cases, read_model_runs, read_scores, read_training_cases

RUN = ("run_id",)

# DuckDB fragments shared by the statements below: pair counts, per-class
# statistics and the four weighted metrics per run.
METRICS_CTES = """
pairs AS (SELECT run_id, label, prediction, count(*)::BIGINT AS n FROM case_scores
          WHERE label IS NOT NULL GROUP BY ALL),
stats AS (
  SELECT run_id, k, sum(support)::BIGINT AS support, sum(predicted)::BIGINT AS predicted, sum(tp)::BIGINT AS tp
  FROM (SELECT run_id, label AS k, n AS support, 0 AS predicted, CASE WHEN label = prediction THEN n ELSE 0 END AS tp
        FROM pairs
        UNION ALL SELECT run_id, prediction, 0, n, 0 FROM pairs)
  GROUP BY ALL),
wide AS (
  SELECT run_id, sum(support) AS n,
         sum(tp) / sum(support) AS accuracy,
         sum(CASE WHEN predicted = 0 THEN 0 ELSE support * tp / predicted END) / sum(support) AS weighted_precision,
         sum(CASE WHEN support = 0 THEN 0 ELSE support * tp / support END) / sum(support) AS weighted_recall,
         sum(CASE WHEN support + predicted = 0 THEN 0 ELSE support * 2 * tp / (support + predicted) END) / sum(support)
           AS weighted_f1
  FROM stats GROUP BY run_id)"""

_TOP5_SQL = """
top5 AS (
  SELECT run_id, case_id, rank, class_index, probability FROM (
    SELECT run_id, case_id, (i - 1)::INT AS class_index, probs[i] AS probability,
           (row_number() OVER (PARTITION BY run_id, case_id ORDER BY probs[i] DESC, i))::INT AS rank
    FROM (SELECT run_id, case_id, probs, generate_subscripts(probs, 1) AS i FROM case_scores))
  WHERE rank <= 5)"""

_CATALOGUE_SQL = """
cat AS (
  SELECT trim(regexp_replace(class_name, '\\s+', ' ', 'g')) AS key, any_value(description) AS description,
         any_value(signs) AS signs, any_value(advice) AS advice
  FROM condition_catalogue GROUP BY 1 HAVING count(*) = 1)"""


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_scores(spark, tables_dir)


def _metric(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wide = ev.metrics_wide(ev.class_stats(ev.pair_counts(_scores(spark, tables_dir), RUN), RUN), RUN)
    return wide.select("run_id", F.col(name).alias("value"))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stored predictions that are correct, per run."""
    return _metric(spark, tables_dir, "accuracy")


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision of stored predictions, per run."""
    return _metric(spark, tables_dir, "weighted_precision")


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted recall of stored predictions, per run."""
    return _metric(spark, tables_dir, "weighted_recall")


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 of stored predictions, per run."""
    return _metric(spark, tables_dir, "weighted_f1")


ACCURACY_SQL = f"WITH {METRICS_CTES} SELECT run_id, accuracy AS value FROM wide"
WEIGHTED_PRECISION_SQL = f"WITH {METRICS_CTES} SELECT run_id, weighted_precision AS value FROM wide"
WEIGHTED_RECALL_SQL = f"WITH {METRICS_CTES} SELECT run_id, weighted_recall AS value FROM wide"
WEIGHTED_F1_SQL = f"WITH {METRICS_CTES} SELECT run_id, weighted_f1 AS value FROM wide"


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four weighted metrics per run as named rows, with a 2-decimal text."""
    report = ev.metrics_report(_scores(spark, tables_dir), RUN)
    return report.select("run_id", "metric", "value", format_fixed("value", 2).alias("value_text"))


METRICS_REPORT_SQL = f"""
WITH {METRICS_CTES}
SELECT run_id, metric, value, printf('%.2f', floor(value * 100 + 0.5) / 100) AS value_text
FROM wide UNPIVOT (value FOR metric IN (accuracy, weighted_precision, weighted_recall, weighted_f1))
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense confusion counts per run with both axes named."""
    pairs = ev.pair_counts(_scores(spark, tables_dir), RUN)
    dense = rk.with_run_labels(ev.dense_confusion(pairs, RUN), read_model_runs(spark, tables_dir))
    return dense.select(
        "run_id",
        "label",
        "prediction",
        rk.label_at(F.col("labels"), F.col("label")).alias("true_class"),
        rk.label_at(F.col("labels"), F.col("prediction")).alias("predicted_class"),
        "n",
    )


CONFUSION_MATRIX_SQL = """
WITH pairs AS (SELECT run_id, label, prediction, count(*)::BIGINT AS n FROM case_scores
               WHERE label IS NOT NULL GROUP BY ALL),
axis AS (SELECT DISTINCT run_id, k FROM (SELECT run_id, label AS k FROM pairs UNION ALL
                                         SELECT run_id, prediction FROM pairs))
SELECT a.run_id, a.k AS label, b.k AS prediction,
       r.labels[a.k::INT + 1] AS true_class, r.labels[b.k::INT + 1] AS predicted_class,
       coalesce(p.n, 0)::BIGINT AS n
FROM axis a JOIN axis b USING (run_id)
LEFT JOIN pairs p ON p.run_id = a.run_id AND p.label = a.k AND p.prediction = b.k
JOIN model_runs r ON r.run_id = a.run_id
"""


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and run, with class names."""
    stats = ev.per_class(ev.class_stats(ev.pair_counts(_scores(spark, tables_dir), RUN), RUN))
    named = rk.with_run_labels(stats, read_model_runs(spark, tables_dir))
    return named.select(
        "run_id",
        F.col("class_index").alias("label"),
        rk.label_at(F.col("labels"), F.col("class_index")).alias("class_name"),
        "support",
        "predicted",
        "tp",
        "precision",
        "recall",
        "f1",
    )


PER_CLASS_METRICS_SQL = f"""
WITH {METRICS_CTES}
SELECT s.run_id, k AS label, r.labels[k::INT + 1] AS class_name, support, predicted, tp,
       CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS precision,
       CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall,
       CASE WHEN support + predicted = 0 THEN 0 ELSE 2 * tp / (support + predicted) END AS f1
FROM stats s JOIN model_runs r USING (run_id)
"""


def top_confusions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most frequent wrong predictions per run, by class name."""
    pairs = ev.pair_counts(_scores(spark, tables_dir), RUN)
    top = rk.with_run_labels(ev.top_confusions(pairs, RUN, k), read_model_runs(spark, tables_dir))
    return top.select(
        "run_id",
        "rank",
        rk.label_at(F.col("labels"), F.col("label")).alias("true_class"),
        rk.label_at(F.col("labels"), F.col("prediction")).alias("predicted_class"),
        "n",
    )


TOP_CONFUSIONS_SQL = """
WITH pairs AS (SELECT run_id, label, prediction, count(*)::BIGINT AS n FROM case_scores
               WHERE label IS NOT NULL AND label <> prediction GROUP BY ALL),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY n DESC, label, prediction))::INT AS rank
           FROM pairs)
SELECT p.run_id, rank, r.labels[label::INT + 1] AS true_class, r.labels[prediction::INT + 1] AS predicted_class, n
FROM ranked p JOIN model_runs r USING (run_id) WHERE rank <= 10
"""


def top_k_classes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` likeliest classes per stored score row, ties to the lower index."""
    top = rk.top_k(_scores(spark, tables_dir).select("run_id", "case_id", "probs"), k)
    return top.select("run_id", "case_id", "rank", "class_index", "probability")


TOP_K_CLASSES_SQL = f"WITH {_TOP5_SQL} SELECT * FROM top5"


def score_formatting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five stored probabilities per row as one-decimal percentages."""
    top = top_k_classes(spark, tables_dir, 5)
    return top.select("run_id", "case_id", "rank", "probability", format_percent("probability").alias("percent_text"))


SCORE_FORMATTING_SQL = f"""
WITH {_TOP5_SQL}
SELECT run_id, case_id, rank, probability, printf('%.1f', floor(probability * 1000 + 0.5) / 10) || '%' AS percent_text
FROM top5
"""


def label_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and predicted class names of every stored score row."""
    named = rk.with_run_labels(_scores(spark, tables_dir), read_model_runs(spark, tables_dir))
    return named.select(
        "run_id",
        "case_id",
        rk.label_at(F.col("labels"), F.col("label")).alias("true_class"),
        rk.label_at(F.col("labels"), F.col("prediction")).alias("predicted_class"),
    )


LABEL_DECODE_SQL = """
SELECT s.run_id, s.case_id, r.labels[label::INT + 1] AS true_class, r.labels[prediction::INT + 1] AS predicted_class
FROM case_scores s JOIN model_runs r USING (run_id)
"""


def prediction_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored prediction with catalogue description, signs and advice."""
    named = rk.with_run_labels(_scores(spark, tables_dir), read_model_runs(spark, tables_dir)).select(
        "run_id", "case_id", rk.label_at(F.col("labels"), F.col("prediction")).alias("predicted_class")
    )
    return rk.enrich(named, rk.prepared_catalogue(read_catalogue(spark, tables_dir)), "predicted_class")


PREDICTION_ENRICHMENT_SQL = f"""
WITH {_CATALOGUE_SQL},
named AS (SELECT s.run_id, s.case_id, r.labels[prediction::INT + 1] AS predicted_class
          FROM case_scores s JOIN model_runs r USING (run_id))
SELECT run_id, case_id, predicted_class,
       coalesce(description, 'No description available.') AS description,
       coalesce(signs, ['No symptoms listed.']) AS signs,
       coalesce(advice, 'No advices available.') AS advice
FROM named LEFT JOIN cat ON trim(regexp_replace(predicted_class, '\\s+', ' ', 'g')) = cat.key
"""


def _ranked_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = top_k_classes(spark, tables_dir, 5)
    named = rk.with_run_labels(top, read_model_runs(spark, tables_dir))
    named = named.select(
        "run_id", "case_id", "rank", "class_index",
        rk.label_at(F.col("labels"), F.col("class_index")).alias("class_name"), "probability",
    )
    return rk.enrich(named, rk.prepared_catalogue(read_catalogue(spark, tables_dir)), "class_name")


def ranked_annotated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five likeliest classes per stored row with names and catalogue notes."""
    return _ranked_named(spark, tables_dir)


RANKED_ANNOTATED_SCORES_SQL = f"""
WITH {_TOP5_SQL}, {_CATALOGUE_SQL},
named AS (SELECT t.*, r.labels[class_index + 1] AS class_name FROM top5 t JOIN model_runs r USING (run_id))
SELECT run_id, case_id, rank, class_index, class_name, probability,
       coalesce(description, 'No description available.') AS description,
       coalesce(signs, ['No symptoms listed.']) AS signs,
       coalesce(advice, 'No advices available.') AS advice
FROM named LEFT JOIN cat ON trim(regexp_replace(class_name, '\\s+', ' ', 'g')) = cat.key
"""


def prediction_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranked class a headline (name and percent) and a detail text."""
    ranked = _ranked_named(spark, tables_dir)
    return ranked.select(
        "run_id",
        "case_id",
        "rank",
        headline(F.col("class_name"), F.col("probability")).alias("headline"),
        card_detail(F.col("description"), F.col("signs"), F.col("advice")).alias("detail"),
    )


PREDICTION_CARDS_SQL = f"""
WITH {_TOP5_SQL}, {_CATALOGUE_SQL},
named AS (SELECT t.*, r.labels[class_index + 1] AS class_name FROM top5 t JOIN model_runs r USING (run_id)),
noted AS (
  SELECT run_id, case_id, rank, class_name, probability,
         coalesce(description, 'No description available.') AS description,
         coalesce(signs, ['No symptoms listed.']) AS signs,
         coalesce(advice, 'No advices available.') AS advice
  FROM named LEFT JOIN cat ON trim(regexp_replace(class_name, '\\s+', ' ', 'g')) = cat.key)
SELECT run_id, case_id, rank,
       class_name || ' - ' || printf('%.1f', floor(probability * 1000 + 0.5) / 10) || '%' AS headline,
       description || chr(10) || 'Common symptoms include:' || chr(10)
         || array_to_string(list_transform(signs, lambda s: '- ' || s), chr(10))
         || chr(10) || chr(10) || 'Here are some friendly advices: ' || advice AS detail
FROM noted
"""


def catalogue_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue keys that collide once normalised or carry stray spaces."""
    return rk.catalogue_issues(read_catalogue(spark, tables_dir))


CATALOGUE_VALIDATION_SQL = """
WITH keyed AS (SELECT class_name, trim(regexp_replace(class_name, '\\s+', ' ', 'g')) AS normal_key
               FROM condition_catalogue),
counted AS (SELECT *, count(*) OVER (PARTITION BY normal_key) AS n FROM keyed)
SELECT class_name, normal_key,
       CASE WHEN n > 1 THEN 'duplicate_key' ELSE 'untrimmed_key' END AS issue
FROM counted WHERE n > 1 OR class_name <> normal_key
"""


def catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes each run can predict that have no usable catalogue entry."""
    runs = read_model_runs(spark, tables_dir)
    entries = runs.select("run_id", F.posexplode("labels").alias("label", "class_name"))
    usable = rk.prepared_catalogue(read_catalogue(spark, tables_dir)).select("_key")
    return entries.join(usable, normal_key(F.col("class_name")) == F.col("_key"), "left_anti").select(
        "run_id", F.col("label").cast("int"), "class_name"
    )


CATALOGUE_COVERAGE_SQL = f"""
WITH {_CATALOGUE_SQL},
entries AS (SELECT run_id, (i - 1)::INT AS label, labels[i] AS class_name
            FROM (SELECT run_id, labels, generate_subscripts(labels, 1) AS i FROM model_runs))
SELECT run_id, label, class_name FROM entries
WHERE trim(regexp_replace(class_name, '\\s+', ' ', 'g')) NOT IN (SELECT key FROM cat)
"""


def top_five_hit_rate(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per run and true class, how often it ranks first and among the ``k`` shown.

    A class ranks behind those with a higher probability and those with an
    equal one and a lower index, so its rank is counted within the row. A class
    without a probability has no rank.
    """
    own = F.get("probs", F.col("label").cast("int"))
    ahead = F.filter("probs", lambda p, i: (p > own) | ((p == own) & (i < F.col("label"))))
    ranked = read_scores(spark, tables_dir).filter("label is not null").select(
        "run_id", "label", F.when(own.isNotNull(), F.size(ahead) + 1).alias("rank")
    )
    shown = F.count_if(F.col("rank") <= k)
    counts = ranked.groupBy("run_id", "label").agg(
        F.count("*").alias("n_cases"), F.count_if(F.col("rank") == 1).alias("n_first"), shown.alias("n_shown"),
        (shown / F.count("*")).alias("shown_share"),
    )
    named = rk.with_run_labels(counts, read_model_runs(spark, tables_dir))
    return named.select(
        "run_id", "label", rk.label_at(F.col("labels"), F.col("label")).alias("class_name"),
        "n_cases", "n_first", "n_shown", "shown_share",
    )


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and tenth of the first answer's probability, the mean probability
    stated and the share of cases that were right."""
    first = read_scores(spark, tables_dir).filter("label is not null").select(
        "run_id", F.array_max("probs").alias("p"), (F.col("prediction") == F.col("label")).cast("double").alias("correct")
    )
    band = F.least(F.floor(10 * F.col("p")), F.lit(9)).cast("int").alias("band")
    return first.groupBy("run_id", band).agg(
        F.count("*").alias("n_cases"), F.avg("p").alias("mean_probability"), F.avg("correct").alias("share_correct")
    )


PROBABILITY_CALIBRATION_SQL = """
SELECT run_id, least(floor(10 * list_max(probs)), 9)::INT AS band, count(*)::BIGINT AS n_cases,
       avg(list_max(probs)) AS mean_probability, avg((prediction = label)::INT) AS share_correct
FROM case_scores WHERE label IS NOT NULL GROUP BY ALL
"""


def holdout_leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, accuracy on held-out cases whose indicators equal those of some
    training case, and on the others.

    Two nulls are equal. Repeated training rows are one before the join, so a
    very common set of indicators is matched once.
    """
    training = read_training_cases(spark, tables_dir)
    vocabulary = indicator_columns(training)
    flags = F.concat_ws(",", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in vocabulary]).alias("flags")
    known = training.select(flags).distinct().withColumn("known", F.lit(True))
    cases = (
        read_holdout_cases(spark, tables_dir, vocabulary)
        .select("case_id", flags)
        .join(known, "flags", "left")
        .groupBy("case_id")
        .agg(F.count_if("known").alias("matches"))
    )
    correct = F.count_if(F.col("prediction") == F.col("label"))
    return (
        read_scores(spark, tables_dir)
        .filter("label is not null")
        .join(cases, "case_id")
        .groupBy("run_id", (F.col("matches") > 0).alias("seen"))
        .agg(F.count("*").alias("n_cases"), correct.alias("n_correct"), (correct / F.count("*")).alias("accuracy"))
    )
