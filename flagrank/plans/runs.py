"""How far the results of stored model runs can be trusted, and which run served when."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagrank.operators import ranking as rk
from flagrank.operators.evaluation import pair_counts
from flagrank.sources.tables import read_model_runs, read_requests, read_scores

# Resamples per run: their percentiles then differ from the limits by about a
# hundredth of the interval.
RESAMPLES = 4_000
DAY_SECONDS = 86_400


def utc_day(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / DAY_SECONDS)


def in_service(arrivals: DataFrame, runs: DataFrame, time: str) -> DataFrame:
    """``arrivals`` with the columns of the run that was the latest trained at ``time``.

    ``runs`` has ``trained_at`` and a unique ``run_id``; of runs trained at one
    moment the highest id serves. Every run is listed under each day it served, so
    arrivals meet only the runs of their day.
    """
    latest = runs.groupBy("trained_at").agg(F.max_by(F.struct(*runs.columns), "run_id").alias("run"))
    periods = latest.select("run", "trained_at", F.lead("trained_at").over(Window.orderBy("trained_at")).alias("until"))
    end = F.lit(arrivals.agg(F.max(utc_day(F.col(time)))).first()[0]).cast("long")
    days = periods.withColumn("last", F.least(F.coalesce(utc_day(F.col("until")), end), end))
    days = days.filter(utc_day(F.col("trained_at")) <= F.col("last")).select(
        "run", "trained_at", "until", F.explode(F.sequence(utc_day(F.col("trained_at")), "last")).alias("day")
    )
    serves = (utc_day(F.col(time)) == F.col("day")) & (F.col(time) >= F.col("trained_at"))
    serves &= F.col("until").isNull() | (F.col(time) < F.col("until"))
    return arrivals.join(days, serves, "left").select(*arrivals.columns, "run.*")


def model_in_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the stored run that was in service when it first arrived."""
    arrivals = read_requests(spark, tables_dir).groupBy("request_id").agg(F.min("received_at").alias("arrived_at"))
    runs = read_model_runs(spark, tables_dir).select("run_id", "estimator", "trained_at")
    return in_service(arrivals, runs, "arrived_at")


MODEL_IN_SERVICE_SQL = """
WITH arrivals AS (SELECT request_id, min(received_at) AS arrived_at FROM symptom_requests GROUP BY request_id),
runs AS (SELECT trained_at, max(run_id) AS run_id, arg_max(estimator, run_id) AS estimator FROM model_runs GROUP BY trained_at)
SELECT request_id, arrived_at, run_id, estimator, trained_at
FROM arrivals ASOF LEFT JOIN runs ON arrived_at >= trained_at
"""


def class_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and class, the area under the ROC curve of the class's probability.

    Each task gets the short list of every run's classes, so rows stay where they
    are read. Equal scores are counted together first. They are then ranked within
    narrow ranges of scores and across those ranges, so no task sorts all cases of a
    run.
    """
    rows = read_scores(spark, tables_dir).filter("label is not null").select("run_id", "label", "probs")
    sizes = rows.groupBy("run_id", "label").agg(F.count("*").alias("n_positive"))
    classes = sizes.groupBy("run_id").agg(F.collect_list("label").alias("classes"))
    score = F.coalesce(F.get("probs", F.col("class").cast("int")), F.lit(0.0))
    scored = (
        rows.join(F.broadcast(classes), "run_id")
        .select("run_id", "probs", (F.col("label")).alias("own"), F.explode("classes").alias("class"))
        .groupBy("run_id", F.col("class").alias("label"), score.alias("score"))
        .agg(F.count_if(F.col("own") == F.col("class")).alias("pos"), F.count_if(F.col("own") != F.col("class")).alias("neg"))
        .withColumn("range", F.when(F.col("score") > 0, F.floor(16 * F.log2("score"))).otherwise(-(1 << 20)))
    )
    before = lambda *keys: Window.partitionBy("run_id", "label", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    ranges = scored.groupBy("run_id", "label", "range").agg(F.sum("neg").alias("neg"))
    ranges = ranges.select("run_id", "label", "range", F.coalesce(F.sum("neg").over(before("range")), F.lit(0)).alias("below"))
    within = F.coalesce(F.sum("neg").over(before("range", "score")), F.lit(0))
    won = F.col("pos") * (F.col("below") + F.col("within") + F.col("neg") / 2)
    areas = (
        scored.withColumn("within", within)
        .join(ranges, ["run_id", "label", "range"])
        .groupBy("run_id", "label")
        .agg(F.sum(won).alias("won"), F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"))
    )
    named = rk.with_run_labels(areas, read_model_runs(spark, tables_dir))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return named.select(
        "run_id",
        "label",
        rk.label_at(F.col("labels"), F.col("label")).alias("class_name"),
        "n_positive",
        "n_negative",
        F.when(pairs > 0, F.col("won") / pairs).alias("auc"),
    )


CLASS_AUC_SQL = """
WITH taken AS (SELECT * FROM case_scores WHERE label IS NOT NULL),
classes AS (SELECT DISTINCT run_id, label AS class FROM taken),
scored AS (
  SELECT run_id, class, label = class AS positive, coalesce(probs[class::INT + 1], 0) AS score
  FROM taken JOIN classes USING (run_id)),
ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, class, score) - 1) / 2 AS place
  FROM scored WINDOW w AS (PARTITION BY run_id, class ORDER BY score)),
sums AS (
  SELECT run_id, class, count_if(positive)::BIGINT AS n_positive, count_if(NOT positive)::BIGINT AS n_negative,
         sum(place) FILTER (WHERE positive) AS places
  FROM ranked GROUP BY run_id, class)
SELECT run_id, class AS label, labels[class::INT + 1] AS class_name, n_positive, n_negative,
       CASE WHEN n_negative > 0 THEN (places - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative) END AS auc
FROM sums LEFT JOIN model_runs USING (run_id)
"""


def resampled_metrics(pairs: pd.DataFrame, resamples: int, seed: int) -> dict[str, tuple[float, np.ndarray]]:
    """Accuracy and weighted F1 of the counted pairs ``(label, prediction, n)``, and
    their values over samples of as many rows drawn with replacement."""
    counts, n = pairs["n"].to_numpy(np.int64), int(pairs["n"].sum())
    drawn = np.random.default_rng(seed).multinomial(n, counts / n, resamples)
    samples = np.vstack([counts, drawn]).astype(float)
    classes = np.unique(pairs[["label", "prediction"]].to_numpy())
    label, predicted = (pairs[c].to_numpy()[:, None] == classes for c in ("label", "prediction"))
    correct, support, given = (samples @ m.astype(float) for m in (label & predicted, label, predicted))
    f1 = 2 * correct / np.maximum(support + given, 1)
    metrics = {"accuracy": correct.sum(axis=1) / n, "weighted_f1": (support * f1).sum(axis=1) / n}
    return {name: (float(values[0]), values[1:]) for name, values in metrics.items()}


def metric_confidence(spark: SparkSession, tables_dir: str, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Accuracy and weighted F1 per run with the middle 95% of their resampled values.

    A metric depends only on how often each pair of true and predicted class
    occurs. So samples are drawn of these counts, which a run has at most as many
    of as pairs of classes, and not of its rows.
    """

    def intervals(pairs: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for metric, (value, values) in resampled_metrics(pairs, resamples, seed).items():
            lower, upper = np.quantile(values, [0.025, 0.975])
            rows.append((pairs["run_id"].iloc[0], metric, pairs["n"].sum(), value, lower, upper))
        return pd.DataFrame(rows)

    pairs = pair_counts(read_scores(spark, tables_dir).filter("label is not null"), ("run_id",))
    return pairs.groupBy("run_id").applyInPandas(
        intervals, "run_id long, metric string, n_cases long, value double, lower double, upper double"
    )
