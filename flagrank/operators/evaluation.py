"""Confusion counts and support-weighted metrics of classifier outputs.

All metrics derive from one aggregate: counts per (group, label, prediction).
That aggregate is partial per task, so the scan of the predictions is the only
pass over case-level rows; everything after it works on at most
``classes x classes`` rows per group.

For class k: ``tp`` rows with label = prediction = k, ``support`` rows with
label k, ``predicted`` rows with prediction k, ``N`` all rows of the group.
A zero denominator gives 0.

- accuracy = sum tp / N
- weighted_precision = sum support * tp / predicted / N
- weighted_recall = sum support * tp / support / N (equals accuracy)
- weighted_f1 = sum support * 2 tp / (support + predicted) / N
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def pair_counts(
    df: DataFrame, group_cols: Sequence[str] = ("run_id",), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Rows per (group, label, prediction), over rows with a label."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(*group_cols, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_stats(pairs: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group and class index in the label or prediction set:
    ``(group..., class_index double, support, predicted, tp)``."""
    contributions = pairs.select(
        *group_cols,
        F.inline(
            F.array(
                F.struct(
                    F.col("label").alias("class_index"),
                    F.col("n").alias("support"),
                    F.lit(0).cast("bigint").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
                ),
                F.struct(
                    F.col("prediction").alias("class_index"),
                    F.lit(0).cast("bigint").alias("support"),
                    F.col("n").alias("predicted"),
                    F.lit(0).cast("bigint").alias("tp"),
                ),
            )
        ),
    )
    return contributions.groupBy(*group_cols, "class_index").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")
    )


def metrics_wide(stats: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """The four weighted metrics per group, one column each, plus ``n``."""
    support, predicted, tp = F.col("support"), F.col("predicted"), F.col("tp")
    agg = stats.groupBy(*group_cols).agg(
        F.sum(support).alias("n"),
        F.sum(tp).alias("_tp"),
        F.sum(support * _safe_div(tp, predicted)).alias("_wp"),
        F.sum(support * _safe_div(tp, support)).alias("_wr"),
        F.sum(support * _safe_div(2 * tp, support + predicted)).alias("_wf"),
    )
    n = F.col("n")
    return agg.select(
        *group_cols,
        "n",
        _safe_div(F.col("_tp"), n).alias("accuracy"),
        _safe_div(F.col("_wp"), n).alias("weighted_precision"),
        _safe_div(F.col("_wr"), n).alias("weighted_recall"),
        _safe_div(F.col("_wf"), n).alias("weighted_f1"),
    )


def metrics_long(wide: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per group and metric: ``(group..., metric, value, n)``."""
    return wide.select(
        *group_cols,
        "n",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])),
    ).select(*group_cols, "metric", "value", "n")


def metrics_report(
    df: DataFrame, group_cols: Sequence[str] = ("run_id",), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Weighted metrics of predictions, ``(group..., metric, value, n)``."""
    stats = class_stats(pair_counts(df, group_cols, label, prediction), group_cols)
    return metrics_long(metrics_wide(stats, group_cols), group_cols)


def per_class(stats: DataFrame) -> DataFrame:
    """Precision, recall and F1 per class next to its counts."""
    support, predicted, tp = F.col("support"), F.col("predicted"), F.col("tp")
    return stats.withColumn("precision", _safe_div(tp, predicted)).withColumn(
        "recall", _safe_div(tp, support)
    ).withColumn("f1", _safe_div(2 * tp, support + predicted))


def dense_confusion(pairs: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Counts for every ordered pair of the group's axis, zeros included.

    The axis is the set of class indices observed as label or prediction in
    the group. It comes from the aggregated pairs, so it holds at most one
    entry per class of the label dictionary.
    """
    axis = pairs.select(
        *group_cols, F.explode(F.array("label", "prediction")).alias("k")
    ).groupBy(*group_cols).agg(F.array_sort(F.collect_set("k")).alias("axis"))
    grid = axis.select(*group_cols, F.explode("axis").alias("label"), "axis").select(
        *group_cols, "label", F.explode("axis").alias("prediction")
    )
    return grid.join(pairs, [*group_cols, "label", "prediction"], "left").select(
        *group_cols, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def top_confusions(pairs: DataFrame, group_cols: Sequence[str] = ("run_id",), k: int = 10) -> DataFrame:
    """The ``k`` most frequent wrong (label, prediction) pairs per group."""
    order = Window.partitionBy(*group_cols).orderBy(F.col("n").desc(), F.col("label").asc(), F.col("prediction").asc())
    return (
        pairs.where(F.col("label") != F.col("prediction"))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
    )
