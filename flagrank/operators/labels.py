"""Label dictionaries: classes ordered by frequency, as MLlib's indexer does.

The most frequent class gets index 0.0; ties go by case-sensitive string
order. The dictionary is computed by a grouped count, so only one row per
class reaches the final ordering step.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrank.functions.columns import col


def label_dictionary(df: DataFrame, target: str = "prognosis") -> DataFrame:
    """``(class_name, label double, n bigint)`` over rows with a class."""
    counts = (
        df.where(col(target).isNotNull())
        .groupBy(col(target).alias("class_name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.orderBy(F.col("n").desc(), F.col("class_name").asc())
    return counts.select(
        "class_name", (F.row_number().over(order) - 1).cast("double").alias("label"), "n"
    )


def label_indexer(target: str = "prognosis", output: str = "label", handle_invalid: str = "error") -> StringIndexer:
    """Frequency-ordered indexer of the class column."""
    return StringIndexer(
        inputCol=target, outputCol=output, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )


def index_labels(df: DataFrame, target: str = "prognosis") -> tuple[StringIndexerModel, DataFrame]:
    """Fit the indexer on rows with a class and add ``label`` to them."""
    rows = df.where(col(target).isNotNull())
    model = label_indexer(target).fit(rows)
    return model, model.transform(rows)


def indexer_dictionary(spark, indexer: StringIndexerModel) -> DataFrame:
    """A fitted indexer's dictionary as ``(class_name, label double)``, read
    from the model itself rather than by rescanning data."""
    return spark.createDataFrame(
        [(name, float(i)) for i, name in enumerate(indexer.labels)], "class_name string, label double"
    )


def index_drift(full: DataFrame, part: DataFrame) -> DataFrame:
    """Classes whose index differs between two dictionaries.

    ``(class_name, full_label, train_label)``; ``train_label`` is null where
    the class is absent from the partial dictionary.
    """
    joined = full.select("class_name", F.col("label").alias("full_label")).join(
        part.select("class_name", F.col("label").alias("train_label")), "class_name", "left"
    )
    return joined.where(~F.col("full_label").eqNullSafe(F.col("train_label")))
