"""Row validation of case tables: evidence gate, active lists and quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrank.functions.columns import all_binary, col, count_bad, count_set, set_names
from flagrank.functions.text import normal_key

CLEAN = "clean"
QUARANTINED = "quarantined"


def active_features(df: DataFrame, features: Sequence[str], id_col: str = "case_id") -> DataFrame:
    """Names of each row's set indicators in vocabulary order, and their count."""
    return df.select(col(id_col), set_names(features).alias("selected")).withColumn(
        "n_selected", F.size("selected").cast("int")
    )


def evidence_gate(df: DataFrame, features: Sequence[str], min_active: int = 3, id_col: str = "case_id") -> DataFrame:
    """Mark rows eligible for prediction when at least ``min_active`` indicators are set."""
    return df.select(col(id_col), count_set(features).cast("int").alias("n_selected")).withColumn(
        "eligible", F.col("n_selected") >= F.lit(min_active)
    )


def clean_rows(df: DataFrame, features: Sequence[str], target: str = "prognosis") -> DataFrame:
    """Rows usable for training: class present and every indicator 0 or 1."""
    return df.where(col(target).isNotNull() & all_binary(features))


def scoreable_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows a model can score: every indicator 0 or 1 (the class is not read)."""
    return df.where(all_binary(features))


def with_quarantine_reason(df: DataFrame, features: Sequence[str], target: str = "prognosis") -> DataFrame:
    """Add ``reason`` (null for clean rows) and ``n_bad_flags``.

    The reason is the first that applies of ``null_class`` (class null or blank
    after trimming), ``null_flag`` (an indicator is null) and
    ``non_binary_flag`` (an indicator is not 0/1); ``n_bad_flags`` counts the
    indicators that are null or not 0/1.
    """
    any_null = F.lit(False)
    for f in features:
        any_null = any_null | col(f).isNull()
    n_bad = count_bad(features).cast("int")
    reason = (
        F.when(col(target).isNull() | (normal_key(col(target)) == ""), F.lit("null_class"))
        .when(any_null, F.lit("null_flag"))
        .when(n_bad > 0, F.lit("non_binary_flag"))
    )
    return df.withColumn("reason", reason).withColumn("n_bad_flags", n_bad)


def split_quarantine(
    df: DataFrame, features: Sequence[str], out_dir: str, target: str = "prognosis"
) -> DataFrame:
    """Write clean and quarantined rows in one pass below ``out_dir`` (a new folder).

    The annotated rows are written once, partitioned by outcome, so the input
    is scanned a single time; ``outcome=clean`` and ``outcome=quarantined``
    are tables of their own. Returns all rows read back.
    """
    annotated = with_quarantine_reason(df, features, target).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINED))
    )
    annotated.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return df.sparkSession.read.schema(annotated.schema).parquet(out_dir)
