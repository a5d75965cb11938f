"""Top-k classes from probability arrays, label decoding and catalogue notes.

Ranking works inside each row on its probability array (sort of
``(-p, index)`` structs, then a slice), so it needs no shuffle, no window and
no action, and the same plan serves batch and streaming inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagrank.functions.columns import string_array
from flagrank.functions.text import (
    MISSING_ADVICE,
    MISSING_DESCRIPTION,
    MISSING_SIGNS,
    normal_key,
)


def top_k_struct(probs: Column, k: int = 5) -> Column:
    """The ``k`` largest entries of a probability array as
    ``array<struct<neg, class_index, probability>>``, ties to the lower index."""
    tagged = F.transform(
        probs,
        lambda p, i: F.struct((-p).alias("neg"), i.alias("class_index"), p.alias("probability")),
    )
    return F.slice(F.array_sort(tagged), 1, k)


def top_k(df: DataFrame, k: int = 5, probs: str = "probs") -> DataFrame:
    """One row per input row and rank 1..min(k, len(probs)).

    Adds ``rank int``, ``class_index int`` and ``probability double``; zero
    probabilities are kept and nothing is renormalised.
    """
    ranked = df.select("*", F.posexplode(top_k_struct(F.col(probs), k)).alias("_pos", "_top"))
    return ranked.select(
        *[c for c in df.columns],
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_top.class_index").cast("int").alias("class_index"),
        F.col("_top.probability").alias("probability"),
    )


def label_at(labels: Column, index: Column) -> Column:
    """The label dictionary entry at a 0-based index (double or int); null
    when the index is null or outside the dictionary."""
    return F.get(labels, index.cast("int"))


def decode_labels(df: DataFrame, labels: Sequence[str], index_col: str, out_col: str = "class_name") -> DataFrame:
    """Add the class name at a 0-based index column, from one label
    dictionary (a fitted model's own); null outside the dictionary."""
    return df.withColumn(out_col, label_at(string_array(labels), F.col(index_col)))


def with_run_labels(df: DataFrame, runs: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Attach each run's label dictionary as ``labels``."""
    dictionary = runs.select(F.col("run_id").alias(run_col), "labels")
    return df.join(dictionary, run_col, "left")


def usable_catalogue(catalogue: DataFrame) -> DataFrame:
    """Catalogue entries keyed by their whitespace-normalised name.

    Keys that collide once normalised are dropped: no entry is preferred over
    another, so the lookup treats them as missing.
    """
    keyed = catalogue.withColumn("_key", normal_key("class_name"))
    counted = keyed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_key")))
    return counted.where(F.col("_n") == 1).select("_key", "description", "signs", "advice")


def catalogue_issues(catalogue: DataFrame) -> DataFrame:
    """Catalogue keys that collide after normalising, or carry stray spaces.

    ``(class_name, normal_key, issue)`` with issue ``duplicate_key`` (first)
    or ``untrimmed_key``.
    """
    keyed = catalogue.withColumn("normal_key", normal_key("class_name"))
    counted = keyed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("normal_key")))
    issue = F.when(F.col("_n") > 1, F.lit("duplicate_key")).when(
        F.col("class_name") != F.col("normal_key"), F.lit("untrimmed_key")
    )
    return counted.select("class_name", "normal_key", issue.alias("issue")).where(F.col("issue").isNotNull())


def prepared_catalogue(catalogue: DataFrame) -> DataFrame:
    """The catalogue as :func:`enrich` takes it."""
    return usable_catalogue(catalogue)


def enrich(df: DataFrame, catalogue: DataFrame, class_col: str = "class_name") -> DataFrame:
    """Add ``description``, ``signs`` and ``advice`` from the catalogue.

    Class names and keys match after trimming and collapsing whitespace; a
    miss keeps the row and fills placeholders, as does a null field. The
    catalogue should come from :func:`prepared_catalogue` (unique keys), so no
    row is dropped or repeated.
    """
    joined = df.join(catalogue, normal_key(F.col(class_col)) == F.col("_key"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("description"), F.lit(MISSING_DESCRIPTION)).alias("description"),
        F.coalesce(F.col("signs"), F.array(*[F.lit(s) for s in MISSING_SIGNS])).alias("signs"),
        F.coalesce(F.col("advice"), F.lit(MISSING_ADVICE)).alias("advice"),
    )
