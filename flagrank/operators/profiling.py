"""Profiles of case tables: shape, class counts, null and 0/1 audits, totals.

Every profile of many columns is one aggregate over one scan. Aggregates are
partial per task before any shuffle, so a class that holds a large share of
all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrank.functions.columns import all_binary, col, set_positions, string_array
from flagrank.functions.text import display_name, normal_form


def table_shape(df: DataFrame) -> DataFrame:
    """``(n_rows bigint, n_columns int)``: all rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def class_distribution(df: DataFrame, target: str = "prognosis") -> DataFrame:
    """Rows per exact class string; null is its own group."""
    return df.groupBy(col(target).alias("class_name")).agg(F.count(F.lit(1)).alias("n"))


def _long_rows(wide: DataFrame, items: Sequence[tuple[str, Sequence[str]]], names: Sequence[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per item.

    ``items`` pairs an output name with the wide columns holding its values;
    ``names`` names the value fields.
    """
    structs = [
        F.struct(F.lit(item).alias("item"), *[F.col(c).alias(n) for c, n in zip(cols, names)])
        for item, cols in items
    ]
    return wide.select(F.inline(F.array(*structs)))


def null_audit(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Nulls per column and non-0/1 values per indicator, in one pass.

    ``(column_name, n_null, n_non_binary)``; ``n_non_binary`` is null for
    non-indicator columns.
    """
    feature_set = set(features)
    aggs = [F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    aggs += [
        F.count_if(col(c).isNotNull() & ~col(c).isin(0, 1)).alias(f"b{i}")
        for i, c in enumerate(df.columns)
        if c in feature_set
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n_null"),
            (F.col(f"b{i}") if c in feature_set else F.lit(None).cast("bigint")).alias("n_non_binary"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def feature_totals(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sum of every indicator's non-null values: ``(feature, n bigint)``."""
    wide = df.agg(*[F.sum(col(f)).cast("bigint").alias(f"s{i}") for i, f in enumerate(features)])
    return _long_rows(wide, [(f, [f"s{i}"]) for i, f in enumerate(features)], ["n"]).withColumnRenamed(
        "item", "feature"
    )


def feature_set_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with each indicator equal to 1: ``(feature, n bigint)``."""
    wide = df.agg(*[F.count_if(col(f) == 1).alias(f"s{i}") for i, f in enumerate(features)])
    return _long_rows(wide, [(f, [f"s{i}"]) for i, f in enumerate(features)], ["n"]).withColumnRenamed(
        "item", "feature"
    )


def feature_frequency(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Indicators ranked by how many rows have them set.

    ``(rank int, feature, n bigint, display_name)``; ties go by feature name.
    The ranking window sees one row per indicator, never case rows.
    """
    counts = feature_set_counts(df, features)
    order = Window.orderBy(F.col("n").desc(), F.col("feature").asc())
    return counts.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "feature",
        "n",
        display_name("feature").alias("display_name"),
    )


def preview(df: DataFrame, cols: Sequence[str], n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows of chosen columns in a stable order (a top-n, not a sort)."""
    out = df
    if order_by:
        out = out.orderBy(*[col(c).asc() for c in order_by])
    return out.select(*[col(c) for c in cols]).limit(n)


def class_feature_profile(df: DataFrame, features: Sequence[str], target: str = "prognosis") -> DataFrame:
    """Share of each class's rows with each indicator set.

    ``(class_name, feature, n_rows, n_set, share)``, rows with ``n_set > 0``.
    """
    per_class = (
        df.where(col(target).isNotNull())
        .groupBy(col(target).alias("class_name"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(col(f) == 1).alias(f"s{i}") for i, f in enumerate(features)],
        )
    )
    stacked = per_class.select(
        "class_name",
        "n_rows",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"s{i}").alias("n_set"))
                           for i, f in enumerate(features)])),
    )
    return stacked.where(F.col("n_set") > 0).select(
        "class_name", "feature", "n_rows", "n_set", (F.col("n_set") / F.col("n_rows")).alias("share")
    )


def conflicting_vectors(df: DataFrame, features: Sequence[str], target: str = "prognosis") -> DataFrame:
    """Identical indicator vectors that carry more than one class string.

    Clean rows (class present, every indicator 0/1) are keyed by the sorted
    positions of their set indicators, which identifies a 0/1 vector exactly
    and is far narrower than the full vector. Counting per (vector, class)
    first keeps every later group bounded by the number of classes.
    """
    clean = df.where(col(target).isNotNull() & all_binary(features))
    keyed = clean.select(set_positions(features).alias("key"), col(target).alias("class_name"))
    per_class = keyed.groupBy("key", "class_name").agg(F.count(F.lit(1)).alias("n"))
    per_vector = per_class.groupBy("key").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_classes"),
        F.sort_array(F.collect_list("class_name")).alias("classes"),
    )
    vocab = string_array(features)
    return per_vector.where(F.col("n_classes") >= 2).select(
        F.transform("key", lambda i: F.element_at(vocab, i + 1)).alias("set_features"),
        "n_rows",
        "classes",
    )


def counted_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once, with its number of copies as ``n_copies``. All
    columns are compared, nulls equal to nulls."""
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n_copies"))


def class_label_variants(dfs: Sequence[DataFrame], target: str = "prognosis") -> DataFrame:
    """Class strings that differ only in spacing or letter case.

    ``(class_name, normal_form, n)`` for every raw string whose normal form is
    shared by another raw string. Each table is reduced to counts per class
    string before the tables meet.
    """
    parts = [
        d.where(col(target).isNotNull()).groupBy(col(target).alias("class_name")).agg(F.count(F.lit(1)).alias("n"))
        for d in dfs
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.groupBy("class_name").agg(F.sum("n").alias("n"))
    by_form = Window.partitionBy("normal_form")
    return (
        counts.withColumn("normal_form", normal_form("class_name"))
        .withColumn("n_variants", F.count(F.lit(1)).over(by_form))
        .where(F.col("n_variants") > 1)
        .select("class_name", "normal_form", "n")
    )


def data_profile(df: DataFrame, features: Sequence[str], target: str = "prognosis") -> DataFrame:
    """Long profile ``(section, item, value)``.

    Sections: ``shape`` (rows, columns), ``class`` (rows per raw class, null
    as a null item), ``nulls`` (per column), ``non_binary`` and ``flag_total``
    (per indicator). Shape, nulls and indicator counts come from one global
    aggregate (one partial row per task); class counts from a grouped count
    that reads only the class column.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    aggs += [F.count_if(col(f).isNotNull() & ~col(f).isin(0, 1)).alias(f"b{i}") for i, f in enumerate(features)]
    aggs += [F.count_if(col(f) == 1).alias(f"t{i}") for i, f in enumerate(features)]
    totals = df.agg(*aggs).withColumn("_ncols", F.lit(len(cols)).cast("bigint"))

    def entry(section: str, item: str, value: str):
        return F.struct(
            F.lit(section).alias("section"), F.lit(item).alias("item"), F.col(value).cast("bigint").alias("value")
        )

    structs = [entry("shape", "rows", "rows"), entry("shape", "columns", "_ncols")]
    structs += [entry("nulls", c, f"n{i}") for i, c in enumerate(cols)]
    structs += [entry("non_binary", f, f"b{i}") for i, f in enumerate(features)]
    structs += [entry("flag_total", f, f"t{i}") for i, f in enumerate(features)]
    summary = totals.select(F.inline(F.array(*structs)))
    classes = class_distribution(df, target).select(
        F.lit("class").alias("section"), F.col("class_name").alias("item"), F.col("n").cast("bigint").alias("value")
    )
    return summary.unionByName(classes)
