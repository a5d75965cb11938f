"""Mixing sources to target weights with hash thresholds.

Every document gets a fixed hash of its id. A source's share is taken by
keeping the documents below a hash threshold, so a mix is a filter: no sort,
the same documents on every run, and a smaller mix is a subset of a larger one.
Thresholds are found from histograms: words are summed by source and hash
range, the range where the budget runs out is split again, and only that range
is read in the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagrank.functions.columns import col
from flagrank.session import stored
from flagrank.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 10
LEVELS = 3
HASH_RANGE = 1 << (LEVEL_BITS * LEVELS)


def _hash(id_col: str):
    """A number below ``HASH_RANGE`` that depends on the id alone."""
    return F.pmod(F.xxhash64(col(id_col).cast("string")), F.lit(HASH_RANGE))


def source_targets(
    totals: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """Target words per source, from rows ``(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes. A target stops at ``max_repeats`` times its source's
    size and the excess goes to the others by weight until none is above. With
    sources ordered by size over weight that has a closed form: source ``k`` is
    the first uncapped one if an even share of what the capped ones before it
    leave is within its own cap.

    The window sees one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    by_cap = Window.orderBy("cap_ratio", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        totals.withColumn("turn", ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
        .withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("cap_ratio", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("uncapped_level", F.max(F.when(F.col("cap_ratio") >= F.col("level"), F.col("level"))).over(everyone))
        .select(
            "source",
            "source_size",
            F.least(F.col("cap"), F.col("uncapped_level") * F.col("weight")).alias("target"),
        )
    )


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Whole copies and hash threshold per source, from ``(source, size, point)``.

    Returns ``source, source_size, target, whole, threshold``: every document
    of the source is taken ``whole`` times, and once more if its hash lies
    below ``threshold``.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = source_targets(totals, weights, max_repeats).withColumn("whole", F.floor(share + 1e-12).cast("long"))
    plan = plan.withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    plan = stored(plan.withColumn("threshold", F.lit(0).cast("long")), "mixing_plan")
    for level in reversed(range(LEVELS)):
        width = 1 << (LEVEL_BITS * level)
        # Only hashes in the range that the last level left open.
        inside = (F.col("point") >= F.col("threshold")) & (
            F.col("point") < F.col("threshold") + F.lit(width << LEVEL_BITS)
        )
        sums = (
            sized.select(F.col("source").alias("of"), "size", "point")
            .join(plan.select("source", "threshold", "left"), F.col("of").eqNullSafe(F.col("source")))
            .filter(inside & (F.col("left") > 0))
            .groupBy("source", "left", F.floor((F.col("point") - F.col("threshold")) / width).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        running = Window.partitionBy("source").orderBy("bucket")
        whole_buckets = (
            sums.withColumn("upto", F.sum("words").over(running))
            .withColumn("over", F.col("upto") > F.col("left"))
            .groupBy(F.col("source").alias("of"))
            .agg(
                F.min(F.when(F.col("over"), F.col("bucket"))).alias("open"),
                F.max(F.when(~F.col("over"), F.col("upto"))).alias("spent"),
                F.min_by("words", F.when(F.col("over"), F.col("bucket"))).alias("open_words"),
            )
        )
        spent = F.coalesce(F.col("spent"), F.lit(0))
        after = F.col("left") - spent
        # At the finest level the open range is taken whole if that is nearer.
        take_open = F.lit(level == 0) & (F.col("open_words") < 2 * after)
        moved = F.coalesce(F.col("open") + take_open.cast("long"), F.lit(1 << LEVEL_BITS)) * width
        plan = stored(
            plan.join(whole_buckets, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source",
                "source_size",
                "target",
                "whole",
                F.when(F.col("of").isNull() & F.col("spent").isNull() & F.col("open").isNull(), F.col("threshold"))
                .otherwise(F.col("threshold") + moved)
                .alias("threshold"),
                F.when(F.col("open").isNull(), F.lit(0.0)).otherwise(after).alias("left"),
            ),
            "mixing_plan",
        )
    return plan.select("source", "source_size", "target", "whole", "threshold")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        col(id_col).alias("doc_id"),
        col(source_col).alias("source"),
        F.coalesce(F.regexp_count(col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _hash(id_col).alias("point"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies, taken`` with one row
    per input row. A null or empty text has size 0; a null source is a source
    of its own; repeated rows share their id's decision; an empty table gives
    no rows. Other input columns are ignored, whatever their names.
    """
    sized = stored(_sized(docs, id_col, text_col, source_col), "document_sizes")
    plan = mixing_plan(sized, weights, max_repeats).withColumnRenamed("source", "of")
    copies = F.col("whole") + (F.col("point") < F.col("threshold")).cast("long")
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def apply_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed documents themselves: each row as many times as the mix takes
    it, with its columns unchanged. Only the small per-source plan is joined."""
    sized = stored(_sized(docs, "doc_id", "text", "source"), "document_sizes")
    plan = mixing_plan(sized, weights, max_repeats).select(
        F.struct("source", "whole", "threshold").alias("__mix")
    )
    copies = F.col("__mix.whole") + (_hash("doc_id") < F.col("__mix.threshold")).cast("long")
    return (
        docs.join(plan, docs["source"].eqNullSafe(F.col("__mix.source")))
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*[col(c) for c in docs.columns])
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn, none repeated more than three times."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
