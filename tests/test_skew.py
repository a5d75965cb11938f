"""Hot keys: one class, vector or request id holding a third of all rows.

The inputs are made up for the test. Results must stay whole and exact; the
operators rely on partial aggregation per task, so no single group is ever
gathered into one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from flagrank.operators import evaluation as ev
from flagrank.operators import profiling as prof

N = 30_000


def _cases(spark):
    ids = spark.range(0, N).repartition(8)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.col("id").alias("case_id"),
        F.when(hot, F.lit(1)).otherwise((F.col("id") % 2).cast("int")).alias("a"),
        F.when(hot, F.lit(0)).otherwise((F.col("id") % 5 == 0).cast("int")).alias("b"),
        F.when(hot, F.lit("Hot fever")).otherwise(F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias("prognosis"),
    )


def test_hot_class_counts_stay_exact(spark):
    cases = _cases(spark)
    counts = {r.class_name: r.n for r in prof.class_distribution(cases).collect()}
    assert counts["Hot fever"] == N // 3
    assert sum(counts.values()) == N
    profile = {(r.class_name, r.feature): r.n_set for r in prof.class_feature_profile(cases, ["a", "b"]).collect()}
    assert profile[("Hot fever", "a")] == N // 3 and ("Hot fever", "b") not in profile


def test_hot_vector_conflicts_stay_exact(spark):
    cases = _cases(spark)
    rows = prof.conflicting_vectors(cases, ["a", "b"]).collect()
    hot = [r for r in rows if r.set_features == ["a"]][0]
    expected = cases.where("a = 1 AND b = 0").count()
    assert hot.n_rows == expected and "Hot fever" in hot.classes


def test_hot_pair_in_confusion_counts(spark):
    pairs = spark.range(0, N).select(
        F.lit(1).cast("bigint").alias("run_id"),
        F.when(F.col("id") % 3 == 0, 0.0).otherwise((F.col("id") % 4).cast("double")).alias("label"),
        F.when(F.col("id") % 3 == 0, 0.0).otherwise((F.col("id") % 5).cast("double")).alias("prediction"),
    )
    dense = ev.dense_confusion(ev.pair_counts(pairs))
    assert dense.agg(F.sum("n")).first()[0] == N
    assert dense.count() == 25
