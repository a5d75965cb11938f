"""Counts per class and indicator that are kept up to date from new deliveries only.

Two append-only tables below one folder hold the state: the ids of the cases that
were counted, and the counts after every update. Each update writes its ids first
and then its counts, in one file that appears whole or not at all. Ids count only
if the counts of their update are there, so a broken-off update leaves no trace
in later results and can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrank.functions.columns import col, is_bad_flag, is_set, string_array
from flagrank.operators.vocabulary import CaseRoles

COUNTS = "update int, attempt string, class_name string, feature string, n_cases long, n_set long, n_invalid long"
COUNTED = "attempt string, case_id long"


def class_profile(cases: DataFrame, features: Sequence[str], roles: CaseRoles = CaseRoles()) -> DataFrame:
    """``(class_name, feature, n_cases, n_set, n_invalid)`` for every class and indicator."""
    # One array and one row per indicator: hundreds of aggregates side by side take longer to compile than to run.
    value = lambda f: F.when(is_bad_flag(f), F.lit(-1)).otherwise(is_set(f).cast("int"))
    each = cases.select(col(roles.target).alias("class_name"), F.posexplode(F.array(*[value(f) for f in features])).alias("at", "value"))
    counts = each.groupBy("class_name", "at").agg(
        F.count("*").alias("n_cases"), F.count_if(F.col("value") == 1).alias("n_set"), F.count_if(F.col("value") == -1).alias("n_invalid")
    )
    return counts.select("class_name", F.get(string_array(features), F.col("at")).alias("feature"), "n_cases", "n_set", "n_invalid")


class CaseProfile:
    """The stored counts below ``root``, which is made if it does not exist."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.counts_path, self.counted_path = spark, f"{root}/counts", f"{root}/counted"
        for path, schema in ((self.counts_path, COUNTS), (self.counted_path, COUNTED)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def _counts(self) -> DataFrame:
        return self.spark.read.schema(COUNTS).parquet(self.counts_path)

    def current(self) -> DataFrame:
        """The counts after the last complete update."""
        last = self._counts().agg(F.max(F.struct("update", "attempt")).alias("last")).first().last
        rows = self._counts().filter(F.col("attempt") == (last.attempt if last else ""))
        return rows.select("class_name", "feature", "n_cases", "n_set", "n_invalid")

    def update(self, cases: DataFrame, features: Sequence[str], roles: CaseRoles = CaseRoles()) -> None:
        """Add the cases of newly delivered files. Cases that were counted before,
        in this delivery or an earlier one, change nothing."""
        last = self._counts().agg(F.max("update")).first()[0] or 0
        complete = self._counts().select("attempt").distinct()
        counted = self.spark.read.schema(COUNTED).parquet(self.counted_path).join(complete, "attempt", "left_semi")
        attempt = uuid.uuid4().hex
        new = cases.dropDuplicates([roles.id_col]).join(counted.select(F.col("case_id").alias(roles.id_col)), roles.id_col, "left_anti")
        new.select(F.lit(attempt).alias("attempt"), col(roles.id_col).alias("case_id")).write.mode("append").parquet(self.counted_path)
        own = self.spark.read.schema(COUNTED).parquet(self.counted_path).filter(F.col("attempt") == attempt)
        added = cases.dropDuplicates([roles.id_col]).join(own.select(F.col("case_id").alias(roles.id_col)), roles.id_col, "left_semi")
        total = (
            self.current()
            .unionByName(class_profile(added, features, roles))
            .groupBy("class_name", "feature")
            .agg(*[F.sum(c).alias(c) for c in ("n_cases", "n_set", "n_invalid")])
        )
        rows = total.select(F.lit(last + 1).alias("update"), F.lit(attempt).alias("attempt"), *total.columns)
        rows.coalesce(1).write.mode("append").parquet(self.counts_path)
