"""Column roles of a case table and the feature vocabulary derived from them.

A case table has an id column, a class (target) column, a time column and any
number of integer indicator columns. The vocabulary is the ordered list of
indicator columns a model reads. It is chosen by name, never by position, so
no indicator is dropped by accident.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class CaseRoles:
    """Names of the non-indicator columns of a case table."""

    id_col: str = "case_id"
    target: str = "prognosis"
    time_col: str = "recorded_at"

    @property
    def names(self) -> tuple[str, str, str]:
        return (self.id_col, self.target, self.time_col)


def indicator_columns(
    df: DataFrame, roles: CaseRoles = CaseRoles(), exclude: Sequence[str] = ()
) -> list[str]:
    """Indicator columns in table order: every column but the role columns.

    Every indicator must have an integral type; anything else means the table
    is not a case table and is reported rather than silently skipped.
    """
    skip = set(roles.names) | set(exclude)
    unknown = set(exclude) - set(df.columns)
    if unknown:
        raise ValueError(f"cannot exclude unknown columns {sorted(unknown)}")
    features = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        if not isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            raise TypeError(f"indicator {field.name!r} has type {field.dataType.simpleString()}")
        features.append(field.name)
    return features


def vocabulary_frame(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """The vocabulary as ``(position int, feature string)``, 0-based."""
    return spark.createDataFrame(
        [(i, f) for i, f in enumerate(features)], "position int, feature string"
    )


def select_features(
    df: DataFrame, roles: CaseRoles = CaseRoles(), exclude: Sequence[str] = ()
) -> DataFrame:
    """Project a case table to its id and indicator columns."""
    from flagrank.functions.columns import col

    features = indicator_columns(df, roles, exclude)
    return df.select(col(roles.id_col), *[col(f) for f in features])


def schema_listing(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of a table as ``(position int 1-based, column_name, data_type)``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def column_mismatch(spark: SparkSession, left: DataFrame, right: DataFrame,
                    left_name: str, right_name: str) -> DataFrame:
    """Column names found in only one of two tables, as ``(column_name, only_in)``."""
    lset, rset = set(left.columns), set(right.columns)
    rows = [(c, left_name) for c in left.columns if c not in rset]
    rows += [(c, right_name) for c in right.columns if c not in lset]
    return spark.createDataFrame(rows, "column_name string, only_in string")


class ColumnMismatchError(ValueError):
    """Raised when two case tables cannot be stacked by column name."""


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name, keeping repeats; the first input's
    column order wins. Differing column sets raise :class:`ColumnMismatchError`."""
    if not dfs:
        raise ValueError("nothing to union")
    first = dfs[0]
    for i, other in enumerate(dfs[1:], start=1):
        only_first = [c for c in first.columns if c not in set(other.columns)]
        only_other = [c for c in other.columns if c not in set(first.columns)]
        if only_first or only_other:
            raise ColumnMismatchError(
                f"input 0 only: {only_first}; input {i} only: {only_other}"
            )
    out = first
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
