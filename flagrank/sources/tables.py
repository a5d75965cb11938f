"""Readers for the case, request, score, model-run and catalogue tables.

Every table is read with a declared schema, never by inference. Case tables
carry a variable set of indicator columns, so their schema is built from a
vocabulary: ``case_id bigint``, one ``int`` per indicator, ``prognosis string``
and ``recorded_at timestamp``. Parquet resolves columns by name, so reading a
table whose columns are in another order with a vocabulary-ordered schema
returns them in vocabulary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flagrank.operators.vocabulary import CaseRoles, indicator_columns
from flagrank.sources.files import csv_scan

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("clinic_code", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("selected", T.ArrayType(T.StringType())),
    ]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probs", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("estimator", T.StringType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("class_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("signs", T.ArrayType(T.StringType())),
        T.StructField("advice", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def case_schema(vocabulary: Sequence[str], roles: CaseRoles = CaseRoles()) -> T.StructType:
    """The fixed schema of a case table with the given indicator columns."""
    return T.StructType(
        [T.StructField(roles.id_col, T.LongType())]
        + [T.StructField(name, T.IntegerType()) for name in vocabulary]
        + [
            T.StructField(roles.target, T.StringType()),
            T.StructField(roles.time_col, T.TimestampType()),
        ]
    )


def file_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in a Parquet table's footer, in stored order."""
    return spark.read.parquet(path).columns


def read_cases(
    spark: SparkSession,
    path: str,
    vocabulary: Sequence[str] | None = None,
    roles: CaseRoles = CaseRoles(),
) -> DataFrame:
    """Read a case table with a fixed schema.

    Without a vocabulary, the indicators are the stored columns other than the
    id, class and time columns, in stored order. With one, the table is read in
    that vocabulary's order, and a column missing from the file is an error
    rather than a silent null column.
    """
    stored = spark.read.parquet(path)
    if vocabulary is None:
        vocabulary = indicator_columns(stored, roles)
    else:
        missing = [c for c in [roles.id_col, *vocabulary, roles.target, roles.time_col] if c not in stored.columns]
        if missing:
            raise ValueError(f"{path} lacks columns {missing}")
    return spark.read.schema(case_schema(vocabulary, roles)).parquet(path)


def read_case_csv(
    spark: SparkSession, path: str, roles: CaseRoles = CaseRoles(), multi_line: bool = True
) -> DataFrame:
    """Read a headered CSV export of a case table, with or without ids and times.

    Its header tells the columns and their order, their roles tell the types, so no
    row is read to infer them. Without ``multi_line`` values must not hold line
    breaks, and many tasks share the reading of one large file.
    """
    header = spark.read.option("header", "true").csv(path).columns
    types = {f.name: f.dataType for f in case_schema([], roles)}
    return csv_scan(spark, path, T.StructType([T.StructField(c, types.get(c, T.IntegerType())) for c in header]), multi_line)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one named table of a folder with a declared schema."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_training_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cases(spark, table_path(tables_dir, "symptom_cases"))


def read_holdout_cases(
    spark: SparkSession, tables_dir: str, vocabulary: Sequence[str] | None = None
) -> DataFrame:
    """Held-out cases; with a vocabulary, columns come back in its order."""
    return read_cases(spark, table_path(tables_dir, "holdout_cases"), vocabulary)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "symptom_requests", REQUEST_SCHEMA)


def read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_scores", SCORE_SCHEMA)


def read_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs", MODEL_RUN_SCHEMA)


def read_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "condition_catalogue", CATALOGUE_SCHEMA)
