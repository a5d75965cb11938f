"""Profiling jobs over the training and held-out case tables.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
tables registered under their names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagrank.functions.columns import col, count_set, utc_date
from flagrank.functions.text import display_name, normal_key
from flagrank.operators import profiling as prof
from flagrank.operators import validation
from flagrank.operators.vocabulary import (
    CaseRoles,
    ColumnMismatchError,
    column_mismatch,
    indicator_columns,
    schema_listing as _schema_listing,
    union_by_name,
    vocabulary_frame,
)
from flagrank.session import new_work_dir
from flagrank.sources.tables import read_holdout_cases, read_training_cases, table_path

ROLES = CaseRoles()

# DuckDB form of the display-name rule: per run of non-letters then letters,
# keep the non-letters, upper-case the first letter, lower-case the rest.
_DISPLAY_SQL = (
    "array_to_string(list_transform(regexp_extract_all(replace({x}, '_', ' '), '[^\\p{{L}}]*\\p{{L}}*'), "
    "lambda t: regexp_extract(t, '^[^\\p{{L}}]*') || upper(substr(regexp_extract(t, '\\p{{L}}+$'), 1, 1)) "
    "|| lower(substr(regexp_extract(t, '\\p{{L}}+$'), 2))), '')"
)


def _training(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    cases = read_training_cases(spark, tables_dir)
    return cases, indicator_columns(cases, ROLES)


def schema_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the training case table with 1-based position and type."""
    cases, _ = _training(spark, tables_dir)
    return _schema_listing(spark, cases)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the training case table."""
    cases, _ = _training(spark, tables_dir)
    return prof.table_shape(cases)


TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM (DESCRIBE symptom_cases))::INT AS n_columns
FROM symptom_cases
"""


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per exact class string; null forms its own group."""
    cases, _ = _training(spark, tables_dir)
    return prof.class_distribution(cases, ROLES.target)


CLASS_DISTRIBUTION_SQL = """
SELECT prognosis AS class_name, count(*)::BIGINT AS n FROM symptom_cases GROUP BY prognosis
"""


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every column and non-0/1 values in every indicator, one pass."""
    cases, features = _training(spark, tables_dir)
    return prof.null_audit(cases, features)


NULL_AUDIT_SQL = """
WITH flags AS (
  SELECT column_name, count_if(v IS NULL)::BIGINT AS n_null,
         count_if(v IS NOT NULL AND v NOT IN (0, 1))::BIGINT AS n_non_binary
  FROM symptom_cases UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at))))
  GROUP BY column_name),
others AS (
  SELECT 'case_id' AS column_name, count_if(case_id IS NULL)::BIGINT AS n_null, NULL::BIGINT AS n_non_binary
  FROM symptom_cases
  UNION ALL SELECT 'prognosis', count_if(prognosis IS NULL)::BIGINT, NULL FROM symptom_cases
  UNION ALL SELECT 'recorded_at', count_if(recorded_at IS NULL)::BIGINT, NULL FROM symptom_cases)
SELECT * FROM flags UNION ALL SELECT * FROM others
"""


def feature_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of every indicator column over all training rows."""
    cases, features = _training(spark, tables_dir)
    return prof.feature_totals(cases, features)


FEATURE_TOTALS_SQL = """
SELECT feature, sum(v)::BIGINT AS n
FROM symptom_cases UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at))))
GROUP BY feature
"""


def feature_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators ranked by how many training rows have them set."""
    cases, features = _training(spark, tables_dir)
    return prof.feature_frequency(cases, features)


FEATURE_FREQUENCY_SQL = f"""
WITH counts AS (
  SELECT feature, count_if(v = 1)::BIGINT AS n
  FROM symptom_cases UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at))))
  GROUP BY feature)
SELECT (row_number() OVER (ORDER BY n DESC, feature))::INT AS rank, feature, n,
       {_DISPLAY_SQL.format(x='feature')} AS display_name
FROM counts
"""


def feature_vocabulary(spark: SparkSession, tables_dir: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Ordered indicator columns a model reads, optionally minus exclusions."""
    cases = read_training_cases(spark, tables_dir)
    return vocabulary_frame(spark, indicator_columns(cases, ROLES, exclude))


FEATURE_VOCABULARY_SQL = """
SELECT (column_index - 2)::INT AS position, column_name AS feature
FROM (SELECT column_name, row_number() OVER () AS column_index FROM (DESCRIBE symptom_cases))
WHERE column_name NOT IN ('case_id', 'prognosis', 'recorded_at')
"""


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable names of the indicator columns."""
    cases, features = _training(spark, tables_dir)
    return vocabulary_frame(spark, features).select(
        "feature", display_name("feature").alias("display_name")
    )


DISPLAY_NAMES_SQL = f"""
SELECT column_name AS feature, {_DISPLAY_SQL.format(x='column_name')} AS display_name
FROM (DESCRIBE symptom_cases)
WHERE column_name NOT IN ('case_id', 'prognosis', 'recorded_at')
"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First rows by case id: id, class and the first four indicators."""
    cases, features = _training(spark, tables_dir)
    return prof.preview(cases, [ROLES.id_col, ROLES.target, *features[:4]], n=n, order_by=[ROLES.id_col])


def class_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and indicator, the share of the class's rows with it set."""
    cases, features = _training(spark, tables_dir)
    return prof.class_feature_profile(cases, features, ROLES.target)


CLASS_FEATURE_PROFILE_SQL = """
WITH long AS (
  SELECT prognosis, feature, v
  FROM (SELECT * FROM symptom_cases WHERE prognosis IS NOT NULL)
       UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at))))),
sizes AS (SELECT prognosis, count(*)::BIGINT AS n_rows FROM symptom_cases WHERE prognosis IS NOT NULL GROUP BY 1),
sets AS (SELECT prognosis, feature, count_if(v = 1)::BIGINT AS n_set FROM long GROUP BY 1, 2)
SELECT s.prognosis AS class_name, feature, n_rows, n_set, n_set / n_rows AS share
FROM sets s JOIN sizes z USING (prognosis)
WHERE n_set > 0
"""


def conflicting_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical clean indicator vectors labelled with more than one class."""
    cases, features = _training(spark, tables_dir)
    return prof.conflicting_vectors(cases, features, ROLES.target)


CONFLICTING_VECTORS_SQL = """
WITH vocab AS (
  SELECT column_name AS feature, row_number() OVER () AS pos FROM (DESCRIBE symptom_cases)),
rows AS (
  SELECT row_number() OVER () AS rid, * FROM symptom_cases WHERE prognosis IS NOT NULL),
long AS (
  SELECT rid, prognosis, feature, v
  FROM rows UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (rid, case_id, prognosis, recorded_at))))),
clean AS (
  SELECT rid FROM long GROUP BY rid HAVING bool_and(v IS NOT NULL AND v IN (0, 1))),
vectors AS (
  SELECT l.rid, any_value(l.prognosis) AS prognosis,
         coalesce(list(l.feature ORDER BY vocab.pos) FILTER (WHERE v = 1), []) AS set_features
  FROM long l JOIN clean USING (rid) JOIN vocab USING (feature)
  GROUP BY l.rid)
SELECT set_features, count(*)::BIGINT AS n_rows, list_sort(list_distinct(list(prognosis))) AS classes
FROM vectors GROUP BY set_features
HAVING count(DISTINCT prognosis) >= 2
"""


def duplicate_case_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows delivered more than once, with their copy counts.

    The deduplicated table, with the copies of each row as ``n_copies``, is
    written to ``out_dir``, a new folder.
    """
    cases, _ = _training(spark, tables_dir)
    rows = prof.counted_rows(cases)
    path = out_dir or new_work_dir(spark, "deduplicated_cases")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).where("n_copies > 1").select(col(ROLES.id_col), "n_copies")


def late_case_audit(spark: SparkSession, tables_dir: str, hours: int = 1, block: int = 100_000) -> DataFrame:
    """Per class and day, the cases that were delivered late.

    A case is late if, at its first delivery, an earlier line of the same file
    was recorded more than ``hours`` later. The latest time so far is taken
    within blocks of lines and then over the blocks before, so a long file is
    never one group.
    """
    cases = read_training_cases(spark, tables_dir).groupBy("case_id").agg(
        F.any_value(col(ROLES.target)).alias("class_name"), F.any_value("recorded_at").alias("recorded_at")
    )
    # Case files compress so well that the cases look small enough to copy to every
    # task. They grow with the table, so both sides are sorted instead.
    lines = spark.read.parquet(table_path(tables_dir, "case_deliveries")).join(cases.hint("merge"), "case_id")
    lines = lines.withColumn("block", F.floor(F.col("delivery_id") / block))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_id", "block").agg(F.max("recorded_at").alias("latest"))
    blocks = blocks.select(
        "file_id", "block", F.max("latest").over(earlier(Window.partitionBy("file_id").orderBy("block"))).alias("before")
    )
    within = F.max("recorded_at").over(earlier(Window.partitionBy("file_id", "block").orderBy("delivery_id")))
    seen = lines.withColumn("within", within).join(blocks, ["file_id", "block"])
    late = F.col("recorded_at") < F.greatest("within", "before") - F.expr(f"INTERVAL {int(hours)} HOURS")
    firsts = seen.groupBy("case_id").agg(
        F.min_by(F.struct("class_name", "recorded_at", F.coalesce(late, F.lit(False)).alias("late")), "delivery_id").alias("c")
    )
    n_late = F.count_if("c.late")
    return (
        firsts.filter("c.recorded_at is not null")
        .groupBy(F.col("c.class_name").alias("class_name"), utc_date(F.col("c.recorded_at")).alias("day"))
        .agg(F.count("*").alias("n_cases"), n_late.alias("n_late"), (n_late / F.count("*")).alias("late_share"))
    )


DUPLICATE_CASE_ROWS_SQL = """
SELECT any_value(case_id) AS case_id, count(*)::BIGINT AS n_copies
FROM symptom_cases t
GROUP BY t
HAVING count(*) > 1
"""


def class_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class strings of both case tables that differ only in spacing or case."""
    cases, _ = _training(spark, tables_dir)
    holdout = read_holdout_cases(spark, tables_dir)
    return prof.class_label_variants([cases, holdout], ROLES.target)


CLASS_LABEL_VARIANTS_SQL = """
WITH raw AS (
  SELECT prognosis FROM symptom_cases WHERE prognosis IS NOT NULL
  UNION ALL SELECT prognosis FROM holdout_cases WHERE prognosis IS NOT NULL),
counts AS (
  SELECT prognosis AS class_name, lower(trim(regexp_replace(prognosis, '\\s+', ' ', 'g'))) AS normal_form,
         count(*)::BIGINT AS n
  FROM raw GROUP BY prognosis)
SELECT class_name, normal_form, n FROM counts
WHERE normal_form IN (SELECT normal_form FROM counts GROUP BY 1 HAVING count(*) > 1)
"""


def training_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long profile of pooled training and held-out cases from one scan."""
    cases, features = _training(spark, tables_dir)
    holdout = read_holdout_cases(spark, tables_dir)
    pooled = union_by_name(cases, holdout)
    return prof.data_profile(pooled, features, ROLES.target)


def active_feature_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training row, the names of its set indicators and their count."""
    cases, features = _training(spark, tables_dir)
    return validation.active_features(cases, features, ROLES.id_col)


def evidence_gate(spark: SparkSession, tables_dir: str, min_active: int = 3) -> DataFrame:
    """Per training row, whether at least ``min_active`` indicators are set."""
    cases, features = _training(spark, tables_dir)
    return validation.evidence_gate(cases, features, min_active, ROLES.id_col)


def case_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined training rows with reasons; clean rows go to their own table
    below ``out_dir``, a new folder."""
    cases, features = _training(spark, tables_dir)
    quarantined = validation.split_quarantine(
        cases, features, out_dir or new_work_dir(spark, "case_quarantine"), ROLES.target
    ).where(F.col("outcome") == validation.QUARANTINED)
    return quarantined.select(col(ROLES.id_col), "reason", F.col("n_bad_flags").cast("int"))


def training_table_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table that models should train on: each case once, class spellings merged.

    Spellings that differ only in white space or letter case are one class, named
    like the most frequent of them. Below ``out_dir``, a new folder, are the
    ``training`` table with all indicators, the checked ``cases`` (those set aside
    under ``outcome=quarantined``, with reasons) and the ``spellings``, as they were
    stored, with the class each was merged into.
    """
    root = out_dir or new_work_dir(spark, "training_table")
    cases, features = _training(spark, tables_dir)
    checked = validation.split_quarantine(
        cases.dropDuplicates([ROLES.id_col]), features, f"{root}/cases", ROLES.target
    )
    clean = checked.where(F.col("outcome") == validation.CLEAN).withColumn("spelling", normal_key(col(ROLES.target)))
    counts = clean.groupBy(col(ROLES.target).alias("stored"), "spelling").agg(F.count("*").alias("n_cases"))
    names = (
        counts.groupBy("spelling")
        .agg(F.sum("n_cases").alias("n_cases"))
        .groupBy(F.lower("spelling").alias("form"))
        .agg(F.min(F.struct(-F.col("n_cases"), F.col("spelling").alias("class_name")))["class_name"].alias("class_name"))
    )
    spellings = counts.join(names, F.lower("spelling") == F.col("form")).select(
        F.col("stored").alias("spelling"), "class_name", "n_cases"
    )
    spellings.write.mode("errorifexists").parquet(f"{root}/spellings")
    merged = spark.read.schema(spellings.schema).parquet(f"{root}/spellings").select("spelling", "class_name")
    training = clean.drop("spelling").join(merged, col(ROLES.target) == F.col("spelling")).select(
        col(ROLES.id_col), "class_name", col(ROLES.time_col), count_set(features).cast("int").alias("n_set"), *map(col, features)
    )
    training.write.mode("errorifexists").parquet(f"{root}/training")
    return spark.read.schema(training.schema).parquet(f"{root}/training").select(training.columns[:4])


TRAINING_TABLE_BUILD_SQL = """
WITH cases AS (SELECT DISTINCT ON (case_id) * FROM symptom_cases),
flags AS (
  SELECT case_id, v FROM cases
  UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at))))),
usable AS (
  SELECT case_id, count_if(v = 1)::INT AS n_set FROM flags
  GROUP BY case_id HAVING count_if(v IS NULL OR v NOT IN (0, 1)) = 0),
kept AS (
  SELECT case_id, trim(regexp_replace(prognosis, '\\s+', ' ', 'g')) AS spelling, recorded_at, n_set
  FROM cases JOIN usable USING (case_id)
  WHERE trim(regexp_replace(prognosis, '\\s+', ' ', 'g')) <> ''),
names AS (
  SELECT lower(spelling) AS form, spelling AS class_name FROM kept GROUP BY spelling
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1)
SELECT case_id, class_name, recorded_at, n_set FROM kept JOIN names ON lower(spelling) = form
"""


def union_column_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns present in only one of the training and held-out tables."""
    train = spark.read.parquet(table_path(tables_dir, "symptom_cases"))
    holdout = spark.read.parquet(table_path(tables_dir, "holdout_cases"))
    return column_mismatch(spark, train, holdout, "symptom_cases", "holdout_cases")


UNION_COLUMN_MISMATCH_SQL = """
WITH a AS (SELECT column_name FROM (DESCRIBE symptom_cases)),
     b AS (SELECT column_name FROM (DESCRIBE holdout_cases))
SELECT column_name, 'symptom_cases' AS only_in FROM a WHERE column_name NOT IN (SELECT column_name FROM b)
UNION ALL
SELECT column_name, 'holdout_cases' FROM b WHERE column_name NOT IN (SELECT column_name FROM a)
"""


def case_union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and held-out cases stacked by column name, repeats kept."""
    train = spark.read.parquet(table_path(tables_dir, "symptom_cases"))
    holdout = spark.read.parquet(table_path(tables_dir, "holdout_cases"))
    mismatch = [c for c in train.columns if c not in holdout.columns] + [
        c for c in holdout.columns if c not in train.columns
    ]
    if mismatch:
        raise ColumnMismatchError(f"case tables differ in columns {mismatch}")
    cases = read_training_cases(spark, tables_dir).withColumn("source", F.lit("train"))
    held = read_holdout_cases(spark, tables_dir).withColumn("source", F.lit("holdout"))
    features = indicator_columns(cases.drop("source"), ROLES)
    pooled = union_by_name(cases, held)
    return pooled.select(
        col(ROLES.id_col), "source", col(ROLES.target), count_set(features).cast("int").alias("n_set")
    )


CASE_UNION_BY_NAME_SQL = """
WITH pooled AS (SELECT 'train' AS source, * FROM symptom_cases
                UNION ALL BY NAME SELECT 'holdout' AS source, * FROM holdout_cases),
numbered AS (SELECT row_number() OVER () AS rid, * FROM pooled),
flags AS (
  SELECT rid, count_if(v = 1)::INT AS n_set
  FROM numbered UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (rid, source, case_id, prognosis, recorded_at))))
  GROUP BY rid)
SELECT case_id, source, prognosis, n_set FROM numbered JOIN flags USING (rid)
"""


def holdout_unseen_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out class strings never seen in training, with their row counts."""
    train = read_training_cases(spark, tables_dir).select(col(ROLES.target))
    holdout = read_holdout_cases(spark, tables_dir).select(col(ROLES.target))
    seen = train.where(col(ROLES.target).isNotNull()).select(col(ROLES.target).alias("class_name")).distinct()
    held = (
        holdout.where(col(ROLES.target).isNotNull())
        .groupBy(col(ROLES.target).alias("class_name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return held.join(seen, "class_name", "left_anti")


HOLDOUT_UNSEEN_CLASSES_SQL = """
SELECT prognosis AS class_name, count(*)::BIGINT AS n FROM holdout_cases
WHERE prognosis IS NOT NULL AND prognosis NOT IN (SELECT prognosis FROM symptom_cases WHERE prognosis IS NOT NULL)
GROUP BY prognosis
"""


SCHEMA_LISTING_SQL = """
SELECT (row_number() OVER ())::INT AS position, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type
FROM (DESCRIBE symptom_cases)
"""

PREVIEW_ROWS_SQL = """
SELECT case_id, prognosis, watery_eyes, ringing_ears, fatigue, toe_swelling
FROM symptom_cases ORDER BY case_id LIMIT 20
"""

# Per-row indicator statistics of symptom_cases, keyed by row number.
_ROW_FLAGS_SQL = """
numbered AS (SELECT row_number() OVER () AS rid, * FROM symptom_cases),
row_flags AS (
  SELECT rid, count_if(v = 1)::INT AS n_set, count_if(v IS NULL)::INT AS n_null,
         count_if(v IS NULL OR v NOT IN (0, 1))::INT AS n_bad
  FROM numbered UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (rid, case_id, prognosis, recorded_at))))
  GROUP BY rid)"""

EVIDENCE_GATE_SQL = f"""
WITH {_ROW_FLAGS_SQL}
SELECT case_id, n_set AS n_selected, n_set >= 3 AS eligible FROM numbered JOIN row_flags USING (rid)
"""

ACTIVE_FEATURE_LISTS_SQL = f"""
WITH {_ROW_FLAGS_SQL},
vocab AS (SELECT column_name AS feature, row_number() OVER () AS pos FROM (DESCRIBE symptom_cases)),
sets AS (
  SELECT rid, list(feature ORDER BY pos) AS selected
  FROM numbered UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (rid, case_id, prognosis, recorded_at))))
  JOIN vocab USING (feature) WHERE v = 1 GROUP BY rid)
SELECT case_id, coalesce(selected, []) AS selected, n_set AS n_selected
FROM numbered JOIN row_flags USING (rid) LEFT JOIN sets USING (rid)
"""

CASE_QUARANTINE_SQL = f"""
WITH {_ROW_FLAGS_SQL}
SELECT case_id,
       CASE WHEN prognosis IS NULL OR trim(regexp_replace(prognosis, '\\s+', ' ', 'g')) = '' THEN 'null_class'
            WHEN n_null > 0 THEN 'null_flag' ELSE 'non_binary_flag' END AS reason,
       n_bad AS n_bad_flags
FROM numbered JOIN row_flags USING (rid)
WHERE prognosis IS NULL OR trim(regexp_replace(prognosis, '\\s+', ' ', 'g')) = '' OR n_bad > 0
"""

TRAINING_DATA_PROFILE_SQL = """
WITH pooled AS (SELECT * FROM symptom_cases UNION ALL BY NAME SELECT * FROM holdout_cases),
flags AS (
  SELECT feature, count_if(v IS NULL)::BIGINT AS n_null, count_if(v IS NOT NULL AND v NOT IN (0, 1))::BIGINT AS n_nb,
         count_if(v = 1)::BIGINT AS n_one
  FROM pooled UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at))))
  GROUP BY feature)
SELECT 'shape' AS section, 'rows' AS item, count(*)::BIGINT AS value FROM pooled
UNION ALL SELECT 'shape', 'columns', (SELECT count(*) FROM (DESCRIBE symptom_cases))::BIGINT
UNION ALL SELECT 'class', prognosis, count(*)::BIGINT FROM pooled GROUP BY prognosis
UNION ALL SELECT 'nulls', 'case_id', count_if(case_id IS NULL)::BIGINT FROM pooled
UNION ALL SELECT 'nulls', 'prognosis', count_if(prognosis IS NULL)::BIGINT FROM pooled
UNION ALL SELECT 'nulls', 'recorded_at', count_if(recorded_at IS NULL)::BIGINT FROM pooled
UNION ALL SELECT 'nulls', feature, n_null FROM flags
UNION ALL SELECT 'non_binary', feature, n_nb FROM flags
UNION ALL SELECT 'flag_total', feature, n_one FROM flags
"""
