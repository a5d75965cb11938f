"""Which indicators go together, and which of them point to a class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagrank.functions.columns import col, set_names
from flagrank.operators import requests as rq
from flagrank.operators.increments import CaseProfile
from flagrank.operators.rules import minimal_rules
from flagrank.operators.vocabulary import CaseRoles, indicator_columns
from flagrank.session import new_work_dir, stored
from flagrank.sources.tables import read_requests, read_training_cases, table_path

ROLES = CaseRoles()


def indicator_rules(spark: SparkSession, tables_dir: str, min_share: float = 0.01, min_confidence: float = 0.9) -> DataFrame:
    """The smallest sets of indicators that nearly always mean one class.

    Each case counts once; a missing or invalid indicator is not set."""
    cases = read_training_cases(spark, tables_dir)
    # Copies are found among short rows, not among those with all indicator columns.
    sets = cases.select(
        col(ROLES.id_col), col(ROLES.target).alias("class_name"), set_names(indicator_columns(cases, ROLES)).alias("names")
    ).dropDuplicates([ROLES.id_col])
    sets = sets.filter("class_name is not null").select("class_name", "names")
    return minimal_rules(stored(sets, "indicator_sets"), min_share, min_confidence)


def symptom_suggestions(spark: SparkSession, tables_dir: str, min_active: int = 3, k: int = 5) -> DataFrame:
    """For requests with too few known names, the ``k`` indicators that most often
    go with those named.

    Requests that name the same indicators are answered together. A case is
    matched by the small sets it holds that were asked for, so it meets no other.
    """
    cases = read_training_cases(spark, tables_dir)
    vocabulary = indicator_columns(cases, ROLES)
    requests = rq.first_arrivals(read_requests(spark, tables_dir).select("request_id", "received_at", "selected"))
    named = F.array_sort(rq.known_names(F.col("selected"), vocabulary))
    rejected = stored(requests.select("request_id", named.alias("named")).filter(F.size("named") < min_active), "rejected_requests")
    asked = stored(rejected.select("named").distinct(), "asked_sets")

    sets = cases.dropDuplicates([ROLES.id_col]).select(F.array_sort(set_names(vocabulary)).alias("names"))
    sets = stored(sets.groupBy("names").agg(F.count("*").alias("n")), "indicator_sets")
    subsets = F.array(F.array().cast("array<string>"))
    for _ in range(min_active - 1):  # each step adds one later name to the sets so far
        grown = F.flatten(
            F.transform(subsets, lambda s: F.transform(
                F.filter("names", lambda x: (F.size(s) == 0) | (x > F.element_at(s, -1))), lambda x: F.concat(s, F.array(x))
            ))
        )
        subsets = F.array_distinct(F.concat(subsets, grown))
    matching = sets.select("names", "n", F.explode(subsets).alias("named")).join(asked, "named")
    counts = matching.select("named", "n", F.explode(F.concat(F.array(F.lit(None)), "names")).alias("feature"))
    counts = stored(counts.groupBy("named", "feature").agg(F.sum("n").alias("n_also")), "matching_cases")
    totals = counts.filter("feature is null").select("named", F.col("n_also").alias("n_matching"))
    order = Window.partitionBy("named").orderBy(F.desc("n_also"), "feature")
    ranked = (
        counts.filter(F.col("feature").isNotNull() & ~F.array_contains("named", F.col("feature")))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .join(totals, "named")
    )
    return rejected.join(ranked, "named").select("request_id", "rank", "feature", "n_matching", "n_also")


SYMPTOM_SUGGESTIONS_SQL = """
WITH vocab AS (SELECT list(column_name) AS names FROM (DESCRIBE symptom_cases)
               WHERE column_name NOT IN ('case_id', 'prognosis', 'recorded_at')),
cases AS (SELECT DISTINCT ON (case_id) * FROM symptom_cases),
flags AS (SELECT case_id, feature FROM cases
          UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at)))) WHERE v = 1),
sets AS (SELECT case_id, coalesce(list(feature) FILTER (WHERE feature IS NOT NULL), []) AS own
         FROM (SELECT case_id FROM cases) LEFT JOIN flags USING (case_id) GROUP BY case_id),
firsts AS (SELECT request_id, arg_min_null(selected, received_at) AS selected FROM symptom_requests GROUP BY request_id),
rejected AS (
  SELECT request_id, list_sort(list_distinct(list_filter(coalesce(selected, []),
           lambda x: x IS NOT NULL AND list_contains(v.names, x)))) AS named
  FROM firsts, vocab v),
asked AS (SELECT DISTINCT named FROM rejected WHERE len(named) < 3),
matching AS (SELECT named, own FROM asked JOIN sets ON list_has_all(own, named)),
totals AS (SELECT named, count(*)::BIGINT AS n_matching FROM matching GROUP BY named),
also AS (SELECT named, feature, count(*)::BIGINT AS n_also FROM (SELECT named, unnest(own) AS feature FROM matching)
         WHERE NOT list_contains(named, feature) GROUP BY named, feature),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY named ORDER BY n_also DESC, feature))::INT AS rank FROM also)
SELECT request_id, rank, feature, n_matching, n_also
FROM rejected JOIN ranked USING (named) JOIN totals USING (named) WHERE rank <= 5
"""


def incremental_case_profile(spark: SparkSession, tables_dir: str, state_dir: str | None = None, updates: int = 4) -> DataFrame:
    """Counts per class and indicator, kept in ``state_dir`` and brought up to date
    as case files are delivered.

    The delivered files are taken in ``updates`` turns by ascending file id; a turn
    reads only the cases of its own files. Files offered again change nothing.
    """
    cases = read_training_cases(spark, tables_dir)
    features = indicator_columns(cases, ROLES)
    lines = spark.read.parquet(table_path(tables_dir, "case_deliveries"))
    profile = CaseProfile(spark, state_dir or new_work_dir(spark, "case_profile"))
    ends = lines.agg(F.min("file_id").alias("first"), F.max("file_id").alias("last")).first()
    if ends.first is not None:
        turn = F.floor((F.col("file_id") - ends.first) * updates / (ends.last - ends.first + 1))
        for k in range(updates):
            delivered = lines.filter(turn == k).select(F.col("case_id").alias(ROLES.id_col))
            profile.update(cases.join(delivered, ROLES.id_col, "left_semi"), features)
    return profile.current()


INCREMENTAL_CASE_PROFILE_SQL = """
WITH cases AS (SELECT DISTINCT ON (case_id) * FROM symptom_cases WHERE case_id IN (SELECT case_id FROM case_deliveries))
SELECT prognosis AS class_name, feature, count(*)::BIGINT AS n_cases, count_if(v = 1)::BIGINT AS n_set,
       count_if(v IS NULL OR v NOT IN (0, 1))::BIGINT AS n_invalid
FROM cases UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (case_id, prognosis, recorded_at))))
GROUP BY prognosis, feature
"""
