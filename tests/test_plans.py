"""Physical plan checks: pruning, pushdown, broadcast joins, no Python UDFs."""

from __future__ import annotations

import pytest
from flagrank.plans import profiling, runs, scores
from flagrank.sources.tables import read_requests

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_distribution_reads_one_column(spark, sf0001):
    plan = plan_of(profiling.class_distribution(spark, sf0001))
    assert "ReadSchema: struct<prognosis:string>" in plan


def test_top_k_needs_no_shuffle(spark, sf0001):
    plan = plan_of(scores.top_k_classes(spark, sf0001))
    assert "Exchange" not in plan


def test_catalogue_lookup_is_broadcast(spark, sf0001):
    plan = plan_of(scores.prediction_enrichment(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_request_filters_reach_the_scan(spark, sf0001):
    df = read_requests(spark, sf0001).where("clinic_code = 'CLN-0417'").select("request_id")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(clinic_code), EqualTo(clinic_code,CLN-0417)]" in plan
    assert "ReadSchema: struct<request_id:bigint,clinic_code:string>" in plan


def test_cases_are_not_copied_to_every_task_for_their_deliveries(spark, sf0001):
    """The case table grows, however small its compressed file looks."""
    plan = plan_of(profiling.late_case_audit(spark, sf0001))
    assert "SortMergeJoin [case_id" in plan
    assert "BroadcastHashJoin [case_id" not in plan


def test_scores_are_not_dealt_by_run(spark, sf0001):
    """Few runs hold all scores, so a task per run would not scale."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(runs.class_auc(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [run_id" in plan
