"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from pinwatch.queries import (
    behaviour,
    charts,
    checks,
    consolidation,
    detection,
    regions,
)

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query):
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_panel_shuffles_once_and_prunes_unused_columns(plan_of):
    plan = plan_of(consolidation.scored_panel)
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_sum" in plan
    assert "remark" not in plan and "received_at" not in plan
    assert plan.count("PushedFilters: [IsNotNull(pincode)]") == 3


def test_monthly_trend_does_not_shuffle_by_pincode(plan_of):
    shuffle_keys = re.findall(r"hashpartitioning\(.*", plan_of(charts.monthly_trend))
    assert shuffle_keys and not any("pincode" in key for key in shuffle_keys)


def test_filters_do_not_reparse_dates(plan_of):
    conditions = re.findall(
        "^Condition.*", plan_of(consolidation.scored_panel), re.MULTILINE
    )
    assert conditions and not any("date_text" in condition for condition in conditions)


@pytest.mark.parametrize(
    "query",
    [
        consolidation.monthly_feed_sums,
        checks.repeat_row_impact,
        checks.approx_active_pincodes,
        checks.null_cell_counts,
        detection.detection_summary,
        detection.threshold_sensitivity,
        behaviour.approx_metric_cutoffs,
        charts.trend_extremes,
    ],
    ids=lambda query: query.__name__,
)
def test_single_pass_queries_scan_each_feed_once(plan_of, query):
    assert count_plan_nodes(plan_of(query), "Scan parquet") == 3


@pytest.mark.parametrize(
    "query",
    [behaviour.churn_months, charts.metric_densities, detection.volume_curve],
    ids=lambda query: query.__name__,
)
def test_global_statistics_avoid_cross_joins_and_single_partition(plan_of, query):
    plan = plan_of(query)
    assert not any(name in plan for name in (*FORBIDDEN_OPERATORS, "SinglePartition"))


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert (
        count_plan_nodes(
            plan_of(detection.top_critical_months), "TakeOrderedAndProject"
        )
        == 1
    )
    assert "row_number(), 10, Partial" in plan_of(regions.district_audit_worklist)
