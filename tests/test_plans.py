"""Physical plans: built-in operators only, no nested-loop joins, single scans where promised."""

import os
import re

import pytest

from deskmetrics.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")

BATCH_JOBS = [
    "role_history", "active_agents", "active_agents_timeline", "first_level_resolution",
    "single_contact_resolution", "ticket_turnaround", "resolution_rates", "open_backlog_daily",
    "role_backlog_daily", "first_response_hours", "role_handoffs", "role_dwell_hours",
    "reassignment_counts", "turnaround_by_sla_priority", "refresh_window", "refresh_replay",
    "export_reconciliation", "ticket_scan", "relevant_roles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_loop_joins(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [n for n in PYTHON_NODES + LOOP_JOINS if n in plan]


@pytest.mark.parametrize("name", ["role_assignments", "ticket_participants", "journal_targets"])
def test_one_journal_scan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("journal.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "active_agents_timeline", "role_backlog_daily", "first_level_resolution", "fls_rates_by_role", "escalation_details",
        "reassignment_counts", "role_as_of", "role_activity_monthly", "role_handoffs", "role_dwell_hours", "ranked_roles",
    ],
)
def test_payloads_are_parsed_once(spark, data_dir, name):
    # Without adaptive execution, shuffle reuse is decided when planning and shows in the plan.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Each parse emits its targets through one generator; other uses read a reused shuffle.
    assert plan.count("Generate inline") == 1
