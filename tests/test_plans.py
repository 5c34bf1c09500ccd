"""Physical plans: no Python in the fact plans, broadcast manifests, pruned scans."""

from __future__ import annotations

import pytest

from ledgerflow.plans import analyses, jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["expense_summary", "top_growth", "period_totals", "market_share", "state_totals", "money_parse_errors"]
)
def test_fact_plans_stay_on_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_line_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.duplicate_lines(spark, small_dir))
    assert "ReadSchema: struct<file_path:string,data:string,reg_ans:string" in plan
    gate = _plan(jobs.gate_files(spark, small_dir))
    assert "ReadSchema: struct<file_path:string,descricao:string>" in gate


def test_manifest_joins_are_broadcast(spark, small_dir):
    plan = _plan(jobs.consolidate_ledger(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_uses_a_bounded_sort(spark, small_dir):
    fact = jobs.latest_fact(spark, small_dir)
    plan = analyses.top_states(fact)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 5" in plan
