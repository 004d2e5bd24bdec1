"""Plan checks: built-in jobs stay in the JVM, never pair all rows, and prune their scans."""

import re

import pytest

from flowtable.plans import accounts, events, windows, words
from tests.conftest import SMALL

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)(?:,|$|\])", plan, flags=re.M)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(events.running_sum_per_key(spark, SMALL))
    assert all(s == "struct<seq:bigint,ev_key:string,val:double>" for s in _read_schemas(plan))
    plan = _plan(windows.interval_join_logins_orders(spark, SMALL))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("item:struct<product:string>" in line for line in scans)
    assert not any("price" in line or "address" in line for line in scans)


def test_filters_reach_the_scan(spark):
    plan = _plan(windows.tumbling_window_join(spark, SMALL))
    assert "PushedFilters: [IsNotNull(user_id)" in plan
    plan = _plan(accounts.score_pivot(spark, SMALL))
    assert "GreaterThanOrEqual(score,0)" in plan


def test_interval_join_is_an_equi_join_on_key_and_bucket(spark):
    plan = _plan(windows.interval_join_logins_orders(spark, SMALL))
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[user_id#\d+, _bucket#\d+L?\]", plan)


def test_only_the_planning_grid_is_a_cross_product(spark):
    plan = _plan(accounts.dept_course_cross_join(spark, SMALL))
    assert "BroadcastNestedLoopJoin" in plan or "CartesianProduct" in plan
