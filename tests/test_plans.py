"""Plan properties: no Python in any query, pruned scans, pushed filters, bounded windows."""

from __future__ import annotations

import inspect

import pytest

from restock.plans import catalog

QUERIES = [name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
           if fn.__module__ == catalog.__name__ and not name.startswith("_")
           and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_demand_reads_only_the_needed_order_fields(spark, small_dir):
    plan = _plan(catalog.demand_by_sku(spark, small_dir))
    assert "ReadSchema: struct<source_file:string,items:array<struct<sku:string,quantity:bigint>>>" in plan
    assert "order_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_case_size_filter_reaches_the_product_scan(spark, small_dir):
    plan = _plan(catalog.replenishment(spark, small_dir))
    assert "PushedFilters: [IsNotNull(case_size), GreaterThan(case_size,0)" in plan


def test_top_k_uses_a_per_task_limit(spark, small_dir):
    assert "WindowGroupLimit" in _plan(catalog.top_reorders(spark, small_dir))
    assert "WindowGroupLimit" in _plan(catalog.top_skus_by_demand(spark, small_dir))


def test_no_cross_products(spark, small_dir):
    for name in QUERIES:
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
