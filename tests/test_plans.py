"""Physical plans: filters reach the Parquet scan, and no plan pairs every row with every row or
runs Python row by row."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from wicker.operators import keyed as K
from wicker.plans import calls, friends, keyed_tables, orders, quality, traffic, usage, words
from wicker.sources.keyed_store import KeyedTable

# Queries that run iterations eagerly while being built; their per-round plans are joins and
# aggregations checked by the graph tests.
ITERATIVE = {"call_graph_components_query", "friend_connected_components_query", "friend_pagerank_query", "friend_hop_distance_query"}

QUERIES = [
    (module.__name__.rsplit(".", 1)[-1], name, fn)
    for module in (words, traffic, orders, keyed_tables, calls, friends, quality, usage)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_query") and fn.__module__ == module.__name__ and name not in ITERATIVE
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", QUERIES, ids=[f"{m}.{n}" for m, n, _ in QUERIES])
def test_no_cartesian_or_row_python(spark, sf0001, module, name, fn):
    plan = _plan(fn(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{module}.{name} plans {bad}"


def test_call_filters_reach_the_scan(spark, sf0001):
    raw = calls.raw_calls(spark, sf0001)
    plan = raw.where(F.col("phone") == "15800990001").select("phone", "date")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(phone), EqualTo(phone,15800990001)]" in plan
    assert "ReadSchema: struct<phone:string,date:string>" in plan


def test_key_scans_on_a_published_table_are_pushed(spark, sf0001, scratch):
    root = os.path.join(scratch, "student")
    KeyedTable(root).publish(keyed_tables.stored(spark, sf0001, "student"))
    cells = KeyedTable(root).read(spark)
    ranged = _plan(K.scan_range(cells, "101", "103"))
    assert "GreaterThanOrEqual(row_key,101)" in ranged and "LessThan(row_key,103)" in ranged
    prefixed = _plan(K.scan_prefix(cells, "12"))
    assert "StringStartsWith(row_key,12)" in prefixed
    rows_df = K.cells_to_rows(cells, {"name": ("cf", "name"), "age": ("cf", "age")})
    filtered = K.filter_all(rows_df, [K.equals_or_absent("age", "23")])
    assert "row_key" in _plan(filtered)
