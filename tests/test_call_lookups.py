"""Lookups in the published call table read few of its row groups."""

import random

import pytest

from tests.conftest import rows
from wicker.operators.layout import clustered_by_area, curve_position, quantile_bounds
from wicker.plans.call_lookups import  calls_by_contact, run_call_area_job
from wicker.plans.calls import published_calls, run_call_records_index_job
from wicker.sources.tables import table_path


def scanned_rows(df) -> int:
    """Rows of the row groups and pages that a filtered scan did not skip."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def table_root(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("calls"))
    run_call_records_index_job(spark, table_path(sf001, "call_records"), f"{root}/calls", f"{root}/bad", rows_per_group=500)
    run_call_area_job(spark, f"{root}/calls", f"{root}/areas")
    return root


def test_contacts_are_found_by_bloom_filter(spark, table_root):
    table = published_calls(spark, f"{table_root}/calls")
    total = table.count()
    # Between the least and the greatest number of every row group, but in none of them.
    assert scanned_rows(calls_by_contact(table, ["17750000000x"])) < total / 20
    rare = table.groupBy("dnum").count().where("count = 1 and dnum is not null").orderBy("dnum").first()["dnum"]
    found = calls_by_contact(table, [rare, rare, "no number"])
    assert found.count() == 1 and scanned_rows(found) < total / 10
    # The same holds for long lists of numbers.
    assert scanned_rows(calls_by_contact(table, [f"177500000{k:02d}x" for k in range(50)])) < total / 4


def test_rows_stay_whole_when_laid_out_by_area(spark):
    rng = random.Random(2)
    made = [(rng.choice([None, "hot", "hot", f"k{rng.randrange(50)}"]), rng.choice([None, rng.randrange(100)])) for _ in range(2000)]
    table = spark.createDataFrame(made, "a string, b int")
    assert rows(clustered_by_area(table, ["a", "b"])) == sorted(made, key=repr)
    assert clustered_by_area(table.limit(0), ["a", "b"]).count() == 0
    spread = table.select(curve_position(["a", "b"], quantile_bounds(table, ["a", "b"], 3), 3).alias("p"))
    assert 20 < spread.distinct().count() <= 64
