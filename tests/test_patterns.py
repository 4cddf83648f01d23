"""Call patterns, product pairs and amount buckets on small rows made up for the tests."""

import re

from pyspark.sql import functions as F

from tests.conftest import rows
from wicker.operators.keyed import lookup_rows
from wicker.plans.call_patterns import peak_concurrent_calls, return_calls
from wicker.plans.orders import amount_bucket, exact_sum

CALLS = "row_key string, phone string, dnum string, length string, type string, ts timestamp"


def _calls(spark, *calls):
    made = [(f"k{i}", "p", dnum, length, kind, None) for i, (dnum, length, kind, _) in enumerate(calls)]
    times = {f"k{i}": c[3] for i, c in enumerate(calls)}
    at = F.create_map(*[F.lit(x) for pair in times.items() for x in pair])
    return spark.createDataFrame(made, CALLS).withColumn("ts", at[F.col("row_key")].cast("timestamp"))


def test_peaks_cross_midnight_and_touching_calls_do_not_overlap(spark):
    table = _calls(
        spark, ("a", "7200", "0", "2018-01-01 23:00:00"), ("b", "60", "1", "2018-01-02 00:30:00"),
        ("c", "60", "0", "2018-01-02 00:31:00"), ("d", "0", "0", "2018-01-02 00:31:10"), ("e", "12s", "0", "2018-01-02 00:31:20"),
    )
    got = peak_concurrent_calls(table).select("peak_calls", F.date_format("peak_start", "dd HH:mm")).first()
    assert tuple(got) == (2, "02 00:30")


def test_a_call_of_endless_length_never_ends(spark):
    table = _calls(spark, ("a", "9" * 40, "0", "2018-01-01 00:00:00"), ("b", "1", "0", "2019-01-01 00:00:00"))
    assert peak_concurrent_calls(table).first()["peak_calls"] == 2


def test_return_calls_on_the_same_and_on_later_days(spark):
    table = _calls(
        spark, ("a", "1", "1", "2018-01-01 10:00:00"), ("a", "1", "1", "2018-01-01 10:00:05"), ("a", "1", "0", "2018-01-01 10:00:09"),
        ("a", "1", "1", "2018-01-01 11:00:00"), ("a", "1", "0", "2018-01-09 11:00:00"), ("a", "1", "1", "2018-01-10 00:00:00"),
        ("b", "1", "0", "2018-01-11 00:00:00"), (None, "1", "1", "2018-01-01 12:00:00"),
    )
    assert [r["wait_seconds"] for r in return_calls(table).orderBy("ts").collect()] == [9, 4, 8 * 86400, None]


def test_amount_buckets_of_any_length(spark):
    texts = {"222.8": "1e2", "1000": "1e3", "01000.0": "1e3", "7": "1e0", "0.05": "1e-2", "0.5": "1e-1", "000.000": "0", "0": "0",
             "1" + "0" * 400: "1e400", "0." + "0" * 50 + "1": "1e-51", "10.01": "1e1"}
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in table.select("t", amount_bucket(F.col("t"))).collect()} == texts


def test_totals_of_very_long_and_very_small_amounts(spark):
    table = spark.createDataFrame([("a", 1e27), ("a", 1.0), ("b", 1.2345e-13), ("c", 0.1), ("c", 0.2)], "g string, amount double")
    assert {r[0]: r[1] for r in table.groupBy("g").agg(exact_sum()).collect()} == {"a": 1e27 + 1, "b": 1.2345e-13, "c": 0.3}


def test_lookup_by_a_table_of_keys(spark):
    cells = spark.createDataFrame(
        [("1", "cf", "age", "3", 1), ("1", "cf", "age", "4", 2), ("2", "cf", "note", "n", 1), ("3", "cf", "age", "", 1), ("4", "cf", "age", "9", 1)],
        "row_key string, family string, qualifier string, value string, version long",
    )
    keys = spark.createDataFrame([("1",), ("1",), ("2",), ("3",), ("none",), (None,)], "row_key string")
    assert rows(lookup_rows(cells, keys, {"age": ("cf", "age")})) == [("1", "4"), ("3", "")]
