"""Valid but unusual rows, and rules that must not depend on plans or batches. All rows are made up."""

from pyspark.sql import functions as F

from wicker.functions.fields import is_ascii_digits
from wicker.operators.aggregates import column_average, traffic_totals
from wicker.operators.graph import pagerank
from wicker.plans.calls import index_calls

RAW = "phone string, dnum string, length string, type string, date string, ingested_at timestamp"


def test_a_final_line_break_is_no_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "v string")
    assert [r[0] for r in rows.select(is_ascii_digits(F.col("v"))).collect()] == [True, False, False]


def test_calls_before_1970_have_keys(spark):
    raw = spark.sql("SELECT '158' phone, '177' dnum, '5' length, '0' type, '19691231235959' date, timestamp '2018-01-01' ingested_at")
    assert index_calls(raw).first()["row_key"] == f"158_{2**63 - 1 + 1000}"


def test_phone_filter_reaches_the_scan_of_raw_calls(spark, tmp_path):
    spark.createDataFrame([], RAW).write.parquet(str(tmp_path / "calls"))
    found = index_calls(spark.read.parquet(str(tmp_path / "calls"))).where("phone = '158'")
    assert "EqualTo(phone,158)" in found._jdf.queryExecution().executedPlan().toString()


def test_large_flows_whose_total_fits(spark):
    big = 2**62
    rows = [("a", big, big), ("a", -big, -big), ("a", 1, 2)]
    assert traffic_totals(spark.createDataFrame(rows, "phone string, up_flow long, down_flow long")).first()["total_flow"] == 3


def test_average_of_very_long_integers(spark):
    average = lambda *v: column_average(spark.createDataFrame([(x,) for x in v], "age string"), "age").first()["average"]
    assert average("9" * 20, "1") == 5e19 and average("1" + "0" * 45, "x") == 1e45 and average("1", "2") == 1.5


def test_pagerank_of_an_empty_graph(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    assert pagerank(empty.select(F.col("src").alias("name")), empty).count() == 0
