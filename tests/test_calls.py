"""Call keys, lenient dates and call scans on small rows built in the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import rows
from wicker.functions.dates import is_calendar_time, lenient_epoch_millis, lenient_timestamp
from wicker.functions.keys import call_row_key
from wicker.operators import keyed as K
from wicker.plans import calls as C

UTC = dt.timezone.utc


def _calls(spark, records):
    """Raw call rows made up for the test."""
    return spark.createDataFrame(records, C.RAW_COLUMNS and "phone string, dnum string, length string, type string, date string, ingested_at timestamp")


def test_lenient_dates_roll_over(spark):
    df = spark.createDataFrame([("20180500000000",), ("20180230010203",), ("20180000025715",), ("2018050100000",), (None,)], "date string")
    got = [r[0] for r in df.select(lenient_timestamp(F.col("date"))).collect()]
    expect = [dt.datetime(2018, 4, 30), dt.datetime(2018, 3, 2, 1, 2, 3), dt.datetime(2017, 11, 30, 2, 57, 15), None, None]
    assert [g.replace(tzinfo=None) if g else None for g in got] == expect
    assert lenient_epoch_millis("20180500000000") == 1525046400000


def test_row_key_in_a_zone(spark):
    df = spark.createDataFrame([("15800000121", "20180000025715")], "phone string, date string")
    key = df.select(call_row_key(F.col("phone"), lenient_timestamp(F.col("date"), "+08:00"))).first()[0]
    assert key == "15800000121_9223370524872940807"
    assert lenient_epoch_millis("20180000025715", "Asia/Shanghai") == 9223372036854775807 - 9223370524872940807


def test_calendar_check(spark):
    df = spark.createDataFrame([("20180230010203",), ("20180228235959",), ("20181301000000",), ("20180101240000",)], "date string")
    assert [r[0] for r in df.select(is_calendar_time(F.col("date"))).collect()] == [False, True, False, False]


def test_index_keeps_latest_write_and_quarantines_bad_dates(spark):
    t0 = dt.datetime(2018, 5, 1, tzinfo=UTC)
    raw = _calls(
        spark,
        [
            ("15800000001", "17700000001", "10", "0", "20180301000000", t0),
            ("15800000001", "17700000002", "11", "1", "20180301000000", t0 + dt.timedelta(hours=1)),
            ("15800000001", "17700000003", "12", "0", "20180301000000", t0),
            ("15800000001", None, None, None, "2018-03-01", t0),
            ("15800000001", None, None, None, None, t0),
        ],
    )
    table = C.index_calls(raw).collect()
    assert len(table) == 1
    assert table[0]["dnum"] == "17700000002"


def test_period_and_scan_from_key(spark):
    t0 = dt.datetime(2018, 6, 1, tzinfo=UTC)
    raw = _calls(
        spark,
        [
            ("15800000121", "a", "1", "0", "20180301000000", t0),
            ("15800000121", "b", "1", "0", "20180515000000", t0),
            ("15800000122", "c", "1", None, "20180515000000", t0),
        ],
    )
    table = C.index_calls(raw)
    start = C.scan_start_key("15800000121", "20180500000000")
    scanned = [r.dnum for r in table.where(F.col("row_key") >= start).orderBy("row_key").collect()]
    assert scanned == ["a", "c"]
    may = C.calls_in_period(table, "15800000121", "2018-05-01 00:00:00", "2018-06-01 00:00:00")
    assert [r.dnum for r in may.collect()] == ["b"]
    assert sorted(r.dnum for r in C.calls_by_type(table, "0").collect()) == ["a", "b", "c"]
    assert sorted(r.dnum for r in C.calls_by_type(table, "0", "15800000122").collect()) == ["c"]


def test_published_call_table_serves_the_queries(spark, sf0001, scratch):
    table_path, _ = C.run_call_records_index_job(
        spark, os.path.join(sf0001, "call_records.parquet"), os.path.join(scratch, "calls"), os.path.join(scratch, "q")
    )
    table = C.published_calls(spark, os.path.join(scratch, "calls"))
    assert rows(table) == rows(C.call_records_index_query(spark, sf0001))
    start = C.scan_start_key()
    scanned = K.scan_from(table, start).select("row_key", "phone", "dnum", "length", "type", "date")
    assert "GreaterThanOrEqual(row_key," in scanned._jdf.queryExecution().executedPlan().toString()
    assert rows(scanned) == rows(C.calls_scan_from_key_query(spark, sf0001))
    assert rows(C.calls_by_type(table, "0", C.DEFAULT_PHONE)) == rows(C.subscriber_outgoing_calls_query(spark, sf0001))


def test_scan_in_key_order_moves_calls_once(spark, sf001):
    from wicker.plans.calls import calls_scan_from_key_query

    found = calls_scan_from_key_query(spark, sf001)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    keys = [r.row_key for r in found.collect()]
    assert keys and keys == sorted(keys)
