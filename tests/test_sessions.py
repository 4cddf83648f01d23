"""Call sessions: equal to the SQL for one batch, many batches and after stops; state is dropped."""
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.test_check_sql import _normalise
from wicker.streaming.sessions import STREAMING_CALL_SESSIONS_SQL, call_sessions_stream, read_call_sessions
from wicker.streaming.sessions import merge_sessions, new_spans, streaming_call_sessions_query


def test_sessions_match_sql(spark, duck, sf001):
    want = _normalise(duck.execute(STREAMING_CALL_SESSIONS_SQL).fetchall())
    assert _normalise(rows(streaming_call_sessions_query(spark, sf001))) == want


def test_gap_late_rows_and_repeats(spark, scratch):
    # Made up: calls at the edges of the gap and of the time that a row may be late.
    made = [("p", "20180101000000", "00:00:01"), ("p", "20180101001000", "00:10:00"), ("p", "20180101001000", "00:10:00"),
            ("p", "20180101002001", "00:20:05"), ("p", "20180101003000", "01:30:00"), ("p", "20180101004000", "01:40:01"),
            ("p", "20180132000000", "02:00:00"), ("p", "bad", "02:00:00"), ("p", None, "02:00:00")]
    table = spark.createDataFrame(made, "phone string, date string, at string").select(
        "phone", *[F.lit(None).cast("string").alias(c) for c in ("dnum", "length", "type")], "date",
        F.concat(F.lit("2018-01-01 "), "at").cast("timestamp").alias("ingested_at"),
    )
    table.write.parquet(f"{scratch}/in")
    call_sessions_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")
    found = read_call_sessions(spark, f"{scratch}/out").select(
        F.date_format("session_start", "MM-dd HH:mm:ss"), F.date_format("last_call", "MM-dd HH:mm:ss"), "calls"
    )
    assert rows(found) == [
        ("01-01 00:00:00", "01-01 00:10:00", 2), ("01-01 00:20:01", "01-01 00:30:00", 2), ("02-01 00:00:00", "02-01 00:00:00", 1),
    ]


def _calls(spark, made):
    """Call records of 1 January 2018 from (phone, time of call, time of arrival), all made up."""
    return spark.createDataFrame(made, "phone string, time string, at string").select(
        "phone", *[F.lit(None).cast("string").alias(c) for c in ("dnum", "length", "type")],
        F.concat(F.lit("20180101"), F.replace("time", F.lit(":"), F.lit(""))).alias("date"),
        F.concat(F.lit("2018-01-01 "), "at").cast("timestamp").alias("ingested_at"),
    )


def test_many_calls_are_summed_up_before_they_are_put_in_order(spark):
    times = [f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}" for s in range(3600)]
    calls = _calls(spark, [("p", time, time) for time in times] * 2)
    spans = new_spans(calls, calls.limit(0))
    assert spans.count() <= 7
    sessions = merge_sessions(spans)
    assert [row["calls"] for row in sessions.collect()] == [3600]
    plan = sessions._jdf.queryExecution().optimizedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan  # no call into Python for each subscriber
