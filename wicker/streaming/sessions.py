"""Bursts of calls per subscriber, found while call records arrive as a stream.

A burst goes on as long as the subscriber's next call begins within the gap. Rows arrive in order of
``ingested_at`` but out of order of call time: a row may be up to an hour late, and a date that rolls over may
lie days ahead. A watermark on call time would therefore drop rows that count. What can still arrive is told by
the newest ``ingested_at`` instead.

Each batch hands two things on to the next: the rows that arrived last, to drop repeats, and the sessions that
are still open. A session that no further row can join is written as closed and is not handed on. All work is
grouping and window functions, so a batch of any size is spread out and spilled by Spark, and a subscriber with
very many calls is first summed up in short stretches of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicker.functions.dates import is_date_text, lenient_timestamp
from wicker.plans.calls import RAW_COLUMNS
from wicker.session import scratch_path
from wicker.sources.store import BatchLog
from wicker.sources.tables import table_path
from wicker.streaming.jobs import CALL_SCHEMA, COMPACT_EVERY
from wicker.streaming.runner import read_stream, run_batches

GAP_SECONDS = 600
LATENESS_SECONDS = 3600
# How far rows may arrive out of order of ``ingested_at`` between batches.
DISORDER_SECONDS = 600
SPAN_COLUMNS = ["phone", "session_start", "last_call", "calls"]
STORED_SCHEMA = "phone string, session_start bigint, last_call bigint, calls bigint, is_open boolean, batch bigint"


def on_time_calls(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid rows that are not late, with the call time ``t`` in epoch seconds."""
    t = F.unix_seconds(lenient_timestamp(F.col("date"), zone))
    return raw.where(is_date_text(F.col("date"))).withColumn("t", t).where(
        F.unix_micros("ingested_at") <= (F.col("t") + LATENESS_SECONDS) * 1_000_000
    )


def new_spans(arrived: DataFrame, known: DataFrame, zone: str = "UTC", gap: int = GAP_SECONDS) -> DataFrame:
    """Calls of ``arrived`` that are not in ``known``, repeats counted once, as spans of calls within ``gap`` seconds.

    Both hold raw call records. Spans may still touch each other.
    """
    rows = on_time_calls(arrived, zone).withColumn("is_new", F.lit(True)).unionByName(
        on_time_calls(known, zone).withColumn("is_new", F.lit(False))
    )
    # Equal rows lie in the same stretch of time, so one shuffle serves both groupings.
    stretches = rows.withColumn("stretch", F.col("t") - F.pmod("t", F.lit(gap + 1))).repartition("phone", "stretch")
    unique = stretches.groupBy(*RAW_COLUMNS, "t", "stretch").agg(F.bool_and("is_new").alias("is_new")).where("is_new")
    return unique.groupBy("phone", "stretch").agg(
        F.min("t").alias("session_start"), F.max("t").alias("last_call"), F.count(F.lit(1)).alias("calls")
    ).select(*SPAN_COLUMNS)


def merge_sessions(spans: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Join a subscriber's spans that are at most ``gap`` seconds apart."""
    in_order = Window.partitionBy("phone").orderBy("session_start")
    last_before = F.max("last_call").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("session_start") - last_before > gap, 1).otherwise(0)
    number = F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spans.withColumn("begins", begins).withColumn("number", number).groupBy("phone", "number").agg(
        F.min("session_start").alias("session_start"), F.max("last_call").alias("last_call"), F.sum("calls").alias("calls")
    ).select(*SPAN_COLUMNS)


def arrived_until(rows: DataFrame) -> int:
    """The ``ingested_at``, in epoch microseconds, up to which all rows have arrived; long ago if there are none."""
    newest = F.max(F.unix_micros("ingested_at")) - DISORDER_SECONDS * 1_000_000
    return rows.agg(F.coalesce(newest, F.lit(-(2**62)))).first()[0]


def latest_sessions(stored: DataFrame) -> DataFrame:
    """Closed sessions, and those that the last batch left open."""
    return stored.where(~F.col("is_open") | (F.col("batch") == stored.agg(F.max("batch")).scalar()))


def call_sessions_stream(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, zone: str = "UTC", gap: int = GAP_SECONDS,
    files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY,
):
    """Run (or resume) the search for sessions over raw call records."""
    raw = read_stream(spark, source, CALL_SCHEMA, files_per_batch)
    log, arrivals = BatchLog(f"{output_root}/sessions"), BatchLog(f"{output_root}/arrivals")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = arrivals.read_batch(batch.sparkSession, CALL_SCHEMA, batch_id - 1)
        still_open = log.read_batch(batch.sparkSession, STORED_SCHEMA, batch_id - 1).where("is_open").select(*SPAN_COLUMNS)
        arrived = batch.where(F.unix_micros("ingested_at") > arrived_until(known))
        latest = known.unionByName(arrived)
        until = arrived_until(latest)
        arrivals.write_batch(latest.where(F.unix_micros("ingested_at") > until), batch_id)
        sessions = merge_sessions(new_spans(arrived, known, zone, gap).unionByName(still_open), gap)
        is_open = (F.col("last_call") + gap + LATENESS_SECONDS) * 1_000_000 >= until
        log.write_batch(sessions.withColumns({"is_open": is_open, "batch": F.lit(batch_id).cast("bigint")}), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact(batch.sparkSession, STORED_SCHEMA, latest_sessions)

    return run_batches(raw, on_batch, checkpoint)


def read_call_sessions(spark: SparkSession, output_root: str) -> DataFrame:
    """All sessions so far; those still open may grow."""
    stored = BatchLog(f"{output_root}/sessions").read(spark, STORED_SCHEMA)
    return latest_sessions(stored).select(
        "phone", F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("last_call").alias("last_call"), "calls",
    )


def streaming_call_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of calls of each subscriber, found while call records arrive as a stream."""
    root = scratch_path(spark, "streaming_call_sessions")
    call_sessions_stream(spark, table_path(data_dir, "call_records"), f"{root}/out", f"{root}/checkpoint")
    return read_call_sessions(spark, f"{root}/out")


STREAMING_CALL_SESSIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT phone, dnum, length, type, date, ingested_at,
    make_timestamp(CAST(substr(date, 1, 4) AS BIGINT), 1, 1, 0, 0, 0)
      + to_months(CAST(substr(date, 5, 2) AS INTEGER) - 1) + to_days(CAST(substr(date, 7, 2) AS INTEGER) - 1)
      + to_hours(CAST(substr(date, 9, 2) AS BIGINT)) + to_minutes(CAST(substr(date, 11, 2) AS BIGINT))
      + to_seconds(CAST(substr(date, 13, 2) AS BIGINT)) AS ts
  FROM call_records WHERE regexp_full_match(date, '[0-9]{{14}}')
), begun AS (
  SELECT phone, ts, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY phone ORDER BY ts)) <= {GAP_SECONDS} THEN 0 ELSE 1 END AS new
  FROM r WHERE epoch_us(ingested_at) <= epoch_us(ts) + {LATENESS_SECONDS * 1_000_000}
), numbered AS (SELECT phone, ts, sum(new) OVER (PARTITION BY phone ORDER BY ts) AS session FROM begun)
SELECT phone, min(ts) AS session_start, max(ts) AS last_call, count(*)::BIGINT AS calls FROM numbered GROUP BY phone, session
"""
