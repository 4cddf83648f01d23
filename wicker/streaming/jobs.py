"""Streaming jobs: word counts, traffic totals, order maxima, call ingestion and the cell log.

Each ``*_stream`` function runs (or resumes) a stream from ``source`` into ``output_root`` with
progress in ``checkpoint``; each ``read_*`` function returns the current merged result; and each
``*_query`` function runs the stream over a table of ``data_dir`` into a fresh folder under the
session's checkpoint root and returns the result, which equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators.aggregates import explode_tokens, order_max, traffic_totals
from wicker.operators.keyed import CELL_COLUMNS
from wicker.plans import calls as C
from wicker.plans import keyed_tables as KT
from wicker.session import scratch_path
from wicker.sources.delimited import parse_flows, parse_orders, rejected, valid
from wicker.sources.keyed_store import KeyedTable
from wicker.sources.store import BatchLog
from wicker.sources.tables import LINE_SCHEMA, table_path
from wicker.streaming.runner import read_stream, run_batches

CALL_SCHEMA = "phone string, dnum string, length string, type string, date string, ingested_at timestamp"
CHANGE_SCHEMA = (
    "change_id bigint, tbl string, op string, row_key string, family string, qualifier string, "
    "value string, version bigint, arrived_at timestamp"
)
CHANGE_STATE_SCHEMA = "tbl string, op string, row_key string, family string, qualifier string, value string, version bigint"
QUARANTINE_SCHEMA = "source string, path string, byte_offset bigint, value string, reason string"


# Batches between compactions of a stream's delta log into a snapshot.
COMPACT_EVERY = 20


def _logs(output_root: str) -> tuple[BatchLog, BatchLog]:
    return BatchLog(f"{output_root}/deltas"), BatchLog(f"{output_root}/quarantine")


def _after_batch(deltas: BatchLog, batch: DataFrame, batch_id: int, schema: str, merge, compact_every: int) -> None:
    """Fold the delta log into a snapshot every ``compact_every`` batches."""
    if compact_every and (batch_id + 1) % compact_every == 0:
        deltas.compact(batch.sparkSession, schema, merge)


# ---------------------------------------------------------------- word counts


WORD_DELTA_SCHEMA = "word string, count bigint"


def merge_word_counts(parts: DataFrame) -> DataFrame:
    """The newest total of each word: totals only grow."""
    return parts.groupBy("word").agg(F.max("count").alias("count"))


def word_count_stream(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Count words as lines arrive; each batch publishes the new totals of the words in it."""
    deltas, _ = _logs(output_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = explode_tokens(batch.select("value")).groupBy("word").agg(F.count(F.lit(1)).alias("fresh"))
        earlier = merge_word_counts(deltas.read(batch.sparkSession, WORD_DELTA_SCHEMA).where(F.col("batch_id") < batch_id))
        totals = fresh.join(earlier, "word", "left")
        deltas.write_batch(totals.select("word", (F.col("fresh") + F.coalesce("count", F.lit(0))).alias("count")), batch_id)
        _after_batch(deltas, batch, batch_id, WORD_DELTA_SCHEMA, merge_word_counts, compact_every)

    return run_batches(read_stream(spark, source, LINE_SCHEMA, files_per_batch), on_batch, checkpoint)


def read_word_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Current word counts, as the last batch left them."""
    deltas, _ = _logs(output_root)
    return merge_word_counts(deltas.read(spark, WORD_DELTA_SCHEMA))


def streaming_word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_word_count")
    word_count_stream(spark, table_path(data_dir, "text_lines"), f"{root}/out", f"{root}/checkpoint")
    return read_word_counts(spark, f"{root}/out")


# ---------------------------------------------------------------- traffic totals


TRAFFIC_DELTA_SCHEMA = "phone string, up_flow bigint, down_flow bigint, total_flow bigint"


def merge_traffic_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("phone").agg(
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"), F.sum("total_flow").alias("total_flow")
    )


def traffic_totals_stream(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Sum traffic per phone as flow lines arrive; invalid lines are quarantined per batch."""
    deltas, quarantine = _logs(output_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_flows(batch).persist()
        quarantine.write_batch(rejected(parsed, "flow_lines"), batch_id)
        deltas.write_batch(traffic_totals(valid(parsed).select("phone", "up_flow", "down_flow")), batch_id)
        parsed.unpersist()
        _after_batch(deltas, batch, batch_id, TRAFFIC_DELTA_SCHEMA, merge_traffic_totals, compact_every)

    return run_batches(read_stream(spark, source, LINE_SCHEMA, files_per_batch), on_batch, checkpoint)


def read_traffic_totals(spark: SparkSession, output_root: str) -> DataFrame:
    deltas, _ = _logs(output_root)
    return merge_traffic_totals(deltas.read(spark, TRAFFIC_DELTA_SCHEMA))


def streaming_traffic_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_traffic_totals")
    traffic_totals_stream(spark, table_path(data_dir, "flow_lines"), f"{root}/out", f"{root}/checkpoint")
    return read_traffic_totals(spark, f"{root}/out")


# ---------------------------------------------------------------- order maxima


ORDER_DELTA_SCHEMA = "order_id string, amount double"


def order_max_stream(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Keep each order's largest amount as order lines arrive; invalid lines are quarantined."""
    deltas, quarantine = _logs(output_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_orders(batch).persist()
        quarantine.write_batch(rejected(parsed, "order_lines"), batch_id)
        deltas.write_batch(order_max(valid(parsed).select("order_id", "amount")), batch_id)
        parsed.unpersist()
        _after_batch(deltas, batch, batch_id, ORDER_DELTA_SCHEMA, order_max, compact_every)

    return run_batches(read_stream(spark, source, LINE_SCHEMA, files_per_batch), on_batch, checkpoint)


def read_order_max(spark: SparkSession, output_root: str) -> DataFrame:
    deltas, _ = _logs(output_root)
    return order_max(deltas.read(spark, ORDER_DELTA_SCHEMA))


def streaming_order_max_query(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_order_max")
    order_max_stream(spark, table_path(data_dir, "order_lines"), f"{root}/out", f"{root}/checkpoint")
    return read_order_max(spark, f"{root}/out")


# ---------------------------------------------------------------- call ingestion


CALL_DELTA_SCHEMA = (
    "row_key string, phone string, dnum string, length string, type string, date string, ts timestamp, ingested_at timestamp"
)


def merge_call_table(parts: DataFrame) -> DataFrame:
    """Per key, the write with the latest ``ingested_at`` (then the greatest other fields)."""
    best = F.max(F.struct("ingested_at", "dnum", "length", "type", "date", "phone", "ts")).alias("_w")
    return parts.groupBy("row_key").agg(best).select(
        "row_key", "_w.phone", "_w.dnum", "_w.length", "_w.type", "_w.date", "_w.ts", "_w.ingested_at"
    )


def call_ingest_stream(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, zone: str = "UTC", files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Index call records as they arrive: each batch appends the latest write per key it saw."""
    deltas, quarantine = _logs(output_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select(*C.RAW_COLUMNS).persist()
        bad = raw.where(F.col("date").isNull() | ~F.col("date").rlike(r"^[0-9]{14}\z")).select(
            F.lit("call_records").alias("source"), F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("bigint").alias("byte_offset"),
            F.to_json(F.struct(*C.RAW_COLUMNS)).alias("value"),
            F.when(F.col("date").isNull(), F.lit("missing_date")).otherwise(F.lit("bad_date")).alias("reason"),
        )
        quarantine.write_batch(bad, batch_id)
        deltas.write_batch(C.index_calls(raw, zone), batch_id)
        raw.unpersist()
        _after_batch(deltas, batch, batch_id, CALL_DELTA_SCHEMA, merge_call_table, compact_every)

    return run_batches(read_stream(spark, source, CALL_SCHEMA, files_per_batch), on_batch, checkpoint)


def read_call_table(spark: SparkSession, output_root: str) -> DataFrame:
    """The call table: per key, the write with the latest ``ingested_at`` over all batches."""
    deltas, _ = _logs(output_root)
    return merge_call_table(deltas.read(spark, CALL_DELTA_SCHEMA))


def streaming_call_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_call_ingest")
    call_ingest_stream(spark, table_path(data_dir, "call_records"), f"{root}/out", f"{root}/checkpoint")
    return read_call_table(spark, f"{root}/out")


# ---------------------------------------------------------------- cell mutation log


def merge_change_log(parts: DataFrame) -> DataFrame:
    """What a log comes down to: per cell its newest put and newest delete, per row its newest delete.

    Versions decide when a log is applied, so older changes can be dropped; what is kept grows with the cells
    and not with the history.
    """
    whole = F.col("family").isNotNull() & F.col("qualifier").isNotNull() & F.col("value").isNotNull()
    newest = F.max(F.struct("version", "value")).alias("_new")
    target = ["tbl", "op", "row_key", "family", "qualifier"]
    effective = parts.where((F.col("op") == "delete") | ((F.col("op") == "put") & whole))
    return effective.groupBy(*target).agg(newest).select(*target, "_new.value", "_new.version")


def cell_changes_stream(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY, seed: DataFrame | None = None,
):
    """Fold arriving mutations into the change state, then publish the tables they lead to.

    The tables start from ``seed`` (cells with ``tbl``) and live in ``<output_root>/tables``. The state keeps
    deletes, so that a late put of an older version stays deleted. A run after a stop goes on where the last
    one ended and publishes again; applying the same state twice changes nothing.
    """
    deltas, _ = _logs(output_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        deltas.write_batch(merge_change_log(batch), batch_id)
        _after_batch(deltas, batch, batch_id, CHANGE_STATE_SCHEMA, merge_change_log, compact_every)

    query = run_batches(read_stream(spark, source, CHANGE_SCHEMA, files_per_batch), on_batch, checkpoint)
    tables = _cell_tables(output_root)
    state = deltas.read(spark, CHANGE_STATE_SCHEMA).drop("batch_id")
    tables.publish(KT.apply_log_to_tables(tables.read(spark, seed).select("tbl", *CELL_COLUMNS), state))
    return query


def _cell_tables(output_root: str) -> KeyedTable:
    return KeyedTable(f"{output_root}/tables", partition_by=["tbl"])


def read_cell_tables(spark: SparkSession, output_root: str) -> DataFrame:
    """The tables as of the last run of :func:`cell_changes_stream`."""
    return _cell_tables(output_root).read(spark).select("tbl", *CELL_COLUMNS)


def streaming_cell_changes_apply_query(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_cell_changes_apply")
    log = table_path(data_dir, "cell_changes")
    cell_changes_stream(spark, log, f"{root}/out", f"{root}/checkpoint", seed=KT.kv_cells(spark, data_dir))
    return read_cell_tables(spark, f"{root}/out")
