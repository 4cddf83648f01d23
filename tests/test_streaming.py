"""Streams give the batch result whatever the batch sizes, and resume after a stop without loss
or double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import rows
from wicker.plans import calls as C
from wicker.plans import keyed_tables as KT
from wicker.plans import orders as O
from wicker.plans import traffic as T
from wicker.plans import words as W
from wicker.streaming import jobs as J
from wicker.sources.tables import read_table


def _split(spark, data_dir, table, folder, parts):
    """Write a table as ``parts`` files into a fresh folder, rows shuffled across files."""
    df = read_table(spark, data_dir, table).repartition(parts, F.rand(7))
    df.write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    return files


def _staged(spark, sf001, scratch, table, parts=4):
    """Stage the table's files in two steps, so the stream is stopped and resumed in between."""
    full = os.path.join(scratch, "all")
    files = _split(spark, sf001, table, full, parts)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)

    def release(names):
        for name in names:
            os.link(os.path.join(full, name), os.path.join(incoming, name))

    return incoming, files, release


def test_word_count_stream_resumes(spark, sf001, scratch):
    incoming, files, release = _staged(spark, sf001, scratch, "text_lines")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    release(files[:2])
    J.word_count_stream(spark, incoming, out, ckpt, files_per_batch=1)
    release(files[2:])
    J.word_count_stream(spark, incoming, out, ckpt, files_per_batch=1)
    J.word_count_stream(spark, incoming, out, ckpt, files_per_batch=1)
    assert rows(J.read_word_counts(spark, out)) == rows(W.word_count_query(spark, sf001))


def test_replayed_batch_is_not_counted_twice(spark, sf001, scratch):
    incoming, files, release = _staged(spark, sf001, scratch, "flow_lines", parts=3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    release(files)
    J.traffic_totals_stream(spark, incoming, out, ckpt, files_per_batch=1)
    # A batch replayed after a crash finds its committed attempt and writes nothing.
    deltas = J._logs(out)[0]
    before = deltas.paths(spark)
    deltas.write_batch(spark.createDataFrame([("x", 1, 1, 2)], "phone string, up_flow bigint, down_flow bigint, total_flow bigint"), 0)
    assert deltas.paths(spark) == before
    assert rows(J.read_traffic_totals(spark, out)) == rows(T.traffic_totals_query(spark, sf001))


def test_order_and_call_streams_in_small_batches(spark, sf001, scratch):
    incoming, files, release = _staged(spark, sf001, scratch, "order_lines", parts=3)
    release(files)
    J.order_max_stream(spark, incoming, os.path.join(scratch, "o"), os.path.join(scratch, "oc"), files_per_batch=1)
    assert rows(J.read_order_max(spark, os.path.join(scratch, "o"))) == rows(O.order_max_query(spark, sf001))

    calls_dir = os.path.join(scratch, "calls")
    files = _split(spark, sf001, "call_records", calls_dir, 3)
    assert len(files) == 3
    J.call_ingest_stream(spark, calls_dir, os.path.join(scratch, "c"), os.path.join(scratch, "cc"), files_per_batch=1)
    assert rows(J.read_call_table(spark, os.path.join(scratch, "c"))) == rows(C.call_records_index_query(spark, sf001))


def test_cell_log_stream_with_late_changes(spark, sf001, scratch):
    log_dir = os.path.join(scratch, "log")
    _split(spark, sf001, "cell_changes", log_dir, 4)
    out, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "tc")
    seed = KT.kv_cells(spark, sf001)
    J.cell_changes_stream(spark, log_dir, out, checkpoint, files_per_batch=1, compact_every=3, seed=seed)
    want = rows(KT.cell_change_log_apply_query(spark, sf001))
    assert rows(J.read_cell_tables(spark, out)) == want
    # A restart without new changes publishes the same tables.
    J.cell_changes_stream(spark, log_dir, out, checkpoint, seed=seed)
    assert rows(J.read_cell_tables(spark, out)) == want


def test_late_puts_stay_deleted_and_the_state_stays_small(spark, scratch):
    # Changes made up for the test: each list is one delivery.
    schema = J.CHANGE_SCHEMA
    seed = spark.createDataFrame([("student", "1", "cf", "age", "7", 1)], "tbl string, row_key string, family string, qualifier string, value string, version long")
    deliveries = [
        [(1, "student", "delete", "1", None, None, None, 10, None)],
        [(2, "student", "put", "1", "cf", "age", "8", 9, None), (3, "student", "put", "1", "cf", "name", "x", 11, None)],
        [(4 + i, "student", "put", "1", "cf", "name", f"v{i}", 12 + i, None) for i in range(50)],
    ]
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for changes in deliveries:
        spark.createDataFrame(changes, schema).coalesce(1).write.mode("append").parquet(source)
        J.cell_changes_stream(spark, source, out, os.path.join(scratch, "c"), compact_every=1, seed=seed)
    assert rows(J.read_cell_tables(spark, out)) == [("student", "1", "cf", "name", "v49", 61)]
    assert J._logs(out)[0].read(spark, J.CHANGE_STATE_SCHEMA).count() == 3


def test_each_batch_publishes_current_word_counts(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for line in ("a b", "a", "b b c"):
        spark.createDataFrame([("f", 0, line)], "path string, byte_offset long, value string").coalesce(1).write.mode("append").parquet(source)
    J.word_count_stream(spark, source, out, os.path.join(scratch, "c"), files_per_batch=1, compact_every=2)
    written = J._logs(out)[0]
    last = written.read(spark, J.WORD_DELTA_SCHEMA).where("batch_id = 2").drop("batch_id")
    assert rows(last) == [("b", 3), ("c", 1)]
    assert rows(J.read_word_counts(spark, out)) == [("a", 2), ("b", 3), ("c", 1)]


def test_compacted_logs_give_the_same_result(spark, sf001, scratch):
    incoming, files, release = _staged(spark, sf001, scratch, "text_lines", parts=5)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    release(files[:3])
    J.word_count_stream(spark, incoming, out, ckpt, files_per_batch=1, compact_every=2)
    release(files[3:])
    J.word_count_stream(spark, incoming, out, ckpt, files_per_batch=1, compact_every=2)
    deltas = J._logs(out)[0]
    covered, snapshot = deltas.snapshot(spark)
    assert covered == 3
    assert [batch for batch, _ in deltas.paths(spark)] == [4]
    # Compacting again folds batch 4 in; a repeated call finds the committed snapshot.
    again = deltas.compact(spark, J.WORD_DELTA_SCHEMA, J.merge_word_counts)
    assert deltas.compact(spark, J.WORD_DELTA_SCHEMA, J.merge_word_counts) is None
    assert deltas.snapshot(spark) == (4, again) and deltas.paths(spark) == []
    assert rows(J.read_word_counts(spark, out)) == rows(W.word_count_query(spark, sf001))

    calls_dir = os.path.join(scratch, "calls")
    _split(spark, sf001, "call_records", calls_dir, 3)
    J.call_ingest_stream(spark, calls_dir, os.path.join(scratch, "c"), os.path.join(scratch, "cc"), files_per_batch=1, compact_every=2)
    assert J._logs(os.path.join(scratch, "c"))[0].snapshot(spark)[0] == 1
    assert rows(J.read_call_table(spark, os.path.join(scratch, "c"))) == rows(C.call_records_index_query(spark, sf001))
