"""Keyed sparse tables: merges, deletes, the change log, scans, filters and versioned storage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from wicker.operators import keyed as K
from wicker.plans import keyed_tables as KT
from wicker.sources.keyed_store import KeyedTable

CELLS = "row_key string, family string, qualifier string, value string, version bigint"
LOG = (
    "change_id bigint, tbl string, op string, row_key string, family string, qualifier string, "
    "value string, version bigint"
)


def keys(df) -> list[str]:
    return sorted(r["row_key"] for r in df.collect())


def cells(spark, data):
    return spark.createDataFrame(data, CELLS)


def test_upsert_order_and_idempotence(spark):
    stored = cells(spark, [("1", "cf", "a", "old", 10), ("1", "cf", "b", "keep", 10), ("2", "cf", "a", "x", 50)])
    changes = cells(spark, [
        ("1", "cf", "a", "new", 10),   # same version: the incoming cell wins
        ("2", "cf", "a", "stale", 40),  # older: the stored cell wins
        ("3", "cf", "a", "p", 5),
        ("3", "cf", "a", "q", 5),       # equal version and source: greatest value
    ])
    once = K.upsert_cells(stored, changes)
    assert rows(once) == [
        ("1", "cf", "a", "new", 10), ("1", "cf", "b", "keep", 10), ("2", "cf", "a", "x", 50), ("3", "cf", "a", "q", 5)
    ]
    assert rows(K.upsert_cells(once, changes)) == rows(once)


def test_deletes(spark):
    stored = cells(spark, [("1", "cf", "a", "v", 1), ("1", "cf", "b", "v", 1), ("2", "cf", "a", "v", 1)])
    targets = cells(spark, [("1", "cf", "a", None, 9), ("1", "cf", "a", None, 9), ("9", "cf", "a", None, 9)])
    assert rows(K.delete_columns(stored, targets)) == [("1", "cf", "b", "v", 1), ("2", "cf", "a", "v", 1)]
    gone = spark.createDataFrame([("1",), ("nope",)], "row_key string")
    assert rows(K.delete_rows(stored, gone)) == [("2", "cf", "a", "v", 1)]


def test_change_log_masks_by_version_and_skips_malformed_puts(spark):
    stored = spark.createDataFrame(
        [("t", "r1", "cf", "a", "s", 100), ("t", "r1", "cf", "b", "s", 100), ("t", "r2", "cf", "a", "s", 100)],
        "tbl string, " + CELLS,
    )
    # A mutation log made up for the test; rows 6-9 are malformed puts and a family-less delete.
    log = spark.createDataFrame(
        [
            (1, "t", "delete", "r1", "cf", "a", None, 150),   # masks the stored r1 cf:a
            (2, "t", "put", "r1", "cf", "a", "late", 120),    # older than the delete: masked
            (3, "t", "put", "r1", "cf", "b", "newer", 90),    # older than the stored cell: loses
            (4, "t", "delete", "r2", None, None, None, 200),  # masks the whole row r2 up to 200
            (5, "t", "put", "r2", "cf", "z", "after", 300),   # newer than the row delete: stays
            (6, "t", "put", "r1", "cf", "b", None, 500),       # no value
            (7, "t", "put", "r1", None, "b", "x", 500),        # no family
            (8, "t", "put", "r1", "cf", None, "x", 500),       # no qualifier
            (9, "t", "delete", "r1", None, "b", None, 500),    # qualifier without family: no cell
            (5, "t", "put", "r2", "cf", "z", "after", 300),   # redelivery
        ],
        LOG,
    )
    got = rows(K.apply_change_log(stored, log, keys=["tbl"]))
    assert got == [("t", "r1", "cf", "b", "s", 100), ("t", "r2", "cf", "z", "after", 300)]
    shuffled = rows(K.apply_change_log(stored, log.orderBy(F.col("change_id").desc()), keys=["tbl"]))
    assert shuffled == got


def test_scans_compare_keys_as_bytes(spark):
    table = spark.createDataFrame([(k,) for k in ["101", "1010", "102", "103", "11", "12", "120", "2", "é"]], "row_key string")
    assert keys(K.scan_range(table, "101", "103")) == ["101", "1010", "102"]
    assert keys(K.scan_prefix(table, "12")) == ["12", "120"]
    assert keys(K.scan_from(table, "2")) == ["2", "é"]
    assert keys(K.get_rows(table, ["2", "2", "missing"])) == ["2"]


def test_absent_column_passes_value_filters(spark):
    rows_df = spark.createDataFrame(
        [("1", "lisi", "23"), ("2", None, "23"), ("3", "lisi", None), ("4", "zs", "23"), ("5", None, None), ("6", "lisi", "023")],
        "row_key string, name string, age string",
    )
    both = K.filter_all(rows_df, [K.equals_or_absent("name", "lisi"), K.equals_or_absent("age", "23")])
    assert keys(both) == ["1", "2", "3", "5"]
    assert keys(K.filter_all(rows_df, [K.equals_required("age", "23")])) == ["1", "2", "4"]
    either = K.filter_any(rows_df, [K.equals_or_absent("name", "zs"), K.equals_or_absent("age", "24")])
    assert keys(either) == ["2", "3", "4", "5"]


def test_cells_rows_round_trip(spark):
    data = [("1", "cf", "name", "a", 7), ("1", "cf", "age", "3", 7), ("2", "cf", "name", "", 7), ("3", "cf", "age", "9", 7)]
    columns = {"name": ("cf", "name"), "age": ("cf", "age")}
    as_rows = K.cells_to_rows(cells(spark, data), columns)
    assert rows(as_rows) == [("1", "a", "3"), ("2", "", None), ("3", None, "9")]
    back = K.rows_to_cells(as_rows, "cf", ["name", "age"], F.lit(7))
    assert rows(back) == rows(cells(spark, data))


def test_column_average_skips_non_integers_and_empty_gives_no_row(spark):
    person = cells(spark, [("1", "cf", "age", "20", 1), ("2", "cf", "age", "n/a", 1), ("3", "cf", "age", "23.5", 1),
                           ("4", "cf", "age", " 31", 1), ("5", "cf", "age", "", 1), ("6", "cf", "age", "31", 1),
                           ("7", "cf", "name", "40", 1)])
    assert rows(KT.average_age(person)) == [("age", 25.5)]
    assert KT.average_age(person.where("value = 'n/a'")).count() == 0


def test_table_diff(spark):
    left = cells(spark, [("1", "cf", "a", "x", 1), ("2", "cf", "a", "y", 1), ("3", "cf", "a", "z", 1)])
    right = cells(spark, [("1", "cf", "a", "x", 9), ("2", "cf", "a", "Y", 1), ("4", "cf", "a", "w", 1)])
    assert rows(K.table_diff(left, right, "student", "new")) == [
        ("2", "cf", "a", "changed", "y", "Y"),
        ("3", "cf", "a", "only_student", "z", None),
        ("4", "cf", "a", "only_new", None, "w"),
    ]


def test_change_log_job_rerun_changes_nothing(spark, sf0001, scratch):
    seed = spark.read.parquet(os.path.join(sf0001, "kv_cells.parquet"))
    log_path = os.path.join(sf0001, "cell_changes.parquet")
    root = os.path.join(scratch, "tables")
    first = KT.run_cell_change_log_apply_job(spark, log_path, root, seed)
    second = KT.run_cell_change_log_apply_job(spark, log_path, root, seed)
    columns = ["tbl", "row_key", "family", "qualifier", "value", "version"]
    assert rows(spark.read.parquet(first).select(*columns)) == rows(spark.read.parquet(second).select(*columns))
    expected = KT.cell_change_log_apply_query(spark, sf0001).select(*columns)
    assert rows(spark.read.parquet(second).select(*columns)) == rows(expected)


def test_log_step_jobs_publish_what_the_queries_return(spark, sf0001, scratch):
    kv = spark.read.parquet(os.path.join(sf0001, "kv_cells.parquet"))
    log_path = os.path.join(sf0001, "cell_changes.parquet")
    student = KT.stored(spark, sf0001, "student")
    jobs = [
        (KT.run_cell_puts_job, KT.cell_puts_apply_query),
        (KT.run_cell_columns_delete_job, KT.cell_columns_delete_query),
        (KT.run_cell_rows_delete_job, KT.cell_rows_delete_query),
    ]
    for job, query in jobs:
        root = os.path.join(scratch, job.__name__)
        first = job(spark, log_path, root, "student", student)
        assert rows(spark.read.parquet(first).select(*K.CELL_COLUMNS)) == rows(query(spark, sf0001))
        second = job(spark, log_path, root, "student", student)
        assert second > first
        assert rows(spark.read.parquet(second).select(*K.CELL_COLUMNS)) == rows(spark.read.parquet(first).select(*K.CELL_COLUMNS))
    source, target = os.path.join(scratch, "student"), os.path.join(scratch, "new_student")
    KeyedTable(source).publish(student)
    copied = KT.run_family_copy_job(spark, source, target, "cf", target_seed=K.stored_table(kv, "new_student"))
    assert rows(spark.read.parquet(copied).select(*K.CELL_COLUMNS)) == rows(KT.family_copy_query(spark, sf0001))


def test_a_small_change_leaves_the_files_of_other_keys(spark, scratch):
    table = KeyedTable(os.path.join(scratch, "t"))
    made = [(f"{k:03d}", "cf", q, "v", 1) for k in range(200) for q in "ab"] + [("100", "cf", f"q{n}", "v", 1) for n in range(300)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files for a small table
    try:
        table.publish(cells(spark, made))
        before = table.ranges(spark)
        put = cells(spark, [("0155", "cf", "a", "new", 2), ("000", "cf", "a", "newer", 2)])
        table.update(put, lambda old: K.upsert_cells(old, put))
        want = sorted([c for c in made if c[:3] != ("000", "cf", "a")] + [("0155", "cf", "a", "new", 2), ("000", "cf", "a", "newer", 2)])
        assert rows(table.read(spark)) == sorted(want, key=repr)
        after = table.ranges(spark)
        assert len(before) > 4 and len(set(before) & set(after)) >= len(before) - 2
        # Further changes work on carried and rewritten files alike, also where a row spans several files.
        gone = spark.createDataFrame([("100",), ("0155",), ("999",)], "row_key string")
        version = table.update(gone, lambda old: K.delete_rows(old, gone))
        assert rows(table.read(spark)) == sorted([c for c in want if c[0] not in ("100", "0155")], key=repr)
        assert table.update(gone.limit(0), lambda old: old) == version
        everything = table.read(spark).select("row_key")
        table.update(everything, lambda old: K.delete_rows(old, everything))
        assert rows(table.read(spark)) == [] and table.ranges(spark) == []
        table.update(put, lambda old: K.upsert_cells(old, put))
        assert table.read(spark).count() == 2
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_an_interrupted_change_is_never_seen(spark, scratch):
    table = KeyedTable(os.path.join(scratch, "t"))
    table.publish(cells(spark, [("1", "cf", "a", "v", 1)]))
    put = cells(spark, [("1", "cf", "a", "w", 2)])

    def fail(old):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.update(put, fail)
    assert rows(table.read(spark)) == [("1", "cf", "a", "v", 1)]
    table.update(put, lambda old: K.upsert_cells(old, put))
    assert rows(table.read(spark)) == [("1", "cf", "a", "w", 2)]
