"""Sinks, table recreation, key order and the call generator."""

from __future__ import annotations

import calendar
import os
import re

from pyspark.sql import functions as F

from tests.conftest import rows
from wicker.plans import calls, keyed_tables, traffic
from wicker.sources.keyed_store import KeyedTable
from wicker.sources.sinks import export_records, write_key_value_text
from wicker.sources.synthetic import FIRST_ARRIVAL_SECONDS, MODULUS, MULTIPLIERS, generate_calls


def test_key_value_text_and_records(spark, scratch):
    df = spark.createDataFrame([("a", 1, None), ("b", None, "x")], "k string, n bigint, s string")
    path = write_key_value_text(df, os.path.join(scratch, "kv"), "k", "n")
    assert sorted(r["value"] for r in spark.read.text(path).collect()) == ["a\t1", "b"]
    keys_only = write_key_value_text(df, os.path.join(scratch, "keys"), "k")
    assert sorted(r["value"] for r in spark.read.text(keys_only).collect()) == ["a", "b"]
    rec = export_records(df, os.path.join(scratch, "rec"), "Rec{n=%s, s=%s}", ["n", "s"], key="k")
    assert sorted(r["value"] for r in spark.read.text(rec).collect()) == ["a\tRec{n=1, s=null}", "b\tRec{n=null, s=x}"]


def test_traffic_and_average_jobs_write_labelled_lines(spark, scratch):
    src = os.path.join(scratch, "flows")
    os.makedirs(src)
    with open(os.path.join(src, "f.txt"), "w", encoding="utf-8") as fh:
        fh.write("158 1 2\n158 3 4\n159 x 1\n")
    out, bad = traffic.run_traffic_totals_job(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "q"))
    assert [r["value"] for r in spark.read.text(out).collect()] == ["158\t" + traffic.TRAFFIC_RECORD % (4, 6, 10)]
    assert [r["reason"] for r in spark.read.parquet(bad).collect()] == ["bad_number"]
    person = spark.createDataFrame(
        [("1", "cf", "age", "20", 1), ("2", "cf", "age", "n/a", 1), ("3", "cf", "age", "31", 1)],
        "row_key string, family string, qualifier string, value string, version bigint",
    )
    path, skipped = keyed_tables.run_average_age_job(spark, person, os.path.join(scratch, "avg"))
    assert [r["value"] for r in spark.read.text(path).collect()] == ["age\t25.5"]
    assert skipped == 1


def test_recreate_gives_an_empty_table_and_keeps_old_versions(spark, scratch):
    table = KeyedTable(os.path.join(scratch, "t"))
    old = table.publish(spark.createDataFrame([("1", "cf", "a", "v", 1)], "row_key string, family string, qualifier string, value string, version bigint"))
    table.recreate(spark)
    assert table.read(spark).count() == 0
    assert spark.read.parquet(old).count() == 1


def _python_draw(index: int, seed: int, field: int, bound: int) -> int:
    x = ((index % MODULUS) * MULTIPLIERS[0] + seed * 7919 + field * 104729) % MODULUS
    x = (x * MULTIPLIERS[1]) % MODULUS
    return x % bound


def test_generated_calls_are_exact_and_index_cleanly(spark):
    df = generate_calls(spark, subscribers=3, calls_each=50, year=2018, seed=5)
    got = sorted(df.collect(), key=lambda r: r["ingested_at"])
    assert len(got) == 150
    for i, r in enumerate(got):
        s = i // 50
        assert r["phone"] == "158%08d" % _python_draw(s, 5, 1, 999)
        assert r["dnum"] == "177%08d" % _python_draw(i, 5, 2, 999)
        assert r["length"] == str(_python_draw(i, 5, 3, 99))
        assert r["type"] == str(_python_draw(i, 5, 4, 2))
        parts = [_python_draw(i, 5, f, b) for f, b in [(5, 11), (6, 31), (7, 12), (8, 60), (9, 60)]]
        assert r["date"] == "2018" + "".join("%02d" % p for p in parts)
        assert re.fullmatch(r"2018(0\d|10)([0-2]\d|30)(0\d|1[01])[0-5]\d[0-5]\d", r["date"])
        assert calendar.timegm(r["ingested_at"].timetuple()) == FIRST_ARRIVAL_SECONDS + i
    assert rows(generate_calls(spark, 3, 50, 2018, 5)) == rows(df)
    assert rows(generate_calls(spark, 3, 50, 2018, 6)) != rows(df)
    indexed = calls.index_calls(df)
    assert indexed.where(F.col("ts").isNull()).count() == 0
    assert indexed.count() == df.select("phone", "date").distinct().count()
