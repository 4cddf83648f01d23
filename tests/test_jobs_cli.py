"""The command-line jobs publish what the queries return."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from tests.conftest import rows
from wicker import jobs
from wicker.operators.keyed import CELL_COLUMNS
from wicker.plans import call_patterns, calls, friends, keyed_tables, orders, quality, words
from wicker.streaming import jobs as streams


def _table(sf, name):
    return os.path.join(sf, f"{name}.parquet")


def test_text_jobs(spark, sf0001, scratch):
    out = jobs.main(["word-count", "--input", _table(sf0001, "text_lines"), "--output", f"{scratch}/wc"], spark)
    # Words may hold tabs themselves, so the count follows the last tab.
    got = spark.read.text(out["published"][0]).select(
        F.regexp_extract("value", r"^(.*)\t([0-9]+)$", 1).alias("word"),
        F.regexp_extract("value", r"^(.*)\t([0-9]+)$", 2).cast("bigint").alias("count"),
    )
    assert rows(got) == rows(words.word_count_query(spark, sf0001))

    out = jobs.main(["order-max", "--input", _table(sf0001, "order_lines"), "--output", f"{scratch}/om",
                     "--quarantine", f"{scratch}/omq"], spark)
    assert spark.read.text(out["published"][0]).count() == orders.order_max_query(spark, sf0001).count()

    out = jobs.main(["common-friends", "--input", _table(sf0001, "friend_lines"), "--output", f"{scratch}/cf",
                     "--quarantine", f"{scratch}/cfq"], spark)
    lines = {r["value"] for r in spark.read.text(out["published"][0]).collect()}
    want = {f"{r.person_a}-{r.person_b}\t{r.friends}" for r in friends.common_friends_query(spark, sf0001).collect()}
    assert lines == want


def test_table_jobs(spark, sf0001, scratch):
    out = jobs.main(["call-records-index", "--input", _table(sf0001, "call_records"), "--table", f"{scratch}/calls",
                     "--quarantine", f"{scratch}/callsq"], spark)
    assert rows(spark.read.parquet(out["published"][0])) == rows(calls.call_records_index_query(spark, sf0001))

    kv = _table(sf0001, "kv_cells")
    out = jobs.main(["cell-change-log-apply", "--log", _table(sf0001, "cell_changes"), "--tables", f"{scratch}/store",
                     "--seed-cells", kv], spark)
    columns = ["tbl", *CELL_COLUMNS]
    assert rows(spark.read.parquet(out["published"][0]).select(*columns)) == rows(keyed_tables.cell_change_log_apply_query(spark, sf0001))

    out = jobs.main(["average-age", "--table", f"{scratch}/person", "--output", f"{scratch}/avg", "--seed-cells", kv], spark)
    want = keyed_tables.average_age_query(spark, sf0001).collect()
    assert [r["value"] for r in spark.read.text(out["published"][0]).collect()] == [f"age\t{r['average']}" for r in want]


def test_published_tables_answer_lookups(spark, sf0001, scratch):
    jobs.main(["call-records-index", "--input", _table(sf0001, "call_records"), "--table", f"{scratch}/calls",
               "--quarantine", f"{scratch}/callsq"], spark)
    out = jobs.main(["latest-call-lookup", "--table", f"{scratch}/calls", "--flows", _table(sf0001, "flow_lines"),
                     "--output", f"{scratch}/latest"], spark)
    assert rows(spark.read.parquet(out["published"][0])) == rows(call_patterns.latest_call_lookup_query(spark, sf0001))
    out = jobs.main(["call-report-export", "--tables", sf0001, "--output", f"{scratch}/report"], spark)
    want = [(r["line"],) for r in calls.call_report_export_query(spark, sf0001).collect()]
    assert rows(spark.read.text(out["published"][0])) == sorted(want, key=repr)


def test_loads_and_reports(spark, sf0001, scratch):
    kv = _table(sf0001, "kv_cells")
    out = jobs.main(["word-count-to-table", "--input", _table(sf0001, "text_lines"), "--table", f"{scratch}/w", "--seed-cells", kv], spark)
    assert rows(spark.read.parquet(out["published"][0])) == rows(words.word_count_to_table_query(spark, sf0001))
    out = jobs.main(["people-table-load", "--input", _table(sf0001, "people_lines"), "--table", f"{scratch}/p",
                     "--report", f"{scratch}/pr", "--seed-cells", kv], spark)
    assert rows(spark.read.parquet(out["published"][0])) == rows(keyed_tables.people_table_load_query(spark, sf0001))
    out = jobs.main(["shared-friend-pairs", "--input", _table(sf0001, "friend_lines"), "--output", f"{scratch}/f",
                     "--quarantine", f"{scratch}/fq"], spark)
    want = [(f"{r.person_a}-{r.person_b}\t{r.friend}",) for r in friends.shared_friend_pairs_query(spark, sf0001).collect()]
    assert rows(spark.read.text(out["published"][0])) == sorted(want, key=repr)
    out = jobs.main(["malformed-line-report", "--tables", sf0001, "--output", f"{scratch}/m"], spark)
    assert spark.read.parquet(out["published"][0]).count() == quality.malformed_line_report_query(spark, sf0001).count()
    out = jobs.main(["age-imputation", "--table", f"{scratch}/p", "--output", f"{scratch}/a", "--report", f"{scratch}/ar"], spark)
    report = json.loads(spark.read.text(out["published"][1]).first()[0])
    assert report["held_out_rows"] > 0 and report["held_out_mae"] > 0


def test_stream_job_resumes(spark, sf0001, scratch):
    argv = ["stream-word-count", "--source", _table(sf0001, "text_lines"), "--output", f"{scratch}/s", "--checkpoint", f"{scratch}/sc"]
    jobs.main(argv, spark)
    jobs.main(argv, spark)
    # The second run finds no new input: still exactly one committed batch.
    assert len(streams._logs(f"{scratch}/s")[0].paths(spark)) == 1
    assert rows(streams.read_word_counts(spark, f"{scratch}/s")) == rows(words.word_count_query(spark, sf0001))


def test_runs_as_a_separate_process(sf0001, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "f.txt"), "w", encoding="utf-8") as fh:
        fh.write("b a\na\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "wicker.jobs", "--master", "local[2]", "--conf", "spark.ui.enabled=false",
         "word-count", "--input", src, "--output", os.path.join(scratch, "out")],
        cwd=root, capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    published = json.loads(done.stdout.strip().splitlines()[-1])["published"][0]
    parts = [f for f in os.listdir(published) if f.startswith("part-")]
    lines = sorted(line for f in parts for line in open(os.path.join(published, f), encoding="utf-8").read().splitlines())
    assert lines == ["a\t2", "b\t1"]
