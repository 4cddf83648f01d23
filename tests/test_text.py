"""Word splitting, line parsing and the text-line jobs on small hand-built rows."""

from __future__ import annotations

import os
import unicodedata

from pyspark.sql import functions as F

from tests.conftest import lines_df, rows
from wicker.functions.tokens import folded_word, white_space_tokens
from wicker.operators.aggregates import word_count
from wicker.plans import orders, traffic, words
from wicker.sources.delimited import parse_adjacency, parse_flows, parse_orders, parse_people

# Lines made up for the test, covering the odd shapes the splitter must handle.
ODD_LINES = ["", "   ", "a b", " a", "a  b", "a b  ", "a\tb c", "Word WORD word", "é é", "x,y. x"]


def test_space_tokens_follow_the_line_rule(spark):
    got = dict(rows(word_count(lines_df(spark, ODD_LINES))))
    # Python's str.split(" ") keeps trailing empties; the rule drops them after rtrim.
    expected: dict[str, int] = {}
    for line in ODD_LINES:
        trimmed = line.rstrip(" ")
        if line and not trimmed:
            continue
        for word in trimmed.split(" "):
            expected[word] = expected.get(word, 0) + 1
    assert got == expected
    assert got[""] == 3  # the empty line, the leading space and the doubled spaces
    assert "a\tb" in got  # a tab does not split
    assert got["é"] == 1 and got["é"] == 1  # Unicode forms stay distinct


def test_word_counts_sum_to_tokens_and_copies_count(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet"))
    doubled = lines.unionAll(lines)
    single = word_count(lines).agg(F.sum("count")).first()[0]
    tokens = lines.select(F.explode(F.split(F.rtrim("value"), " ", -1)).alias("w"), "value").where(
        ~((F.col("value") != "") & (F.rtrim("value") == ""))
    ).count()
    assert single == tokens
    assert word_count(doubled).agg(F.sum("count")).first()[0] == 2 * single


def test_folded_words_match_python(spark):
    lines = ["Hello, WORLD!", "été ÉTÉ", "  «quoted»  text\u3000here ", "...", "", "don't", "e\u0301te\u0301 a\x85b"]
    df = spark.createDataFrame([(v,) for v in [*lines, None]], "value string")
    words = df.select(F.explode(white_space_tokens("value")).alias("raw")).select(folded_word("raw").alias("w"))
    want = []
    for line in lines:
        for word in line.split():
            word = unicodedata.normalize("NFC", word.lower())
            want.append(word.strip("".join(ch for ch in set(word) if unicodedata.category(ch).startswith("P"))))
    assert sorted(r["w"] for r in words.collect()) == sorted(want)


def test_only_white_space_splits_words(spark):
    # The information separator U+001C is a control character without the White_Space property.
    df = spark.createDataFrame([("a\x1cb c\u2028d",)], "value string")
    assert df.select(white_space_tokens("value")).first()[0] == ["a\x1cb", "c", "d"]


def test_flow_parsing(spark):
    # Flow lines made up for the test.
    values = [
        "15800000001 10 20",
        "15800000001 +5 -3 extra",
        "15800000002 4294967296 1",
        "15800000003 1",
        "15800000004 x 1",
        "15800000005 1\t2",
        "15800000006 1 2   ",
        " 15800000007 1 2",
        "15800000008 ١ 2",
        "15800000009 99999999999999999999 1",
        "",
    ]
    parsed = {r["value"]: r for r in parse_flows(lines_df(spark, values)).collect()}
    assert parsed["15800000001 +5 -3 extra"]["reason"] is None
    assert parsed["15800000001 +5 -3 extra"]["down_flow"] == -3
    assert parsed["15800000002 4294967296 1"]["up_flow"] == 4294967296
    assert parsed["15800000003 1"]["reason"] == "short"
    assert parsed["15800000004 x 1"]["reason"] == "bad_number"
    assert parsed["15800000005 1\t2"]["reason"] == "short"
    assert parsed["15800000006 1 2   "]["reason"] is None
    assert parsed[" 15800000007 1 2"]["reason"] == "empty_key"
    assert parsed["15800000008 ١ 2"]["reason"] == "bad_number"
    assert parsed["15800000009 99999999999999999999 1"]["reason"] == "bad_number"
    assert parsed[""]["reason"] == "short"


def test_traffic_totals_are_exact_64_bit(spark, scratch):
    # Flow lines made up for the test; the sums exceed 2^31.
    values = ["158 3000000000 1", "158 3000000000 2", "159 1 1", "bad"]
    root = os.path.join(scratch, "in")
    lines_df(spark, values).write.parquet(os.path.join(root, "flow_lines.parquet"))
    got = rows(traffic.traffic_totals_query(spark, root))
    assert got == [("158", 6000000000, 3, 6000000003), ("159", 1, 1, 2)]


def test_order_parsing_and_ties(spark):
    # Order lines made up for the test.
    values = [
        "000000001-pdt_1-222.8", "000000001-pdt_2-222.8", "000000001-pdt_3-19.99", "1-pdt_1-5",
        "000000002-pdt_1-NaN", "000000002-pdt_1-1,5", "000000002-pdt_1- 5.0", "000000002-pdt_1-",
        "000000003-pdt_9-100-extra", "000000004-pdt_1", "-pdt_1-3", "000000005-pdt_1-Infinity",
    ]
    parsed = parse_orders(lines_df(spark, values))
    reasons = {r["value"]: r["reason"] for r in parsed.collect()}
    assert reasons["000000002-pdt_1-NaN"] == "bad_number"
    assert reasons["000000002-pdt_1-1,5"] == "bad_number"
    assert reasons["000000002-pdt_1- 5.0"] == "bad_number"
    assert reasons["000000002-pdt_1-"] == "short"
    assert reasons["000000004-pdt_1"] == "short"
    assert reasons["-pdt_1-3"] == "empty_key"
    assert reasons["000000005-pdt_1-Infinity"] == "bad_number"
    assert reasons["000000003-pdt_9-100-extra"] is None
    from wicker.operators.aggregates import order_max

    got = rows(order_max(parsed.where("reason IS NULL")))
    assert got == [("000000001", 222.8), ("000000003", 100.0), ("1", 5.0)]


def test_adjacency_and_people_parsing(spark):
    # Friend and person lines made up for the test.
    adj = {r["value"]: r for r in parse_adjacency(lines_df(spark, ["a:b,,c", "a:", "nocolon", ":b", "a:b:c", "x: y"])).collect()}
    assert adj["a:b,,c"]["friends"] == ["b", "c"]
    assert adj["a:"]["friends"] == [] and adj["a:"]["reason"] is None
    assert adj["nocolon"]["reason"] == "no_colon"
    assert adj[":b"]["reason"] == "empty_key"
    assert adj["a:b:c"]["friends"] == ["b"]
    assert adj["x: y"]["friends"] == [" y"]
    people = {r["value"]: r for r in parse_people(lines_df(spark, ["7,ann,,", "7,,30,oslo", "8", "9,bo", "10,cy,3O,ROME,x"])).collect()}
    assert people["7,ann,,"]["age"] is None and people["7,ann,,"]["name"] == "ann"
    assert people["7,,30,oslo"]["name"] == "" and people["7,,30,oslo"]["place"] == "oslo"
    assert people["8"]["reason"] == "short"
    assert people["9,bo"]["reason"] is None and people["9,bo"]["age"] is None
    assert people["10,cy,3O,ROME,x"]["age"] == "3O"


def test_order_and_traffic_jobs_quarantine(spark, scratch):
    src = os.path.join(scratch, "orders")
    os.makedirs(src)
    with open(os.path.join(src, "o.txt"), "w", encoding="utf-8") as fh:
        fh.write("2-p-1.5\n1-p-3\n1-q-7\nbad\n")
    out, bad = orders.run_order_max_job(spark, src, os.path.join(scratch, "max"), os.path.join(scratch, "q"))
    assert [r["value"] for r in spark.read.text(out).collect()] == [
        orders.ORDER_RECORD % ("1", "7.0"), orders.ORDER_RECORD % ("2", "1.5")
    ]
    quarantined = spark.read.parquet(bad).collect()
    assert [(r["value"], r["reason"]) for r in quarantined] == [("bad", "short")]
    assert quarantined[0]["path"].endswith("o.txt")


def test_generic_delimited_parse_and_table_load(spark):
    from wicker.plans.keyed_tables import load_delimited_table
    from wicker.sources.delimited import parse_delimited

    # Tab-separated lines made up for the test.
    values = ["k1\t7\t2.5\tx", "k2\t 7\t1", "k3\t8", "\t1\t1", "k4\t99999999999\t1", "k5\t-3\t0.0\t\t"]
    fields = [("key", "string"), ("n", "int"), ("d", "double"), ("s", "string")]
    parsed = {r["value"]: r for r in parse_delimited(lines_df(spark, values), "\t", fields, required=3).collect()}
    assert parsed["k1\t7\t2.5\tx"]["reason"] is None and parsed["k1\t7\t2.5\tx"]["n"] == 7
    assert parsed["k2\t 7\t1"]["reason"] == "bad_number"
    assert parsed["k3\t8"]["reason"] == "short"
    assert parsed["\t1\t1"]["reason"] == "empty_key"
    assert parsed["k4\t99999999999\t1"]["reason"] == "bad_number"
    assert parsed["k5\t-3\t0.0\t\t"]["reason"] is None and parsed["k5\t-3\t0.0\t\t"]["s"] is None
    stored = spark.createDataFrame(
        [("a", "info", "x", "old", 1), ("a", "info", "y", "kept", 1)],
        "row_key string, family string, qualifier string, value string, version bigint",
    )
    lines = lines_df(spark, ["a|new", "b|1|2|3", "c", "d||z"])
    got = rows(load_delimited_table(lines, stored, ["x", "y"], separator="|", family="info", version=5))
    assert got == [
        ("a", "info", "x", "new", 5), ("a", "info", "y", "kept", 1),
        ("b", "info", "x", "1", 5), ("b", "info", "y", "2", 5),
        ("d", "info", "x", "", 5), ("d", "info", "y", "z", 5),
    ]
