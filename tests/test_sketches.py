"""One-pass sketches checked against exact answers over the same tables."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from wicker.operators.aggregates import digits_length
from wicker.plans import calls, words


def test_approx_distinct_words_within_two_percent(spark, sf001):
    got = words.approx_distinct_words_query(spark, sf001).first()
    exact = words.word_count_query(spark, sf001)
    assert abs(got["distinct_words"] - exact.count()) <= 0.02 * exact.count()
    assert got["tokens"] == exact.agg(F.sum("count")).first()[0]


def test_approx_top_words_bounds(spark, sf001):
    exact = {r["word"]: r["count"] for r in words.word_count_query(spark, sf001).where("word <> ''").collect()}
    n = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in words.approx_top_words_query(spark, sf001).collect()}
    must = {w for w, c in exact.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(exact[w] >= 0.005 * n for w in got)
    assert all(abs(est - exact[w]) <= 0.001 * n for w, est in got.items())


def test_approx_top_words_with_one_hot_word(spark, scratch):
    # Lines made up for the test: one word holds a third of all words, the rest are rare.
    values = ["hot " + " ".join(f"w{i}_{j}" for j in range(2)) for i in range(3000)]
    root = os.path.join(scratch, "in")
    spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "path string, byte_offset bigint, value string") \
        .repartition(8).write.parquet(os.path.join(root, "text_lines.parquet"))
    got = {r["word"]: r["est_count"] for r in words.approx_top_words_query(spark, root).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.001 * 9000


def test_folded_word_count_matches_python(spark, sf0001):
    lines = [r["value"] for r in spark.read.parquet(os.path.join(sf0001, "text_lines.parquet")).collect()]
    want: Counter = Counter()
    for line in lines:
        for word in line.split():
            word = unicodedata.normalize("NFC", word.lower())
            start, end = 0, len(word)
            while start < end and unicodedata.category(word[start]).startswith("P"):
                start += 1
            while end > start and unicodedata.category(word[end - 1]).startswith("P"):
                end -= 1
            if end > start:
                want[word[start:end]] += 1
    got = {r["word"]: r["count"] for r in words.folded_word_count_query(spark, sf0001).collect()}
    assert got == dict(want)


def test_approx_distinct_contacts_error(spark, sf001):
    exact = {
        r["phone"]: r["n"]
        for r in calls.calls(spark, sf001).where("dnum IS NOT NULL").groupBy("phone")
        .agg(F.count_distinct("dnum").alias("n")).collect()
    }
    got = {r["phone"]: r["contacts_est"] for r in calls.approx_distinct_contacts_query(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_quantiles_rank_error(spark, sf001):
    lengths: dict[str, list[int]] = {}
    table = calls.calls(spark, sf001).select("phone", digits_length(F.col("length")).alias("len")).where("len IS NOT NULL")
    for r in table.collect():
        lengths.setdefault(r["phone"], []).append(r["len"])
    got = calls.approx_call_length_quantiles_query(spark, sf001).collect()
    assert {r["phone"] for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[r["phone"]])
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            low = values.index(r[name]) + 1
            high = n - values[::-1].index(r[name])
            slack = 0.01 * n + 1
            assert low - slack <= target <= high + slack, (r["phone"], name)
