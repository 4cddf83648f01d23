"""Overlapping spans against a comparison of all pairs, on spans made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from wicker.operators.intervals import overlapping_pairs
from wicker.plans.call_patterns import overlapping_calls

SPANS = "g string, m string, start long, end long"


@pytest.mark.parametrize("bucket", [1, 7, 900])
def test_each_overlap_comes_once(spark, bucket):
    rng = random.Random(4)
    spans = []
    for _ in range(500):
        start = rng.randrange(-500, 3000)
        spans.append((rng.choice("xyz"), rng.choice("abcdef"), start, start + rng.choice([1, 2, 30, 400, 5000, 10**12])))
    want = Counter()
    for (g, m, s, e), (h, n, t, f) in combinations(spans, 2):
        if g == h and m != n and max(s, t) < min(e, f):
            want[(g, *sorted((m, n)), max(s, t))] += 1
    assert Counter(map(tuple, overlapping_pairs(spark.createDataFrame(spans, SPANS), "g", "m", bucket).collect())) == want


def test_groups_with_one_member_and_touching_spans_give_nothing(spark):
    spans = [("x", "a", 0, 5), ("x", "a", 0, 5), ("y", "a", 0, 5), ("y", "b", 5, 9), (None, "a", 0, 5), (None, "b", 0, 5)]
    assert rows(overlapping_pairs(spark.createDataFrame(spans, SPANS), "g", "m")) == []


def test_calls_with_the_same_number_at_once(spark):
    made = [
        ("a", "n", "60", "2018-01-01 00:00:00"), ("b", "n", "9" * 30, "2018-01-01 00:00:59"), ("b", "n", "1", "2018-01-01 00:00:10"),
        ("c", "n", "0", "2018-01-01 00:00:10"), ("c", "n", "12s", "2018-01-01 00:00:10"), ("c", None, "99", "2018-01-01 00:00:10"),
        ("d", "N", "99", "2018-01-01 00:00:10"), ("a", "n", "007", "2019-01-01 00:00:00"),
    ]
    table = spark.createDataFrame(made, "phone string, dnum string, length string, at string").withColumn("ts", F.col("at").cast("timestamp"))
    got = overlapping_calls(table).withColumn("first_overlap", F.date_format("first_overlap", "HH:mm:ss"))
    assert rows(got) == [("a", "b", "n", 3, "00:00:10")]
