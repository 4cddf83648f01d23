"""Similar texts against a comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.conftest import lines_df, rows
from wicker.operators.similar_text import similar_pairs
from wicker.plans.names import similar_names, similar_people_names_query
from wicker.sources.delimited import parse_people, valid
from wicker.sources.tables import read_table


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _similar(names, most):
    pairs = combinations(sorted(set(names)), 2)
    return sorted(((a, b, d) for a, b in pairs if abs(len(a) - len(b)) <= most and (d := _distance(a, b)) <= most), key=repr)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_similar_pairs_match_brute_force(spark, most):
    rng = random.Random(most)
    names = ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 12))) for _ in range(300)]
    names += ["aaaaaaaa", "aaaaaaaaa", "aaaaaaaaaa", "漢字", "漢", "x" * 300, "x" * 299 + "y"]
    table = spark.createDataFrame([(n,) for n in [*names, "", None, names[0]]], "name string")
    assert rows(similar_pairs(table, "name", most)) == _similar(names, most)


def test_names_of_the_people_files(spark, sf001):
    counts = Counter(r["name"] for r in valid(parse_people(read_table(spark, sf001, "people_lines"))).collect() if r["name"])
    want = [(a, b, d, counts[a], counts[b]) for a, b, d in _similar(counts, 2)]
    assert rows(similar_people_names_query(spark, sf001)) == sorted(want, key=repr)


def test_rejected_lines_have_no_names(spark):
    people = valid(parse_people(lines_df(spark, ["1,anna,3,x", "2,anne", "2,anne", "3,", ",ann", "4", "", "5,Anna "])))
    assert rows(similar_names(people)) == [("Anna ", "anna", 2, 1, 1), ("anna", "anne", 1, 1, 2)]
