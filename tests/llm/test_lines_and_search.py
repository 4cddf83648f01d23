"""Periodic runs, shared lines and ranked search against brute-force versions, odd rows included."""

import collections
import math
import random
import re

import numpy as np
import pytest

from wicker.llm.lexical_search import rank_documents, share_terms
from wicker.llm.line_dedup import drop_common_lines
from wicker.llm.periodic_runs import find_periodic_runs, periodic_runs


def _runs(words, min_words, repeats):
    """Every maximal stretch with a smallest period, found by comparing words at all distances."""
    found = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(words[i : i + length - r] == words[i + r : i + length] for r in range(1, q))
            if j > i and length >= max(min_words, repeats * q) and not smaller:
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words,repeats", [(6, 4), (2, 2)])
def test_periodic_runs_match_brute_force(min_words, repeats):
    rng = random.Random(5)
    for _ in range(2000):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(50))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [words[min(i, start + (i - start) % period) if i > start else i] for i in range(len(words))]
        assert periodic_runs(words, min_words, repeats) == _runs(words, min_words, repeats)


def test_runs_collapse_to_their_first_period(spark):
    texts = ["x a b a b a b a b a y", "z " * 7, "one two", None, "", " \t\n", "é é " * 9, "a b a b a b a b"]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, periodic string")
    found = [r["periodic"] for r in find_periodic_runs(docs).collect()]
    assert [r["collapsed"] for r in found] == ["x a b y", "z", "one two", "", "", "", "é é", "a b"]
    assert [tuple(r["top"]) if r["top"] else None for r in found] == [(1, 9, 2), (0, 7, 1), None, None, None, None, (0, 9, 1), (0, 8, 2)]
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_a_very_long_text_that_repeats_itself():
    words = [b"%d" % k for k in range(7000)] * 8
    assert periodic_runs(words) == [(0, len(words), 7000)]


def _without_common_lines(docs, least=3, chars=20):
    clean = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[clean(line)].add(i)
    order = lambda i: (i is not None, i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(clean(x)) < chars or len(holders[clean(x)]) < least or i == max(holders[clean(x)], key=order)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_common_lines_match_brute_force(spark):
    rng = random.Random(3)
    pool = ["Shared footer of many pages", " shared FOOTER of many pages\t", "é" * 20, "É" * 20, "é" * 19, "short", "", " " + "x" * 19 + "\r"]
    pool += [f"a line of its own, number {k}" for k in range(60)]
    docs = [(k, "\n".join(rng.choice(pool) for _ in range(rng.randrange(9)))) for k in range(80)]
    docs += [docs[5], docs[5], (7, pool[0]), (None, pool[0]), (90, None), (91, ""), (92, (pool[0] + "\n") * 5000)]
    table = spark.createDataFrame([(i, t, "kept", 1) for i, t in docs], "doc_id long, text string, __k1 string, lines int")
    got = drop_common_lines(table).collect()
    assert sorted(((r["doc_id"], *r["lines"]) for r in got), key=repr) == _without_common_lines(docs)
    assert {r["__k1"] for r in got} == {"kept"}
    assert drop_common_lines(table.limit(0)).count() == 0


def _search(docs, items, k):
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words = [(i, collections.Counter(split(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in words), sum(c.total() for _, c in words)
    holding = collections.Counter(t for _, c in words for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c in words:
            m = 75 + 25 * c.total() * n_docs // max(1, n_terms)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [4_000_000, 400])
def test_search_matches_brute_force(spark, block_bytes):
    rng = random.Random(11)
    pool = [f"w{int(rng.paretovariate(0.7))}" for _ in range(300)] + ["É", "é", "A1", "a1", "x_y", "don't"]
    text = lambda n: rng.choice(" \n.").join(rng.choice(pool) for _ in range(n))
    docs = [(k, text(rng.randrange(40))) for k in range(300)]
    docs += [docs[3], (500, docs[3][1]), (None, docs[3][1]), (501, None), (502, ""), (503, "W1 " * 20000)]
    items = [(k, text(rng.randrange(1, 25))) for k in range(30)] + [(40, None), (41, "..."), (42, "unheard"), (43, "w1 w1 W1")]
    items += [items[0]]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(7)
    got = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=9, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == _search(docs, [i for i in items if i[1]], 9)
    assert rank_documents(table.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert rank_documents(table, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_shared_terms_are_added_up_once():
    rng = np.random.default_rng(1)
    common = rng.choice(500, 12, replace=False).tolist()
    lists = [common + rng.choice(500, 5).tolist() + [common[0]] for _ in range(40)]
    shared = share_terms(lists)
    values = rng.integers(0, 1000, (500, 3))
    assert (shared.totals(values) == np.array([values[own].sum(axis=0) for own in lists])).all()
    assert sum(len(left) for left, _ in shared.steps) + sum(map(len, shared.queries)) < sum(map(len, lists)) / 2
