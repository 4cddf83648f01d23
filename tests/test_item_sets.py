"""Item sets and sequences against enumerations of all candidates."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np

from tests.conftest import rows
from wicker.operators.item_sets import _moments_in_use, closed_item_sets, ordered_patterns
from wicker.plans.call_patterns import call_sequence_patterns_query
from wicker.plans.calls import calls
from wicker.plans.friend_structure import frequent_friend_sets_query
from wicker.plans.friends import edges


def _closed(pairs, least):
    """Closed sets are what groups have in common: intersections, grown one group at a time."""
    groups = defaultdict(set)
    for g, i in pairs:
        groups[g].add(i)
    found = set()
    for own in groups.values():
        found |= {frozenset(own)} | {known & own for known in found}
    support = {s: sum(s <= own for own in groups.values()) for s in found if s}
    return sorted((tuple(sorted(s)), n) for s, n in support.items() if n >= least)


def test_closed_sets_match_brute_force(spark):
    rng = random.Random(6)
    pairs = [(g, rng.choice("abcdefgh")) for g in range(40) for _ in range(rng.randrange(7))]
    pairs += [(g, i) for g in range(50, 56) for i in "uvwxyz"] + [(50, "u"), (None, "u"), (50, None)]
    table = spark.createDataFrame(pairs, "g int, i string")
    want = _closed([p for p in pairs if None not in p], 3)
    for task_items in (0, 60, 1 << 17):  # all sets grow in rounds, some do, none does
        got = closed_item_sets(table, "g", "i", 3, task_items=task_items).collect()
        assert sorted((tuple(r["items"]), r["groups"]) for r in got) == want
    assert closed_item_sets(table.limit(0), "g", "i", 3).count() == 0
    # An item that all groups hold is part of every set.
    everywhere = table.dropna().unionAll(table.dropna().selectExpr("g", "'all'")).distinct()
    got = sorted((tuple(r["items"]), r["groups"]) for r in closed_item_sets(everywhere, "g", "i", 3).collect())
    assert got == _closed([tuple(r) for r in everywhere.collect()], 3)


def test_friends_listed_together(spark, sf0001):
    pairs = [tuple(r) for r in edges(spark, sf0001).collect()]
    holders = defaultdict(set)
    for person, friend in pairs:
        holders[friend].add(person)
    got = {tuple(r["friends"].split(",")): r["persons"] for r in frequent_friend_sets_query(spark, sf0001, 3).collect()}
    for friends, persons in got.items():
        shared = set.intersection(*(holders[f] for f in friends))
        assert len(shared) == persons >= 3
        assert not any(shared <= own for friend, own in holders.items() if friend not in friends)
    common = [f for f in holders if len(holders[f]) >= 3]
    for three in combinations(sorted(common), 3):
        shared = holders[three[0]] & holders[three[1]] & holders[three[2]]
        if len(shared) >= 3:
            assert any(set(three) <= set(friends) and n == len(shared) for friends, n in got.items())


def test_sequences_match_brute_force(spark):
    rng = random.Random(9)
    events = [(rng.choice("pq"), rng.randrange(8), rng.choice("abcd"), rng.randrange(12)) for _ in range(220)]
    counts = Counter()
    days = defaultdict(list)
    for owner, day, item, t in events:
        days[owner, day].append((t, item))
    for (owner, _), own in days.items():
        for length in (2, 3, 4):
            for items in permutations("abcd", length):
                end = -1
                for item in items:
                    end = min((t for t, i in own if i == item and t > end), default=None)
                    if end is None:
                        break
                else:
                    counts[owner, items] += 1
    table = spark.createDataFrame(events, "o string, d int, i string, t int")
    got = {(r["o"], tuple(r["items"])): r["groups"] for r in ordered_patterns(table, "o", "d", "i", "t", 4).collect()}
    assert got == {k: n for k, n in counts.items() if n >= 4}
    assert ordered_patterns(table.limit(0), "o", "d", "i", "t", 4).count() == 0
    thinned = ordered_patterns(table, "o", "d", "i", "t", 4, busy_rows=0).collect()
    assert {(r["o"], tuple(r["items"])): r["groups"] for r in thinned} == got and len(thinned) == len(got)


def test_patterns_of_busy_days_take_each_item_once(spark):
    """Days on which four numbers are called 5,000 times in turn hold every order of them."""
    events = spark.range(60_000).selectExpr(
        "'p' AS o", "id div 5000 AS d", "char(97 + cast(xxhash64(id) & 3 AS int)) AS i", "id AS t"
    )
    found = ordered_patterns(events, "o", "d", "i", "t", 12)
    got = {tuple(r["items"]): r["groups"] for r in found.collect()}
    assert got == {order: 12 for n in (2, 3, 4) for order in permutations("abcd", n)}
    kept = _moments_in_use(np.arange(5000), np.arange(5000) % 4)
    assert kept.sum() < 20


def test_call_sequences_of_two(spark, sf001):
    days = defaultdict(list)
    for r in calls(spark, sf001).where("type = '0' and dnum rlike '^[0-9]+$'").collect():
        days[r["phone"], r["ts"].date()].append((r["ts"], r["dnum"]))
    counts = Counter()
    for (phone, _), own in days.items():
        first, last = {}, {}
        for ts, dnum in sorted(own):
            first.setdefault(dnum, ts)
            last[dnum] = ts
        counts.update((phone, f"{a},{b}") for a in first for b in last if a != b and first[a] < last[b])
    got = [r for r in rows(call_sequence_patterns_query(spark, sf001)) if r[2] == 2]
    assert [(p, c, n) for p, c, _, n in got] == sorted((p, c, n) for (p, c), n in counts.items() if n >= 10)
