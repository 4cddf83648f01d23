"""Components, cores and reach against plain versions of their definitions."""

import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import rows
from wicker.operators import structure
from wicker.operators.structure import core_numbers, exact_reach, strong_components
from wicker.plans import friend_structure as S
from wicker.plans.friends import adjacency
from wicker.session import written


def _reached(start, follow, steps=10**9):
    seen, front = {start}, [start]
    while front and steps:
        front = [b for a in front for b in follow[a] if b not in seen and not seen.add(b)]
        steps -= 1
    return seen


def _components(names, edges):
    ahead, back = defaultdict(set), defaultdict(set)
    for a, b in edges:
        ahead[a].add(b)
        back[b].add(a)
    found = {}
    for name in sorted(names):
        if name not in found:
            found.update(dict.fromkeys(_reached(name, ahead) & _reached(name, back), name))
    return found


def _cores(names, edges):
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k, left = {}, 0, set(names)
    while left:
        low = [n for n in left if len(near[n] & left) <= k]
        core.update(dict.fromkeys(low, k))
        left -= set(low)
        k += not low
    return core


def _frames(spark, names, edges):
    return spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(edges, "src string, dst string")


@pytest.fixture(scope="module")
def friends(spark, sf001):
    names, edges = S._graph(adjacency(spark, sf001))
    return [r[0] for r in names.collect()], [tuple(r) for r in edges.collect()]


def test_structure_of_made_up_graphs(spark):
    rng = random.Random(8)
    names = [f"n{k}" for k in range(150)]
    edges = [(rng.choice(names[:90]), rng.choice(names[:90])) for _ in range(130)]
    edges += [(f"c{k:02d}", f"c{(k + 1) % 40:02d}") for k in range(40)] + [(f"d{k:02d}", f"d{k + 1:02d}") for k in range(40)]
    edges += [("c00", "d00"), ("n1", "n1")] + edges[:9]
    names = sorted({*names, *(n for e in edges for n in e)})
    assert rows(strong_components(*_frames(spark, names, edges))) == sorted(_components(names, edges).items())
    assert rows(core_numbers(*_frames(spark, names, edges))) == sorted(_cores(names, edges).items())
    for operator in (strong_components, core_numbers):
        assert operator(*_frames(spark, [], [])).count() == 0
        assert operator(*_frames(spark, ["a"], [("a", "a")])).count() == 1


def test_rounds_move_numbers_not_names(spark, monkeypatch):
    # A made-up ring with long names, and a tail that leads away from it.
    ring = [f"{'long name ' * 9}{k}" for k in range(12)]
    edges = [*zip(ring, ring[1:] + ring[:1]), (ring[0], "tail")]
    moved = []

    def watched(df, purpose):
        moved.extend(kind for _, kind in df.dtypes if purpose in ("edges", "labels"))
        return written(df, purpose)

    monkeypatch.setattr(structure, "written", watched)
    got = dict(rows(strong_components(*_frames(spark, [*ring, "tail"], edges))))
    assert got == {**dict.fromkeys(ring, min(ring)), "tail": "tail"}
    assert set(moved) == {"bigint"}


def test_groups_of_friends(spark, sf001, friends):
    want = _components(*friends)
    members = Counter(want.values())
    assert rows(S.directed_friend_groups_query(spark, sf001)) == sorted((n, c, members[c]) for n, c in want.items())


def test_cores_of_friends(spark, sf001, friends):
    assert rows(S.friend_core_numbers_query(spark, sf001)) == sorted(_cores(*friends).items())


def test_reach_and_its_measured_error(spark, sf001, friends, scratch):
    names, edges = friends
    ahead = defaultdict(set)
    for a, b in edges:
        ahead[a].add(b)
    want = {n: len(_reached(n, ahead, 3)) for n in names}
    estimates, report = S.friend_reach(adjacency(spark, sf001))
    got = dict(rows(estimates))
    assert set(got) == set(want)
    assert sum(abs(got[n] - want[n]) <= max(1, 0.05 * want[n]) for n in want) >= 0.99 * len(want)
    assert all(abs(got[n] - want[n]) <= max(2, 0.15 * want[n]) for n in want)
    checked = report.collect()
    assert len(checked) == S.CHECKED_NAMES and all(r["reach"] == want[r["name"]] for r in checked)
    sources = spark.createDataFrame([(names[0],)], "name string")
    assert rows(exact_reach(sources, spark.createDataFrame(edges, "src string, dst string"), 0)) == [(names[0], 1)]
