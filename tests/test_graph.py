"""Graph operators checked against brute-force computations on small graphs built in the test."""

from __future__ import annotations

from collections import deque
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df, rows
from wicker.operators import graph as G
from wicker.operators.communities import communities
from wicker.operators.vertices import held, looked_up
from wicker.plans import friends as fr

# Friend lists made up for the test, with the odd cases: a repeated line, an empty list,
# a self-listing, an empty name, a line without a colon and a person split over two lines.
ODD_LINES = [
    "A:B,C,D", "B:A,C,D", "C:A,D,D", "E:", "A:B,C,D", "F:F,G", "G:,H", "no colon here",
    ":X", "H:A", "H:G", "I:J", "J:I", "K:A,B,C,D", "L:B,C,D,M", "Z:Q",
]


def _edges(spark):
    return fr.edges_of(fr.parse_adjacency(lines_df(spark, ODD_LINES)))


def _python_edges():
    out = set()
    for line in ODD_LINES:
        if ":" not in line:
            continue
        person, rest = line.split(":")[0], line.split(":")[1]
        if not person:
            continue
        out |= {(person, f) for f in rest.split(",") if f}
    return out


def test_edges_follow_line_rules(spark):
    assert set(rows(_edges(spark))) == _python_edges()


def test_common_friends_golden(spark):
    got = {(r.person_a, r.person_b): (r.friends, r.n_friends) for r in fr.common_friends(_edges(spark)).collect()}
    assert got[("A", "B")] == ("C,D", 2)
    assert got[("A", "C")] == ("D", 1)
    assert got[("B", "C")] == ("A,D", 2)
    assert ("A", "E") not in got


def test_pagerank_matches_power_iteration(spark):
    e = _python_edges()
    names = sorted({p for p, _ in e} | {f for _, f in e} | {"E"})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    links = {(a, b) for a, b in e if a != b}
    out = {a: sum(1 for x, _ in links if x == a) for a in names}
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = sum(r[idx[a]] for a in names if out[a] == 0)
        nxt = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for a, b in links:
            nxt[idx[b]] += 0.85 * r[idx[a]] / out[a]
        r = nxt
    verts = spark.createDataFrame([(x,) for x in names], "name string")
    got = dict(rows(G.pagerank(verts, _edges(spark).select(F.col("person").alias("src"), F.col("friend").alias("dst")))))
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for name in names:
        assert abs(got[name] - r[idx[name]]) / r[idx[name]] < 1e-3


def test_hop_distances_match_bfs(spark):
    e = _python_edges()
    dist = {"A": 0}
    queue = deque(["A"])
    while queue:
        u = queue.popleft()
        for a, b in sorted(e):
            if a == u and b not in dist:
                dist[b] = dist[u] + 1
                queue.append(b)
    got = dict(rows(G.hop_distances(_edges(spark).select(F.col("person").alias("src"), F.col("friend").alias("dst")), "A")))
    assert got == dist


def test_connected_components_match_union_find(spark):
    e = _python_edges()
    names = sorted({p for p, _ in e} | {f for _, f in e} | {"E"})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in e:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in names if find(m) == find(n)) for n in names}
    verts = spark.createDataFrame([(x,) for x in names], "name string")
    got = dict(rows(G.connected_components(verts, _edges(spark).select(F.col("person").alias("src"), F.col("friend").alias("dst")))))
    assert got == want


def test_components_with_popular_vertices(spark):
    # A made-up graph: two hubs joined by a long chain, a ring apart, a loop, and a link to a name that was not asked for.
    hubs = [(hub, f"{hub}{k}") for hub in ("b", "c") for k in range(30)]
    chain = ["b7", *(f"x{k:02d}" for k in range(40)), "c9"]
    ring = [(f"r{k}", f"r{(k + 1) % 9}") for k in range(9)]
    edges = [*hubs, *zip(chain, chain[1:]), *ring, ("loop", "loop"), ("r3", "a")]
    names = {n for edge in edges for n in edge} - {"a"} | {"alone"}
    want = {n: "a" if n[0] == "r" else n if n in ("loop", "alone") else "b" for n in names}
    vertices = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    links = spark.createDataFrame(edges, "src string, dst string")
    for popular_rows in (4, 1000):
        assert dict(rows(G.connected_components(vertices, links, popular_rows=popular_rows))) == want
    with pytest.raises(RuntimeError):
        G.connected_components(vertices, links, max_rounds=1)


def test_jaccard_pairs_exact_against_all_pairs(spark, sf001):
    edges = fr.edges(spark, sf001)
    sets: dict[str, set] = {}
    for person, friend in edges.collect():
        sets.setdefault(person, set()).add(friend)
    want = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.5:
            want[(a, b)] = j
    got = {(r.person_a, r.person_b): r.jaccard for r in G.jaccard_pairs(edges, 0.5).collect()}
    assert got.keys() == want.keys()
    for key, value in got.items():
        assert abs(value - want[key]) < 1e-12


def test_triangles_against_brute_force(spark):
    e = _python_edges()
    und = {tuple(sorted(x)) for x in e if x[0] != x[1]}
    names = sorted({n for pair in und for n in pair})
    counts = {}
    for a, b, c in combinations(names, 3):
        if (a, b) in und and (a, c) in und and (b, c) in und:
            for n in (a, b, c):
                counts[n] = counts.get(n, 0) + 1
    got = dict(rows(G.triangle_counts(_edges(spark), "person", "friend")))
    assert got == counts


def test_call_graph_components_match_union_find(spark, sf001):
    from wicker.plans import calls as C

    pairs = [(r.phone, r.dnum) for r in C.calls(spark, sf001).where("dnum IS NOT NULL").select("phone", "dnum").distinct().collect()]
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    smallest: dict[str, str] = {}
    for n in list(parent):
        root = find(n)
        smallest[root] = min(smallest.get(root, n), n)
    want = {n: smallest[find(n)] for n in parent}
    got = dict(rows(C.call_graph_components_query(spark, sf001)))
    assert got == want


def test_communities_find_planted_groups(spark):
    # Three made-up groups of ten friends each, joined in a ring by single links, and one name without friends.
    inside = [(f"{g}{i}", f"{g}{j}") for g in "abc" for i in range(10) for j in range(i)]
    edges = spark.createDataFrame([*inside, ("a0", "b1"), ("b0", "c1"), ("c0", "a1")], "src string, dst string")
    names = spark.createDataFrame([(f"{g}{i}",) for g in "abc" for i in range(10)] + [("z",)], "name string")
    got = {r["name"]: r["community"] for r in communities(names, edges).collect()}
    assert got == {name: f"{name[0]}0" if name != "z" else "z" for name in got} and len(got) == 31
    assert communities(names, edges.limit(0)).count() == 31


def test_communities_raise_when_unsettled(spark):
    edges = spark.createDataFrame([(f"n{k}", f"n{k + 1}") for k in range(40)], "src string, dst string")
    names = spark.createDataFrame([(f"n{k}",) for k in range(41)], "name string")
    with pytest.raises(RuntimeError, match="levels"):
        communities(names, edges, levels=1)
    with pytest.raises(RuntimeError, match="rounds"):
        communities(names, edges, rounds=1)


def test_held_edges_stay_in_place(spark):
    edges = held(spark.createDataFrame([(a, b) for a in range(20) for b in range(a)], "src bigint, dst bigint"), "src")
    ranks = spark.createDataFrame([(a, 1.0) for a in range(20)], "src bigint, rank double")
    joined = edges.join(ranks.hint("merge"), "src")
    assert joined._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1
    assert joined.count() == 190
    edges.unpersist()


def test_rows_of_popular_keys_are_looked_up(spark):
    rows_of = spark.createDataFrame([(k, n) for k in range(4) for n in range(1 + 20 * (k < 2))], "k int, n int")
    table = spark.createDataFrame([(0, "a"), (2, "b")], "k int, label string")
    want = rows(rows_of.join(table, "k", "left"))
    assert rows(looked_up(rows_of, table, "k", popular_rows=10)) == want


def test_unlike_sets_are_no_candidates(spark):
    # Made up: everyone lists two names, and no two people the same two; many pairs share one of them.
    members = spark.createDataFrame(
        [(f"p{k}", name) for k in range(400) for name in (f"x{k % 20}", f"y{k // 20}")] + [("q", "x0"), ("q", "y0")], "person string, friend string"
    )
    candidates = {(r.person_a, r.person_b) for r in G.similar_candidates(members, 0.5).collect()}
    assert ("p0", "q") in candidates and len(candidates) < 400
