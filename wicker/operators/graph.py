"""Graph operators over edge DataFrames of string vertex names.

Everything is expressed with joins and aggregations. Iterative algorithms (connected
components, PageRank, breadth-first search) run one Spark job per round, check convergence with
a small aggregate, and cut their lineage with reliable checkpoints in ``spark.checkpoint.dir`` so
a lost executor recomputes at most a few rounds.

Pairs of people sharing a friend come from :mod:`wicker.operators.pairs`, which divides the people who list
a very popular vertex into blocks, so that its many pairs spread over tasks.
"""

from __future__ import annotations

from functools import reduce
from random import Random

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicker.operators.pairs import pairs_within_groups
from wicker.operators.vertices import POPULAR_ROWS, held, looked_up, numbered, relinked
from wicker.session import checkpoint_root, written

# 64-bit words of a set's signature.
SIGNATURE_WORDS = 4
# Low bits of a vertex's number in connected components; the bits above tell how few edges it has.
ORDER_BITS = 50


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_neighbour_pairs(edges: DataFrame, src: str = "person", dst: str = "friend") -> DataFrame:
    """``(person_a, person_b, friend)`` for every pair ``a < b`` that both list ``friend``."""
    e = edges.select(F.col(src).alias("person"), F.col(dst).alias("friend")).distinct()
    return pairs_within_groups(e, "friend", "person").select("person_a", "person_b", "friend")


def undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct undirected edges ``(u, v)`` with ``u < v``; self-loops are dropped."""
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .distinct()
    )


def triangle_counts(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(name, triangles)``: distinct triangles through each vertex of the undirected graph.

    Each edge is oriented from the endpoint of lower ``(degree, name)`` to the higher one. Every
    triangle then has exactly one vertex with both other vertices as out-neighbours, and each
    vertex has at most ``sqrt(2m)`` out-neighbours, so the wedge join stays ``O(m^1.5)`` even
    around very popular names.
    """
    und = undirected(edges, src, dst)
    degree = (
        und.select(F.col("u").alias("n")).unionAll(und.select(F.col("v").alias("n")))
        .groupBy("n").agg(F.count(F.lit(1)).alias("d"))
    )
    du = degree.select(F.col("n").alias("u"), F.col("d").alias("du"))
    dv = degree.select(F.col("n").alias("v"), F.col("d").alias("dv"))
    ranked = und.join(du, "u").join(dv, "v")
    u_rank = F.struct(F.col("du").alias("d"), F.col("u").alias("n"))
    v_rank = F.struct(F.col("dv").alias("d"), F.col("v").alias("n"))
    u_first = u_rank < v_rank
    oriented = ranked.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("lo"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("hi"),
        F.when(u_first, v_rank).otherwise(u_rank).alias("hi_rank"),
    )
    first = oriented.select(F.col("lo").alias("a"), F.col("hi").alias("b"), F.col("hi_rank").alias("rb"))
    second = oriented.select(F.col("lo").alias("a"), F.col("hi").alias("c"), F.col("hi_rank").alias("rc"))
    wedges = first.join(second, "a").where(F.col("rb") < F.col("rc")).select("a", "b", "c")
    closing = oriented.select(F.col("lo").alias("b"), F.col("hi").alias("c"))
    triangles = wedges.join(closing, ["b", "c"])
    return (
        triangles.select(F.explode(F.array("a", "b", "c")).alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )


def _moved(rows: DataFrame, key: str, into: DataFrame, popular: DataFrame | None) -> DataFrame:
    """``rows`` with the vertex ``key`` replaced by the one that it joined (``id``, ``into``), if any.

    What the ``popular`` vertices joined is sent to the rows. Rows of such a vertex then get a key of their own that
    meets nothing, so that the join of the others deals them out evenly.
    """
    if popular is None:
        met = into.select(F.col("id").alias(key), F.col("into").alias("_met"))
        return rows.join(met, key, "left").withColumn(key, F.coalesce("_met", key)).select(*rows.columns)
    sent = popular.select(F.col("id").alias(key), F.col("into").alias("_sent"))
    own = -1 - F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40))
    found = rows.join(F.broadcast(sent), key, "left").withColumn("_key", F.when(F.col("_sent").isNull(), F.col(key)).otherwise(own))
    found = found.join(into.select(F.col("id").alias("_key"), F.col("into").alias("_met")), "_key", "left")
    return found.withColumn(key, F.coalesce("_sent", "_met", key)).select(*rows.columns)


def connected_components(
    vertices: DataFrame, edges: DataFrame, max_rounds: int = 100, popular_rows: int = POPULAR_ROWS
) -> DataFrame:
    """``(name, component)``: each vertex labelled by the smallest name of its component.

    Local contractions (Lacki et al., "Connected Components at Scale via Local Contractions", 2018): in every round
    each vertex joins the first vertex among itself and its neighbours, and only the edges between the vertices that
    are left go on. Vertices with many edges come first, which few rounds leave over. Others of their kind are put in
    a new order each round, so that a chain shrinks by a constant share. What each vertex joined is then followed
    back from the last round to the first. A vertex with more than ``popular_rows`` neighbours is never gathered in
    one task. Edges that are left after ``max_rounds`` rounds raise an error.
    """
    ends = edges.where(F.col("src") != F.col("dst"))
    ends = ends.select(F.col("src").alias("name")).union(ends.select("dst")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    few = F.lit(64) - F.length(F.bin("n"))
    names = ends.select("name", (F.shiftleft(few.cast("bigint"), ORDER_BITS) + F.monotonically_increasing_id()).alias("id"))
    names = written(names, "vertices")
    links = relinked(names, edges)
    rounds = []
    while not links.isEmpty():
        if len(rounds) == max_rounds:
            raise RuntimeError(f"the components are not settled after {max_rounds} rounds")
        order = F.lit(Random(len(rounds)).getrandbits(ORDER_BITS))
        both = links.select(F.col("src").alias("id"), F.col("dst").alias("near")).union(links.select("dst", "src"))
        first = F.least(F.min(F.col("near").bitwiseXOR(order)), F.col("id").bitwiseXOR(order)).bitwiseXOR(order)
        into = written(both.groupBy("id").agg(first.alias("into"), F.count(F.lit(1)).alias("degree")), "joined")
        popular = into.where(F.col("degree") > popular_rows)
        popular = None if popular.isEmpty() else popular
        rounds.append((into, popular))
        left = _moved(_moved(links, "src", into, popular), "dst", into, popular).where(F.col("src") != F.col("dst"))
        links = written(left.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "edges")
    if not rounds:
        return vertices.select("name", F.col("name").alias("component")).distinct()
    last = rounds.pop()[0].select("id", "into")
    for before, popular in reversed(rounds):
        # Only neighbours join a vertex, so one that very many joined has as many neighbours.
        if popular is not None:
            popular = popular.select("id").join(last, "id", "left").select("id", F.coalesce("into", "id").alias("into"))
        last = written(_moved(before.select("id", "into"), "into", last, popular), "joined")
    labels = written(names.join(last, "id").select("name", F.col("into").alias("group")), "labels")
    least = labels.groupBy("group").agg(F.min("name").alias("component"))
    named = looked_up(labels, least, "group", popular_rows)
    return (
        vertices.select("name").distinct().join(named, "name", "left")
        .select("name", F.coalesce("component", "name").alias("component"))
    )


def pagerank(
    vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_iter: int = 200
) -> DataFrame:
    """``(name, rank)``: PageRank with uniform teleport and dangling mass spread over all vertices.

    ``rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + M/N)`` where ``M`` is the rank
    held by vertices without out-edges. Iterates until the largest relative change of any rank is
    below ``tol``; the remaining error is then about ``tol * d / (1 - d)`` (under 0.006% for the
    defaults), well inside a 0.1% accuracy target.

    Vertices are numbered, and the edges stay where they were dealt out by their source. Each round sends
    them the current ranks and sums the contributions per destination, combined map-side before the shuffle.
    The ranks are written every round, so a lost executor recomputes one round.
    """
    names, links = numbered(vertices, edges)
    outdeg = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outdeg"))
    n = names.count()
    if not n:
        return names.select("name", F.lit(0.0).alias("rank"))
    start = names.select("id").join(outdeg, "id", "left")
    ranks = written(start.select("id", F.coalesce("outdeg", F.lit(0)).alias("outdeg"), F.lit(1.0 / n).alias("rank")), "ranks")
    dangling = F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling")
    dangling_mass = ranks.agg(dangling).first()[0]
    links = held(links, "src")
    for _ in range(max_iter):
        share = ranks.where("outdeg > 0").select(F.col("id").alias("src"), (F.col("rank") / F.col("outdeg")).alias("share"))
        contrib = links.join(share, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.withColumnRenamed("rank", "old").join(contrib, "id", "left").select(
            "id", "outdeg", "old", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        new = written(new, "ranks")
        change = F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change")
        stats = new.agg(change, dangling).first()
        ranks = new.select("id", "outdeg", "rank")
        dangling_mass = stats["dangling"]
        if stats["change"] < tol:
            break
    else:
        raise RuntimeError(f"the ranks are not settled after {max_iter} rounds")
    links.unpersist()
    return names.join(ranks, "id").select("name", "rank")


def hop_distances(edges: DataFrame, source: str, max_hops: int | None = None) -> DataFrame:
    """``(name, hops)``: fewest edge steps from ``source`` to every reachable vertex (BFS).

    Each round joins the frontier with the edges and removes vertices already reached with an
    anti-join, so every vertex is expanded once. The edge set does not change between rounds and
    is persisted (its lineage is a fixed few steps, recomputed if an executor is lost). Each new
    level is checkpointed; the reached set is the union of those checkpointed levels, so its
    lineage stays flat without a checkpoint of its own.
    """
    spark = edges.sparkSession
    e = edges.select(F.col("src").alias("name"), "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    levels = [spark.createDataFrame([(source, 0)], "name string, hops int")]
    reached = levels[0].select("name")
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (
            frontier.join(e, "name")
            .select(F.col("dst").alias("name")).distinct()
            .join(reached, "name", "left_anti")
        )
        step = _checkpoint(step)
        if step.isEmpty():
            break
        levels.append(step.select("name", F.lit(hop).alias("hops")))
        reached = reached.unionByName(step)
        frontier = step
    e.unpersist()
    return reduce(DataFrame.unionByName, levels)


def similar_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """``(person_a, person_b, size_a, size_b)``: pairs of sets that may reach the Jaccard ``threshold``, none missed.

    Elements are ordered by how many sets hold them, rarest first, and two sets reaching the threshold must share
    an element among the first ``|A| - ceil(t |A|) + 1`` of each. Only those prefixes are joined. Each set carries
    a signature, in which every element turns over one bit; bits that differ are at most the elements that
    differ, which rules out most pairs where they are made, before any is shuffled.
    """
    slot = F.pmod(F.xxhash64("friend"), F.lit(64 * SIGNATURE_WORDS))
    bit = F.expr(f"shiftleft(1L, int(pmod(xxhash64(friend), {64 * SIGNATURE_WORDS}) % 64))")
    words = [f"word_{k}" for k in range(SIGNATURE_WORDS)]
    signature = [
        F.bit_xor(F.when(F.floor(slot / 64) == k, bit).otherwise(F.lit(0).cast("bigint"))).alias(word) for k, word in enumerate(words)
    ]
    size = members.groupBy("person").agg(F.count(F.lit(1)).alias("size"), *signature)
    freq = members.groupBy("friend").agg(F.count(F.lit(1)).alias("df"))
    ordered = members.join(freq, "friend").join(size, "person")
    rank = F.row_number().over(Window.partitionBy("person").orderBy("df", "friend"))
    prefix_len = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - 1e-6) + 1
    prefix = ordered.withColumn("pos", rank).where(F.col("pos") <= prefix_len).select("person", "friend", "size", *words)
    differing = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b"))) for w in words])
    most = (1 - threshold) / (1 + threshold) * (F.col("size_a") + F.col("size_b")) + 1e-6
    return (
        pairs_within_groups(prefix, "friend", "person", ["size", *words])
        .where((F.col("size_b") >= threshold * F.col("size_a")) & (F.col("size_a") >= threshold * F.col("size_b")))
        .where(differing <= most)
        .select("person_a", "person_b", "size_a", "size_b")
        .distinct()
    )


def jaccard_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """``(person_a, person_b, jaccard)`` for every pair with exact Jaccard similarity >= threshold.

    All-pairs similarity with prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007) and signatures, see
    :func:`similar_candidates`. Every candidate pair is then verified with its exact intersection, so the result
    is exact while popular elements, which rarely fall in a prefix, do not make the candidate join explode.
    """
    members = sets.select(F.col("person"), F.col("friend")).distinct()
    candidates = similar_candidates(members, threshold)
    ma = members.select(F.col("person").alias("person_a"), "friend")
    mb = members.select(F.col("person").alias("person_b"), "friend")
    common = (
        candidates.join(ma, "person_a").join(mb, ["person_b", "friend"])
        .groupBy("person_a", "person_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    jaccard = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    return common.select("person_a", "person_b", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)
