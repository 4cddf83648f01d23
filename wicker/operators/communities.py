"""Communities of a graph by greedy modularity gain.

Every vertex starts alone. In each round a random half of the vertices move to the neighbouring community
that raises modularity most (Blondel et al., "Fast unfolding of communities in large networks", 2008);
moving only half of them keeps two neighbours from swapping places for ever. When few still move, or moves no
longer raise modularity, communities become the vertices of a smaller graph and the same starts again. A round is a few joins and aggregations over
the edges; only counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicker.operators.graph import undirected
from wicker.operators.vertices import held, looked_up, numbered
from wicker.session import written

# A level ends once at most this share of its vertices would still move.
SETTLED_SHARE = 0.02
# It also ends once modularity, without loops, has risen by less than this over so many rounds.
LEAST_RISE = 0.005
PATIENCE = 3


def _move(links: DataFrame, total: float, rounds: int) -> DataFrame:
    """``(u, c)``: the community of each vertex of ``links`` (``u, v, w`` in both directions, loops included)."""
    homes = written(links.groupBy("u").agg(F.sum("w").alias("k")).withColumn("c", F.col("u")), "communities")
    vertices = homes.count()
    between = held(links.where(F.col("u") != F.col("v")), "v")
    earlier: list[float] = []
    for round_no in range(rounds):
        reach = between.join(homes.select(F.col("u").alias("v"), "c"), "v").select("u", "c", "w")
        # Staying is an option also without links into the own community.
        reach = reach.unionByName(homes.select("u", "c", F.lit(0.0).alias("w"))).groupBy("u", "c").agg(F.sum("w").alias("w"))
        sizes = homes.groupBy("c").agg(F.sum("k").alias("size"))
        options = reach.join(sizes, "c").join(homes.select("u", "k", F.col("c").alias("own")), "u")
        stays = F.col("c") == F.col("own")
        others = F.col("size") - F.when(stays, F.col("k")).otherwise(0.0)
        gain = F.round(F.col("w") - F.col("k") * others / total, 9)
        inside = F.sum(F.when(stays, F.col("w") - F.col("k") * F.col("size") / total)).alias("inside")
        best = options.groupBy("u", "k", "own").agg(F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "c")).alias("best"), inside)
        moves = F.pmod(F.xxhash64("u", F.lit(round_no)), F.lit(2)) == 0
        settled = F.when(moves, F.col("best.c")).otherwise(F.col("own")).alias("c")
        moved_on = best.select("u", "k", "own", settled, (F.col("best.c") != F.col("own")).alias("wants"), "inside")
        before, homes = homes, written(moved_on, "communities")
        wanting, moved, modularity = homes.agg(
            F.count_if("wants"), F.count_if(F.col("c") != F.col("own")), F.sum("inside") / total
        ).first()
        homes = homes.select("u", "k", "c")
        # Those who would move may all be in the half that waits.
        if wanting <= SETTLED_SHARE * vertices and (moved or not wanting):
            break
        # Many may go on changing places between communities that are equally good.
        if len(earlier) >= PATIENCE and modularity < earlier[-PATIENCE] + LEAST_RISE:
            homes = before
            break
        earlier.append(modularity)
    else:
        raise RuntimeError(f"the communities are not settled after {rounds} rounds")
    between.unpersist()
    return homes.select("u", "c")


def communities(vertices: DataFrame, edges: DataFrame, levels: int = 50, rounds: int = 100) -> DataFrame:
    """``(name, community)``: each vertex with the smallest name of its community.

    ``edges`` (``src``, ``dst``) count once per pair of vertices, in either direction. A vertex without edges
    is a community of its own. Levels follow until one merges nothing; a graph that needs more than
    ``levels``, or more than ``rounds`` in one of them, raises an error.
    """
    names, arcs = numbered(vertices, edges)
    pairs = undirected(arcs, "src", "dst").select("u", "v", F.lit(1.0).alias("w"))
    links = written(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"), "w")), "communities")
    size = links.count()
    total = float(size)
    member = names.select("name", F.col("id").alias("c"))
    for _ in range(levels if total else 0):
        homes = _move(links, total, rounds)
        member = written(
            looked_up(member, homes.select(F.col("u").alias("c"), F.col("c").alias("next")), "c")
            .select("name", F.coalesce("next", "c").alias("c")), "communities"
        )
        merged = written(
            links.join(homes.withColumnRenamed("c", "cu"), "u")
            .join(homes.select(F.col("u").alias("v"), F.col("c").alias("cv")), "v")
            .groupBy(F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w")),
            "communities",
        )
        size, before = merged.count(), size
        if size == before:
            break
        links = merged
    else:
        if total:
            raise RuntimeError(f"the communities still merge after {levels} levels")
    least = member.groupBy("c").agg(F.min("name").alias("community"))
    return looked_up(member, least, "c").select("name", "community")
