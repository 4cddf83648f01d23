"""How vertices hang together: groups that reach each other along directed edges, and cores.

Each round of the loops here is a few joins and aggregations over edges and labels, written to the shared
checkpoint folder; only a count of changes reaches the driver. A loop that is not settled in time raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicker.operators.graph import undirected
from wicker.operators.vertices import ends_of, held, looked_up, numbered
from wicker.session import written

MAX_ROUNDS = 1000


def _least_reaching(edges: DataFrame) -> DataFrame:
    """``(id, label)``: the smallest vertex from which each vertex can be reached, itself included.

    The edges stay where they were dealt out once. Only vertices whose label fell in the last round tell their
    neighbours. All take the label of the vertex that their label names too, so labels cross a long path in a
    number of rounds that grows with its logarithm.
    """
    links = held(edges, "src")
    labels = ends_of(edges).select(F.col("name").alias("id"), F.col("name").alias("label"), F.lit(None).cast("bigint").alias("old"))
    for _ in range(MAX_ROUNDS):
        fallen = labels.where(F.col("old").isNull() | (F.col("old") != F.col("label"))).select(F.col("id").alias("src"), "label")
        near = links.join(fallen, "src").groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("near"))
        nearer = labels.join(near, "id", "left").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        nearer = written(nearer, "labels")
        # Most labels name a vertex that keeps its own; only the others lead further.
        further = nearer.where(F.col("label") != F.col("id")).select(F.col("id").alias("label"), F.col("label").alias("further"))
        labels = nearer.join(further, "label", "left").select("id", F.coalesce("further", "label").alias("label"), "old")
        labels = written(labels, "labels")
        if labels.where(F.col("old") != F.col("label")).isEmpty():
            links.unpersist()
            return labels.select("id", "label")
    raise RuntimeError(f"the labels are not settled after {MAX_ROUNDS} rounds")


def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(name, component)``: the smallest name of those that each vertex reaches and is reached by.

    Vertices are coloured by the smallest vertex that reaches them. Those that reach it back make up its
    component; every colour gives one per pass, and the rest goes on within its colour (Orzan, 2004). Vertices
    without edges in both directions are alone and are left out first. Vertices are compared by numbers that
    follow hashes of the names, so that even a long chain falls into many colours at once.
    """
    found = None
    numbers, edges = numbered(ends_of(edges), edges)
    size = edges.count()
    for _ in range(MAX_ROUNDS):
        entered = edges.select(F.col("dst").alias("src")).distinct()
        left = edges.select(F.col("src").alias("dst")).distinct()
        inner = written(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"), "edges")
        size, before = inner.count(), size
        edges = inner
        if not size:
            break
        if size < before * 0.9:
            continue
        reached = _least_reaching(edges)
        colour = lambda end: reached.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label"))
        within = edges.join(colour("src"), "src").join(colour("dst"), "dst").where(F.col("src_label") == F.col("dst_label"))
        within = written(within.select("src", "dst"), "edges")
        back = _least_reaching(within.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        settled = written(back.join(reached, ["id", "label"]).select("id", F.col("label").alias("group")), "components")
        found = settled if found is None else found.unionByName(settled)
        ids = settled.select("id")
        edges = written(
            within.join(ids.withColumnRenamed("id", "src"), "src", "left_anti")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"), "edges"
        )
        size = edges.count()
    else:
        raise RuntimeError(f"the components are not settled after {MAX_ROUNDS} rounds")
    names = vertices.select("name").distinct()
    if found is None:
        return names.withColumn("component", F.col("name"))
    found = written(numbers.join(found, "id").select("name", "group"), "components")
    least = found.groupBy("group").agg(F.min("name").alias("component"))
    named = looked_up(found, least, "group").select("name", "component")
    return names.join(named, "name", "left").select("name", F.coalesce("component", "name").alias("component"))


def core_numbers(vertices: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(name, core)``: the greatest k such that the vertex lies in a group where each has k neighbours inside.

    Starting from its number of neighbours, each vertex takes the greatest h for which h of its neighbours have
    at least h, again and again; the numbers only fall, and end at the cores (Lü et al., 2016). Neighbours are
    counted per number before they are compared, so a popular vertex is not gathered in one place.
    """
    pairs = undirected(edges, src, dst)
    both = written(pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))), "edges")
    cores = written(both.groupBy(F.col("u").alias("name")).agg(F.count(F.lit(1)).alias("core")), "cores")
    downwards = Window.partitionBy("name", "core").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(MAX_ROUNDS):
        of_neighbour = cores.select(F.col("name").alias("v"), F.col("core").alias("value"))
        counts = (
            both.join(of_neighbour, "v").join(cores.withColumnRenamed("name", "u"), "u")
            .groupBy(F.col("u").alias("name"), "core", F.least("value", "core").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        reached = F.least("value", F.sum("n").over(downwards))
        fallen = counts.withColumn("h", reached).groupBy("name", "core").agg(F.max("h").alias("h"))
        fallen = written(fallen, "cores")
        cores = fallen.select("name", F.col("h").alias("core"))
        if fallen.where(F.col("h") < F.col("core")).isEmpty():
            break
    else:
        raise RuntimeError(f"the cores are not settled after {MAX_ROUNDS} rounds")
    names = vertices.select("name").distinct()
    return names.join(cores, "name", "left").select("name", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))


def reach_estimates(vertices: DataFrame, edges: DataFrame, steps: int = 3, lg_k: int = 13) -> DataFrame:
    """``(name, reach_est)``: about how many vertices each one reaches in at most ``steps`` directed steps.

    Every vertex holds a sketch of the names it reaches, at first its own, and takes in the sketches of the
    vertices it points to once per step. A sketch has a fixed size, so nothing grows with what is reached;
    the relative standard error is about ``1.04 / sqrt(2 ** lg_k)``. The vertex itself counts.
    """
    edges = written(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "edges")
    names = vertices.select("name").distinct()
    sketches = written(names.groupBy("name").agg(F.hll_sketch_agg("name", lg_k).alias("sketch")), "sketches")
    for _ in range(steps):
        taken = edges.join(sketches.withColumnRenamed("name", "dst"), "dst").select(F.col("src").alias("name"), "sketch")
        merged = sketches.unionByName(taken).groupBy("name").agg(F.hll_union_agg("sketch").alias("sketch"))
        sketches = written(merged, "sketches")
    return sketches.select("name", F.hll_sketch_estimate("sketch").cast("double").alias("reach_est"))


def exact_reach(sources: DataFrame, edges: DataFrame, steps: int = 3) -> DataFrame:
    """``(name, reach)``: how many vertices each of a few ``sources`` (``name``) reaches in at most ``steps`` steps."""
    reached = sources.select("name", F.col("name").alias("dst")).distinct()
    follow = edges.select(F.col("src").alias("dst"), F.col("dst").alias("next")).distinct()
    for _ in range(steps):
        reached = written(reached.union(reached.join(follow, "dst").select("name", "next")).distinct(), "reached")
    return reached.groupBy("name").agg(F.count(F.lit(1)).alias("reach"))
