"""Graphs in numbers: what rounds over all edges need to stay small and in place.

Names are turned into numbers once, so that edges take a few bytes. Edges that do not change between rounds are
held where they were dealt out; a round then moves only what the vertices learn, combined before it is sent.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicker.session import written

# A key of more rows than this is looked up where its rows lie.
POPULAR_ROWS = 100_000


def numbered(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(name, id)`` of every vertex and the distinct ``edges`` as ``(src, dst)`` numbers, without loops.

    ``vertices`` (``name``) must hold both ends of each edge that is to count. Numbers follow hashes of the names:
    their order says nothing about the graph, so a chain of names in order is no chain of rising numbers.
    """
    shuffled = vertices.select("name").distinct().sortWithinPartitions(F.xxhash64("name"))
    names = written(shuffled.withColumn("id", F.monotonically_increasing_id()), "vertices")
    return names, relinked(names, edges)


def relinked(names: DataFrame, edges: DataFrame) -> DataFrame:
    """The distinct ``edges`` between the numbers (``name``, ``id``) of their ends, without loops."""
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    for end in ("src", "dst"):
        links = links.join(names.select(F.col("name").alias(end), F.col("id").alias(f"{end}_id")), end).drop(end)
    return written(links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), "edges")


def ends_of(edges: DataFrame) -> DataFrame:
    """``(name)``: every vertex of ``edges`` (``src``, ``dst``), once."""
    return edges.select(F.col("src").alias("name")).union(edges.select("dst")).distinct()


def held(edges: DataFrame, key: str) -> DataFrame:
    """``edges`` dealt out and sorted by ``key`` once, for joins on it in many rounds; to be unpersisted."""
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = edges.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()  # only what is already stored tells the planner how it is dealt out
    return placed


def looked_up(rows: DataFrame, table: DataFrame, key: str, popular_rows: int = POPULAR_ROWS) -> DataFrame:
    """``rows`` left joined with ``table``, which has one row per ``key``, however many rows share a key.

    The few keys with very many rows are sent to those rows; all others meet their rows in a shuffle.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    popular = written(counts.where(F.col("_n") > popular_rows).select(key), "popular")
    if popular.isEmpty():
        return rows.join(table, key, "left")
    popular = F.broadcast(popular)
    many = rows.join(popular, key, "left_semi").join(F.broadcast(table.join(popular, key, "left_semi")), key, "left")
    return many.unionByName(rows.join(popular, key, "left_anti").join(table, key, "left"))
