"""Pairs of spans of time that overlap, found in time buckets that fit the length of the spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets of the first level last so long; those of each next level four times as long.
BUCKET_SECONDS = 900
GROWTH = 4


def _width(level: Column, bucket: int) -> Column:
    return F.lit(bucket) * F.pow(F.lit(GROWTH), level).cast("bigint")


def overlapping_pairs(spans: DataFrame, group: str, member: str, bucket: int = BUCKET_SECONDS) -> DataFrame:
    """``(group, <member>_a, <member>_b, start)``: one row per two overlapping spans of a group, ``a < b``.

    ``spans`` has whole numbers ``start`` (inclusive) and ``end`` (exclusive, greater than ``start``). Spans of
    one member don't pair. ``start`` of the result is the first moment that both cover.

    Each span has a level whose buckets are at least as long as it is, so it lies in two or three buckets there,
    however long it lasts. Spans also visit the higher levels that occur in their group, and meet the longer
    spans in the buckets of those. Two spans can share several buckets; the one in which the later of them
    starts counts. Groups with a single member are left out before anything is dealt out by bucket.
    """
    length = F.col("end") - F.col("start")
    level = F.ceil(F.greatest(F.log(float(GROWTH), length / bucket), F.lit(0.0))).cast("int")
    spans = spans.select(group, F.col(member).alias("_m"), "start", "end", level.alias("_own"))
    levels = (
        spans.groupBy(group)
        .agg(F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.collect_set("_own").alias("_levels"))
        .where(F.col("_first") < F.col("_last"))
        .select(group, "_levels")
    )
    visits = spans.join(levels, group).withColumn("_level", F.explode(F.filter("_levels", lambda x: x >= F.col("_own")))).drop("_levels")
    width = _width(F.col("_level"), bucket)
    buckets = F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width))
    placed = visits.withColumn("_bucket", F.explode(buckets))

    def side(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.select(group, "_level", "_bucket", *[F.col(c).alias(f"{c}{suffix}") for c in ("_m", "start", "end", "_own")])

    longer = side(placed.where(F.col("_own") == F.col("_level")), "1")
    met = longer.join(side(placed, "2"), [group, "_level", "_bucket"])
    start = F.greatest("start1", "start2")
    # Two spans of one level meet in both orders.
    once = (F.col("_own2") < F.col("_level")) & (F.col("_m1") != F.col("_m2")) | (F.col("_m1") < F.col("_m2"))
    overlap = (start < F.least("end1", "end2")) & (F.floor(start / _width(F.col("_level"), bucket)) == F.col("_bucket"))
    return met.where(once & overlap).select(
        group, F.least("_m1", "_m2").alias(f"{member}_a"), F.greatest("_m1", "_m2").alias(f"{member}_b"), start.alias("start")
    )
