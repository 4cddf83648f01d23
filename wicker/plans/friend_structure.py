"""How people hang together by their friend lists: groups, cores and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators.item_sets import closed_item_sets
from wicker.operators.structure import core_numbers, exact_reach, reach_estimates, strong_components
from wicker.plans.friends import adjacency, edges, edges_of, names_of
from wicker.session import scratch_path, written
from wicker.sources.delimited import parse_adjacency
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_lines, table_path

# Names whose exact reach is counted to measure the error of the estimates.
CHECKED_NAMES = 100


def _graph(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return names_of(parsed), edges_of(parsed).select(F.col("person").alias("src"), F.col("friend").alias("dst"))


def directed_friend_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who reach each other by following friend lists from person to friend."""
    groups = written(strong_components(*_graph(adjacency(spark, data_dir))), "groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "component").select("name", "component", "members")


def friend_core_numbers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep in the densest part of the friendship graph each name lies."""
    return core_numbers(*_graph(adjacency(spark, data_dir)))


def frequent_friend_sets_query(spark: SparkSession, data_dir: str, min_persons: int = 5) -> DataFrame:
    """Sets of three or more friends that at least ``min_persons`` people list together, as large as they can be."""
    sets = closed_item_sets(edges(spark, data_dir), "person", "friend", min_persons, min_items=3)
    return sets.select(
        F.array_join("items", ",").alias("friends"), F.size("items").cast("bigint").alias("n_friends"), F.col("groups").alias("persons")
    )


def friend_reach(parsed: DataFrame, steps: int = 3) -> tuple[DataFrame, DataFrame]:
    """Estimated reach of every name, and the error measured on some names chosen by hash.

    The report has one row per checked name: ``name``, ``reach``, ``reach_est`` and ``error``, the relative error.
    """
    names, edges = _graph(parsed)
    estimates = written(reach_estimates(names, edges, steps), "reach")
    checked = estimates.orderBy(F.xxhash64("name"), "name").limit(CHECKED_NAMES)
    report = checked.join(exact_reach(checked.select("name"), edges, steps), "name")
    return estimates, report.select("name", "reach", "reach_est", (F.col("reach_est") / F.col("reach") - 1).alias("error"))


def run_friend_reach_job(spark: SparkSession, input_path: str, output_root: str, report_root: str) -> tuple[str, str]:
    """Publish the estimated reach of every name and a report of the measured error."""
    estimates, report = friend_reach(parse_adjacency(read_lines(spark, input_path, offsets=False)))
    return VersionedFolder(output_root).publish_parquet(estimates), VersionedFolder(report_root).publish_parquet(report)


def friend_reach_estimates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many names each name reaches within three friend-list steps.

    The error measured on the checked names is published beside the estimates by :func:`run_friend_reach_job`.
    """
    root = scratch_path(spark, "friend_reach")
    published, _ = run_friend_reach_job(spark, table_path(data_dir, "friend_lines"), f"{root}/reach", f"{root}/error")
    return spark.read.parquet(published)
