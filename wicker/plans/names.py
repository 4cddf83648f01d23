"""Names of the people files that look like misspellings of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators.similar_text import similar_pairs
from wicker.sources.delimited import parse_people, valid
from wicker.sources.tables import read_lines, table_path


def similar_names(people: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(name_a, name_b, distance, lines_a, lines_b)`` for names at most ``max_distance`` letters apart.

    ``lines_a`` and ``lines_b`` count the lines with each name: next to a common name, a rare one is
    likely a misspelling.
    """
    counts = people.where(F.col("name") != "").groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    pairs = similar_pairs(counts, "name", max_distance)
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("name").alias(f"name_{side}"), F.col("lines").alias(f"lines_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "lines_a", "lines_b")


def similar_people_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of names in the people files that differ by a letter or two."""
    return similar_names(valid(parse_people(read_lines(spark, table_path(data_dir, "people_lines")))))
