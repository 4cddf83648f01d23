"""Pairs of short texts within a small edit distance, found by an index instead of comparing all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicker.operators.pairs import pairs_within_groups

GRAM = 2


def _grams(text: Column) -> Column:
    """The two-character pieces of a text, those that come again numbered, so that each is there once."""
    pieces = F.transform(F.sequence(F.lit(1), F.char_length(text) - GRAM + 1), lambda i: F.substr(text, i, F.lit(GRAM)))
    seen = lambda piece, i: F.size(F.filter(F.slice(pieces, 1, i + 1), lambda other: other == piece))
    return F.transform(pieces, lambda piece, i: F.concat(piece, seen(piece, i).cast("string")))


def _without(text: Column, characters: int) -> Column:
    """All texts that deleting up to so many characters leaves."""
    every = step = F.array(text)
    for _ in range(characters):
        shorter = lambda x: F.transform(
            F.sequence(F.lit(1), F.char_length(x)), lambda i: F.concat(F.substr(x, F.lit(1), i - 1), F.substr(x, i + 1))
        )
        step = F.array_distinct(F.flatten(F.transform(step, shorter)))
        every = F.array_union(every, step)
    return every


def similar_pairs(texts: DataFrame, column: str, max_distance: int = 2) -> DataFrame:
    """``(<column>_a, <column>_b, distance)`` for distinct texts ``a < b`` at most ``max_distance`` edits apart.

    An edit inserts, deletes or replaces one character. It changes two of a text's two-character pieces at most,
    so of similar texts the few rarest pieces can't all differ: only texts that share one of them are compared.
    Where one text is too short for that, both are; they are compared if deleting characters can make them equal.
    Empty and null texts are left out.
    """
    changed = GRAM * max_distance
    distinct = texts.select(F.col(column).alias("t")).where(F.col("t") != "").distinct().withColumn("n", F.char_length("t"))
    pieces = distinct.where(F.col("n") >= changed + GRAM).select("t", F.explode(_grams(F.col("t"))).alias("key"))
    frequency = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("texts"))
    rarest = Window.partitionBy("t").orderBy("texts", "key")
    prefixes = pieces.join(frequency, "key").withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= changed + 1)
    by_piece = pairs_within_groups(prefixes.select("key", "t"), "key", "t")

    short = distinct.where(F.col("n") < changed + GRAM + max_distance)
    by_deletion = pairs_within_groups(short.select("t", F.explode(_without(F.col("t"), max_distance)).alias("key")), "key", "t")
    by_deletion = by_deletion.where(F.least(F.char_length("t_a"), F.char_length("t_b")) < changed + GRAM)

    distance = F.levenshtein("t_a", "t_b", max_distance)
    return (
        by_piece.unionByName(by_deletion)
        .withColumn("distance", distance)
        .where(F.col("distance") >= 0)
        .select(F.col("t_a").alias(f"{column}_a"), F.col("t_b").alias(f"{column}_b"), "distance")
        .distinct()
    )
