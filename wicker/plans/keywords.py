"""Words that characterise a text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators.aggregates import explode_tokens
from wicker.operators.ordering import top_k_per_group
from wicker.plans.words import WORD_COUNT_BY_FILE_SQL
from wicker.sources.tables import read_table

FILE_KEYWORDS_SQL = f"""
WITH n AS (SELECT path, word, count AS occurrences FROM ({WORD_COUNT_BY_FILE_SQL}) WHERE word <> ''),
     f AS (SELECT word, count(*) AS files FROM n GROUP BY word),
     w AS (SELECT path, word, occurrences,
             round(occurrences * ln((SELECT count(DISTINCT path) FROM text_lines) / files), 9) AS weight
           FROM n JOIN f USING (word))
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY weight DESC, word))::INTEGER AS rank, word, occurrences, weight
FROM w QUALIFY rank <= 10
"""


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of greatest TF-IDF weight of each file, ties to the smaller word.

    The weight is a word's count in the file times the logarithm of (files / files with the word), rounded to
    nine decimals. Files without words count as files and give no rows.
    """
    counts = explode_tokens(lines, keep=["path"]).where(F.col("word") != "").groupBy("path", "word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.select("path").distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    weight = F.round(F.col("occurrences") * F.log(all_files / F.col("files")), 9)
    weighted = counts.join(spread, "word").withColumn("weight", weight)
    ranked = top_k_per_group(weighted, ["path"], [F.col("weight").desc(), F.col("word").asc()], k)
    return ranked.select("path", F.col("rank").cast("int"), "word", "occurrences", "weight")


def file_keywords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best characterise each text file."""
    return file_keywords(read_table(spark, data_dir, "text_lines"))
