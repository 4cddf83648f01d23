"""Word counting over text lines.

Words are split on single spaces after trailing spaces are removed (see
:func:`wicker.functions.tokens.space_tokens`). All counting is a hash aggregation with partial
(map-side) combining, so the heavily skewed word frequencies are combined before the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.functions.tokens import folded_word, white_space_tokens
from wicker.operators.aggregates import approx_distinct, collect_sorted, explode_tokens, word_count
from wicker.operators.keyed import stored_table, upsert_cells
from wicker.operators.ordering import top_k
from wicker.sources.sinks import write_key_value_text
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_lines, read_table, table_path

# Version stamped on the cells of a word-count load: 2019-01-01 00:00:00 UTC in epoch ms.
WORD_TABLE_VERSION = 1546300800000

# DuckDB form of the word split, shared by the check SQL below.
_WORDS = (
    "unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END)"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT {_WORDS} AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL}) WHERE word <> ''
QUALIFY rank <= 20
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS occurrences
FROM (SELECT path, {_WORDS} AS word FROM text_lines)
GROUP BY word
"""

INVERTED_INDEX_SQL = f"""
SELECT word, array_to_string(list_sort(list(DISTINCT path)), ',') AS paths, count(DISTINCT path)::BIGINT AS n_files
FROM (SELECT path, {_WORDS} AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT path, word, count(*)::BIGINT AS count
FROM (SELECT path, {_WORDS} AS word FROM text_lines)
GROUP BY path, word
"""

WORD_COUNT_TO_TABLE_SQL = f"""
WITH stored AS (
  SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
  FROM kv_cells WHERE tbl = 'wordcount' GROUP BY ALL
), fresh AS (
  SELECT word AS row_key, 'cf' AS family, 'num' AS qualifier, CAST(count AS VARCHAR) AS value,
         {WORD_TABLE_VERSION}::BIGINT AS version
  FROM ({WORD_COUNT_SQL}) WHERE word <> ''
), both_ AS (
  SELECT *, 0 AS incoming FROM stored UNION ALL SELECT *, 1 AS incoming FROM fresh
)
SELECT row_key, family, qualifier, arg_max(value, (version, incoming, value)) AS value, max(version) AS version
FROM both_ GROUP BY row_key, family, qualifier
"""


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every row of ``text_lines`` (with its path)."""
    lines = read_table(spark, data_dir, "text_lines").select("path", "value")
    return explode_tokens(lines, keep=["path"])


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, count)``: occurrences of each word over all text lines, the empty word included."""
    return word_count(read_table(spark, data_dir, "text_lines").select("value"))


def run_word_count_job(spark: SparkSession, input_path: str, output_root: str) -> str:
    """Count the words of a line table or text folder and publish ``word<TAB>count`` lines.

    Returns the path of the published version of ``output_root``.
    """
    counts = word_count(read_lines(spark, input_path, offsets=False).select("value"))
    return write_key_value_text(counts, output_root, "word", "count")


def word_table_cells(lines: DataFrame, version: int = WORD_TABLE_VERSION) -> DataFrame:
    """One ``cf:num`` cell per non-empty word holding its count as decimal text."""
    counts = word_count(lines.select("value")).where(F.col("word") != "")
    return counts.select(
        F.col("word").alias("row_key"),
        F.lit("cf").alias("family"),
        F.lit("num").alias("qualifier"),
        F.col("count").cast("string").alias("value"),
        F.lit(version).cast("bigint").alias("version"),
    )


def word_count_to_table(lines: DataFrame, stored: DataFrame, version: int = WORD_TABLE_VERSION) -> DataFrame:
    """Merge fresh word counts into a stored word table; words absent from this run keep their cells."""
    return upsert_cells(stored, word_table_cells(lines, version))


def word_count_to_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``wordcount`` table after loading the counts of ``text_lines`` into it."""
    stored = stored_table(read_table(spark, data_dir, "kv_cells"), "wordcount")
    return word_count_to_table(read_table(spark, data_dir, "text_lines"), stored)


def run_word_count_to_table_job(
    spark: SparkSession, input_path: str, table_root: str, seed_cells: DataFrame | None = None,
    version: int = WORD_TABLE_VERSION,
) -> str:
    """Load word counts into the versioned word table at ``table_root`` and publish a new version.

    The current version is read (or ``seed_cells`` when the table has none yet), merged with the
    new counts and published atomically; readers keep seeing the old version until it commits.
    """
    table = VersionedFolder(table_root)
    stored = table.read_parquet(spark)
    if stored is None:
        stored = seed_cells if seed_cells is not None else spark.createDataFrame([], "row_key string, family string, qualifier string, value string, version bigint")
    merged = word_count_to_table(read_lines(spark, input_path, offsets=False), stored, version)
    return table.publish_parquet(merged.repartitionByRange("row_key"), sort_within=["row_key", "family", "qualifier"])


def top_words_query(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties broken by the word."""
    counts = word_count_query(spark, data_dir).where(F.col("word") != "")
    ranked = top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def word_document_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: distinct files containing it and total occurrences.

    Counted in two aggregation levels, ``(word, path)`` then ``word``, so no distinct set of
    paths is ever held per word.
    """
    per_file = words(spark, data_dir).groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences"))


def inverted_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty word: the sorted, comma-joined list of files containing it."""
    pairs = words(spark, data_dir).where(F.col("word") != "").distinct()
    return pairs.groupBy("word").agg(
        collect_sorted("path").alias("paths"),
        F.count(F.lit(1)).alias("n_files"),
    )


def word_count_by_file_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each file."""
    return words(spark, data_dir).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def folded_word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts ignoring case, Unicode composition and punctuation at word edges."""
    raw = read_table(spark, data_dir, "text_lines").select(F.explode(white_space_tokens("value")).alias("raw"))
    counts = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    folded = counts.select(folded_word("raw").alias("word"), "n").where(F.col("word") != "")
    return folded.groupBy("word").agg(F.sum("n").alias("count"))


def approx_distinct_words_query(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """One pass: a HyperLogLog estimate of distinct words (0.41% standard error) and the exact number of words."""
    tokens = explode_tokens(read_table(spark, data_dir, "text_lines").select("value"))
    return tokens.agg(
        approx_distinct("word", lg_k).alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def _frequent_items(counters: int):
    """Per-partition Misra-Gries summary with ``counters`` counters, merged batch by batch.

    Each summary undercounts a word by at most (words in the partition) / (counters + 1), so the
    sum over partitions undercounts by at most N / (counters + 1).
    """

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        words_seen = 0
        for batch in batches:
            words_seen += len(batch)
            summary = summary.add(batch["word"].value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(str), "count": summary.values.astype("int64")})
        # The partition's number of words, under a null word.
        yield pd.DataFrame({"word": pd.Series([None], dtype="object"), "count": [words_seen]})

    return summarise


def approx_top_words_query(
    spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Words making up at least ``support`` of all non-empty words, with approximate counts.

    One pass over the words builds a bounded Misra-Gries summary per partition (at most
    ``1/error`` counters, so only that many rows per partition are shuffled), together with the
    partition's number of words; summaries are added per word. Estimates undercount by at most
    ``error * N``; a word is reported when its estimate reaches ``support - error`` of N, which
    keeps every word at or above ``support``.
    """
    tokens = explode_tokens(read_table(spark, data_dir, "text_lines").select("value")).where(F.col("word") != "")
    counters = int(1 / error)
    summaries = tokens.mapInPandas(_frequent_items(counters), "word string, count bigint")
    # At most ``counters`` rows per partition plus one row of its word count; kept for the
    # threshold lookup and the final filter, so the text is read once.
    merged = summaries.groupBy("word").agg(F.sum("count").alias("est")).persist()
    # ``collect`` runs every partition, so the whole summary is cached; it returns at most one row.
    total = merged.where(F.col("word").isNull()).collect()
    n = total[0]["est"] if total else 0
    return merged.where(F.col("word").isNotNull() & (F.col("est") >= (support - error) * n)).select(
        "word", F.col("est").cast("double").alias("est_count")
    )


__all__ = [
    "WORD_COUNT_SQL",
    "approx_distinct_words_query",
    "approx_top_words_query",
    "folded_word_count_query",
    "inverted_index_query",
    "run_word_count_job",
    "run_word_count_to_table_job",
    "table_path",
    "top_words_query",
    "word_count_by_file_query",
    "word_count_query",
    "word_count_to_table_query",
    "word_document_frequency_query",
]


from wicker._worker import ship_by_value

ship_by_value(__name__)
