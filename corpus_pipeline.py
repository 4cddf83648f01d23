"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and works on everything its predecessor kept. All but the
last return the columns of ``documents``. Stages are cut apart by Parquet tables in the folder that
``spark.checkpoint.dir`` names, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.llm.contamination import remove_contaminated
from wicker.llm.packing import pack_documents
from wicker.llm.secrets import scan_secrets
from wicker.llm.simhash import group_near_duplicates
from wicker.llm.toxicity import score_toxicity, train
from wicker.session import scratch_path

MAX_TOXICITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under ``MAX_TOXICITY``; a quarter of the ids never trains."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, train(docs, labels), result_col="__toxicity")
    return scored.where(F.col("__toxicity") < MAX_TOXICITY).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group within four bits of SimHash."""
    firsts = group_near_duplicates(docs).where("is_first")
    firsts = firsts.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__first")).distinct()
    hashed = docs.withColumn("__hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__first"))
    # Rows that repeat both id and text are all first, so one of them is chosen here.
    return hashed.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "__hash"]).drop("__hash")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a telling share of benchmark text."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each secret replaced by a mark that names its kind."""
    clean = scan_secrets(docs, spans_col="__spans", redacted_col="__redacted")
    # The length is renewed only where the text is.
    changed = F.size("__spans") > 0
    clean = clean.withColumn("n_chars", F.when(changed, F.length("__redacted").cast("long")).otherwise(F.col("n_chars")))
    return clean.withColumn("text", F.col("__redacted")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences; the vocabulary comes from TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = scratch_path(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
