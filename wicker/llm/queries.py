"""Queries that apply the corpus operators to whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wicker.llm.chat import format_turns, read_turns, unescape
from wicker.llm.contamination import find_contamination
from wicker.llm.language import identify_language, learn_texts
from wicker.llm.lexical_search import rank_documents
from wicker.llm.line_dedup import drop_common_lines
from wicker.llm.line_quality import clean_lines
from wicker.llm.packing import pack_documents
from wicker.llm.page_text import extract_main_text, main_text
from wicker.llm.periodic_runs import find_periodic_runs
from wicker.llm.secrets import scan_secrets
from wicker.llm.simhash import group_near_duplicates
from wicker.llm.substrings import remove_repeats
from wicker.llm.toxicity import score_toxicity, train


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep verdict of line-first cleaning for every document."""
    judged = clean_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "line_chars", "good_line_chars",
    ]
    return judged.select("doc_id", *[F.col("line_quality")[n].alias(n) for n in names])


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in every document, those inside encoded stretches included.

    Counts and ``base_sha256`` cover the secrets that stand in the text itself.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs).select("doc_id", "secret_spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = found.withColumn("plain", F.filter("secret_spans", lambda s: s["layer"] == 0))
    counts = {
        f"n_{kind}": F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")
        for kind in ("assign", "access", "hex")
    }
    return found.select(
        "doc_id",
        *[value.alias(name) for name, value in counts.items()],
        F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
        (F.size("secret_spans") - F.size("plain")).cast("long").alias("n_encoded"),
    )


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def _digest_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of formatted turns that arrive sorted by conversation and turn; one turn is held at a time."""
    names = [x.split()[0] for x in DIGESTS.split(", ")]
    key, state = None, None

    def finished() -> tuple:
        conv_id, n, turns, loss_chars, loss, chars = state
        return (conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)

    for batch in batches:
        done = []
        for conv_id, formatted, start, end in batch.itertuples(index=False):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if state is None or conv_id != key:
                if state is not None:
                    done.append(finished())
                key, state = conv_id, [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(formatted):
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
            learned = unescape(formatted[start:end])
            state[3] += len(learned)
            state[4].update(learned.encode())
            state[5] += len(formatted)
        yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
    if state is not None:
        yield pd.DataFrame([finished()], columns=names).astype({"conv_id": "Int64"})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all turns and digest, per conversation, what reading the training text back gives."""
    part = F.struct(
        F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")
    )
    formatted = format_turns(turns.withColumn("parts", F.array(part)))
    ordered = formatted.select("conv_id", "turn", "chat.formatted", "chat.loss_start", "chat.loss_end")
    return (
        ordered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInPandas(_digest_conversations, DIGESTS)
    )


def contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark texts word for word."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, data_dir, "benchmark")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the ids never takes part in training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 2,048 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_duplicate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest id among its near copies."""
    grouped = group_near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return grouped.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def page_language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its main text, its markup, its host and its address suffix."""

    @pandas_udf("string")
    def article(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in html])

    pages = _table(spark, data_dir, "pages").select(
        "page_id",
        "url",
        article("html").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)", 1)).alias("host"),
    )
    found = identify_language(pages, learn_texts(_table(spark, data_dir, "documents")))
    return found.select("page_id", "url", "declared", "language.*")


def repeated_substring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once byte strings of 400 bytes that occur elsewhere are removed."""
    judged = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "repeats.n_bytes",
        "repeats.n_removed",
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its passages that repeat themselves at least four times in a row, and what collapsing them leaves."""
    found = find_periodic_runs(docs.select("doc_id", "text"))
    runs, top = F.col("periodic.runs"), F.col("periodic.top")
    listed = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *[top[name].alias(name) for name in ("start", "length", "period")],
        F.expr("(1000 * periodic.top.length) div periodic.top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"),
    )


def common_line_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once lines that three or more documents share are dropped from all but one."""
    left = drop_common_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def benchmark_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark text best."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, _table(spark, data_dir, "benchmark").select("item_id", "text"))
