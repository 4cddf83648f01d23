"""Language identification that fuses what the text says with what its surroundings suggest.

The text speaks through naive Bayes over character trigrams, learned from all labelled documents. The
declared markup language, the address suffix and the host speak through tables counted over all pages:
the host's prior is smoothed by its suffix, the suffix's by the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BITS = 14
CHUNK = 1 << 20


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed character trigrams of a text, lower-cased."""
    counts = np.zeros(1 << BITS, np.int64)
    for at in range(0, len(text or ""), CHUNK):
        part = f" {text[at : at + CHUNK].lower()} "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        mixed = (codes[:-2] * np.uint64(31) + codes[1:-1]) * np.uint64(1009) + codes[2:]
        bucket = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
        counts += np.bincount(bucket.astype(np.int64), minlength=1 << BITS)
    return counts


def learn_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities, counted over all rows that name a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in batch.itertuples(index=False):
                total[lang] = total.get(lang, 0) + trigram_counts(text)
        for lang, counts in total.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": counts[at]})

    known = docs.where(F.col(lang_col).isNotNull()).select(lang_col, text_col)
    sums = known.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # A row per language and bucket at most, whatever the size of the corpus.
    rows = sums.toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), 1 << BITS), 0.5)
    for k, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        table[k, own["bucket"].to_numpy(np.int64)] += own["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def identify_language(
    pages: DataFrame,
    model: tuple[list[str], np.ndarray],
    text_col: str = "text",
    declared_col: str = "declared",
    host_col: str = "host",
    result_col: str = "language",
    strength: float = 5.0,
    text_weight: float = 0.2,
) -> DataFrame:
    """Add a struct with the likeliest language, its probability and the language that the text alone suggests.

    ``strength`` is how many pages a broader prior counts for in a narrower one. Trigrams of one text
    depend on each other, so their evidence is scaled by ``text_weight``. Null texts give no evidence, null
    declarations and hosts are values of their own. Without any known language the struct's fields are
    null. A column that is already called ``result_col`` is replaced; all others pass through.
    """
    languages, table = model
    empty = F.struct(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("by_text"))
    if not languages:
        return pages.withColumn(result_col, empty)
    shared = pages.sparkSession.sparkContext.broadcast(table)

    @pandas_udf("array<double>")
    def likelihood(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([(text_weight * (shared.value @ trigram_counts(x))).tolist() for x in texts])

    best = lambda scores: F.array_position(scores, F.array_max(scores)).cast("int")
    names = F.array(*[F.lit(x) for x in languages])
    out = pages.withColumn("__text", likelihood(F.col(text_col)))
    out = out.withColumn("__declared", F.lower(F.substring(F.coalesce(F.col(declared_col), F.lit("")), 1, 2)))
    out = out.withColumn("__host", F.coalesce(F.col(host_col), F.lit("")))
    out = out.withColumn("__suffix", F.substring_index("__host", ".", -1)).withColumn("__k", best(F.col("__text")))

    def counted(*keys: str) -> DataFrame:
        """Pages by key and text language, as one array per key."""
        sums = [F.sum((F.col("__k") == k + 1).cast("double")) for k in range(len(languages))]
        return out.groupBy(*keys).agg(F.array(*sums).alias(f"__n_{keys[0].strip('_')}"))

    def smoothed(counts: str, broader) -> F.col:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, broader, lambda n, p: (n + strength * p) / (total + strength))

    even = F.array(*[F.lit(1 / len(languages))] * len(languages))
    overall = out.groupBy().agg(F.array(*[F.sum((F.col("__k") == k + 1).cast("double")) for k in range(len(languages))]).alias("n")).first()["n"]
    whole = sum(x or 0 for x in overall) + strength
    base = F.array(*[F.lit(((x or 0) + strength / len(languages)) / whole) for x in overall])
    suffixes = counted("__suffix").withColumn("__p_suffix", smoothed("__n_suffix", base)).drop("__n_suffix")
    hosts = counted("__host", "__suffix").join(suffixes, "__suffix")
    hosts = hosts.select("__host", smoothed("__n_host", F.col("__p_suffix")).alias("__p_host"))
    declared = counted("__declared").select("__declared", smoothed("__n_declared", base).alias("__p_declared"))
    out = out.join(hosts, "__host").join(declared, "__declared")
    # The declaration's table already holds the overall shares, so these are divided out once.
    evidence = F.zip_with(
        F.zip_with("__text", "__p_host", lambda t, p: t + F.log(p)),
        F.zip_with("__p_declared", base, lambda p, b: F.log(p / b)),
        lambda x, y: x + y,
    )
    out = out.withColumn("__score", evidence)
    top = F.array_max("__score")
    share = 1 / F.aggregate("__score", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    result = F.struct(
        F.get(names, best(F.col("__score")) - 1).alias("lang"), share.alias("probability"), F.get(names, F.col("__k") - 1).alias("by_text")
    )
    inner = ["text", "declared", "host", "suffix", "k", "p_host", "p_declared", "score"]
    return out.withColumn(result_col, result).drop(*[f"__{x}" for x in inner])
