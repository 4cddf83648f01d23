"""Toxicity classifier: linear over character n-grams, each scaled by its naive Bayes log-count ratio."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BITS = 18
SIZES = (3, 4, 5)
SCALE = 100.0
MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20
BLOCK = 1000


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of all 3-, 4- and 5-grams of the lower-cased text, in parts of bounded size."""
    if not text:
        return
    for at in range(0, len(text), CHUNK):
        part = f" {text[at : at + CHUNK + max(SIZES) - 1].lower()} "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        rolled = codes
        for n in range(2, max(SIZES) + 1):
            if len(rolled) < 2:
                break
            rolled = rolled[:-1] * np.uint64(1000003) + codes[n - 1 :]
            if n in SIZES:
                yield (((rolled + np.uint64(n)) * MIX) >> np.uint64(64 - BITS)).astype(np.int64)


def fit_weights(texts: list[str | None], toxic: np.ndarray, weights: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Bucket weights and intercept of a logistic regression on mean scaled n-grams."""
    size = 1 << BITS
    parts = []  # per block of texts: row of each n-gram, its bucket, its share of the text
    for at in range(0, len(texts), BLOCK):
        found = []
        for k in range(at, min(at + BLOCK, len(texts))):
            buckets = list(ngram_buckets(texts[k]))
            if buckets:
                bucket, n = np.unique(np.concatenate(buckets), return_counts=True)
                found.append((np.full(len(bucket), k, np.int32), bucket.astype(np.int32), (n / n.sum()).astype(np.float32)))
        if found:
            parts.append(tuple(map(np.concatenate, zip(*found))))
    if not parts or toxic.min() == toxic.max():
        share = float(np.average(toxic, weights=weights)) if len(toxic) else 0.0
        return np.zeros(size, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    rates = np.zeros((2, size))
    for row, column, rate in parts:
        for label in (0, 1):
            own = toxic[row] == label
            rates[label] += np.bincount(column[own], rate[own], size)
    counts = np.array([[(toxic == label).sum() + 1] for label in (0, 1)])
    ratio = np.subtract(*np.log((1000 * rates + 0.5) / counts)[::-1])
    weights = weights / weights.sum()
    w, b, w_sum, b_sum = np.zeros(size), 0.0, np.full(size, 1e-6), 1e-6
    for _ in range(rounds):  # full-batch steps, each coordinate with a rate of its own
        step, scaled = 1e-5 * w, SCALE * w * ratio
        score = np.full(len(texts), b)
        for row, column, rate in parts:
            score += np.bincount(row, scaled[column] * rate, len(texts))
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - toxic) * weights
        for row, column, rate in parts:
            step += SCALE * ratio * np.bincount(column, error[row] * rate, size)
        error_sum = error.sum()
        w_sum += step * step
        w -= 0.3 * step / np.sqrt(w_sum)
        b_sum += error_sum**2
        b -= 0.3 * error_sum / np.sqrt(b_sum)
    return (SCALE * w * ratio).astype(np.float32), float(b)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_toxic: int = 3000,
    max_clean: int = 6000,
) -> tuple[np.ndarray, float]:
    """Fit the classifier on at most ``max_toxic`` and ``max_clean`` labelled documents.

    The samples are drawn by a hash of the id and weighted back to the classes' shares. Rows without
    an id or label are ignored, null texts count as empty, and repeated labels count once, as toxic if
    any says so. Without labels of both classes every document scores the share of the one there is.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).cast("int").alias("__toxic"))
    totals = {r["__toxic"]: r["count"] for r in known.groupBy("__toxic").count().collect()}
    chosen = None
    for label, most in ((0, max_clean), (1, max_toxic)):
        part = known.where(F.col("__toxic") == label).orderBy(F.xxhash64("__id"), "__id").limit(most)
        chosen = part if chosen is None else chosen.unionAll(part)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    # At most max_toxic + max_clean ids, so a broadcast of bounded size.
    sample = texts.join(F.broadcast(chosen), "__id").select("__id", "__text", "__toxic")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat([*batches, pd.DataFrame({"__id": [], "__text": [], "__toxic": []})])
        data = data.drop_duplicates("__id").sort_values("__id")
        toxic = data["__toxic"].to_numpy(np.int64)
        share = {k: totals.get(k, 0) / max(1, (toxic == k).sum()) for k in (0, 1)}
        w, b = fit_weights(list(data["__text"]), toxic, np.array([share[k] for k in toxic]))
        yield pd.DataFrame({"w": [w.tobytes()], "b": [b]})

    model = sample.repartition(1).mapInPandas(fit, "w binary, b double").first()
    if model is None:  # no labelled document at all
        return fit_weights([], np.zeros(0, np.int64), np.zeros(0))
    return np.frombuffer(bytes(model["w"]), np.float32), model["b"]


def score_toxicity(
    docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", result_col: str = "toxicity"
) -> DataFrame:
    """Add the probability, 0 to 1, that a document is toxic, judged by its whole text.

    Null and empty texts get the score of a text without n-grams. A column that is already called
    ``result_col`` is replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w, b = shared.value
        for texts in batches:
            out = np.full(len(texts), b)
            for k, text in enumerate(texts):
                total = count = 0
                for bucket in ngram_buckets(text):
                    total, count = total + float(w[bucket].sum(dtype=np.float64)), count + len(bucket)
                out[k] += total / max(1, count)
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -50, 50))))

    return docs.withColumn(result_col, score(F.col(text_col)))
