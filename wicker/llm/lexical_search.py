"""Ranked lexical search for many queries at once, which share the work on the terms they have in common.

Queries often hold the same terms. Their term lists are mined for pairs that several of them share; a pair
becomes a node of its own, pairs of nodes are mined again, and so on. This gives a graph whose leaves are
terms and in which every shared set of terms is one node. For a batch of documents each node adds up its two
parts once, and a query adds up the few nodes that are left of its list.

Documents are reduced to counts of the terms that any query has. Each task keeps only the best documents of
each query, so what is ranked in the end grows with queries and tasks, not with documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicker.session import written

# ASCII letters, digits and everything beyond ASCII make up terms; all else parts them.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Bytes of query texts that are worked on at once.
BLOCK_BYTES = 4_000_000
CELLS = 4_000_000
LAST_ID = (1 << 63) - 1


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, A-Z in lower case."""
    return text.translate(TERM_BYTES).split() if text else []


@dataclass
class SharedTerms:
    """How queries add up terms: ``leaves`` are term numbers, ``steps`` the nodes made of two earlier ones."""

    leaves: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]
    queries: list[list[int]]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """One row per query from one row of ``values`` per term."""
        n = len(self.leaves)
        nodes = np.empty((n + sum(len(left) for left, _ in self.steps), values.shape[1]), values.dtype)
        nodes[:n] = values[self.leaves]
        for left, right in self.steps:
            nodes[n : n + len(left)] = nodes[left] + nodes[right]
            n += len(left)
        parts = np.array([node for own in self.queries for node in own], np.int64)
        starts = np.cumsum([0] + [len(own) for own in self.queries[:-1]])
        return np.add.reduceat(nodes[parts], starts, axis=0)


def share_terms(queries: list[list[int]]) -> SharedTerms:
    """Mine term lists for shared sets. Every list must hold a term; a repeated term counts each time."""
    # The second occurrence of a term is a leaf of its own with the same value.
    leaves: dict[tuple[int, int], int] = {}
    lists = []
    for own in queries:
        seen: Counter = Counter()
        nodes = []
        for term in own:
            nodes.append(leaves.setdefault((term, seen[term]), len(leaves)))
            seen[term] += 1
        lists.append(nodes)
    steps, n = [], len(leaves)
    while True:
        # Common nodes first, in one order for all lists, so that what they share stands side by side.
        usage = Counter(node for own in lists for node in own)
        lists = [sorted(own, key=lambda node: (-usage[node], node)) for own in lists]
        pairs = Counter(pair for own in lists for pair in zip(own, own[1:]))
        made: dict[tuple[int, int], int] = {}
        merged = []
        for own in lists:
            left, k = [], 0
            while k < len(own):
                pair = tuple(own[k : k + 2])
                # A pair gives way to the next one if that is shared by more lists.
                if len(pair) == 2 and pairs[pair] > 1 and pairs[pair] >= pairs[tuple(own[k + 1 : k + 3])]:
                    left.append(made.setdefault(pair, n + len(made)))
                    k += 2
                else:
                    left.append(own[k])
                    k += 1
            merged.append(left)
        if not made:
            return SharedTerms(np.array([term for term, _ in leaves], np.int64), steps, lists)
        both = np.array(list(made), np.int64)
        steps.append((both[:, 0], both[:, 1]))
        lists, n = merged, n + len(made)


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)``: all terms of a document, and how often it has each term of the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                words = terms(text)
                sizes.append(len(words))
                found.append(Counter(map(vocabulary.get, words)))
                found[-1].pop(None, None)
            counts = [list(own.values()) for own in found]
            yield pd.DataFrame({"id": batch["id"], "n": sizes, "terms": [list(own) for own in found], "counts": counts})

    return docs.mapInPandas(count, "id long, n long, terms array<int>, counts array<int>")


def _best(counted: DataFrame, shared: SharedTerms, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``(query, id, score)``: the ``k`` best documents of each query among those of each task."""
    width = max(16, CELLS // (len(weights) + len(shared.leaves) + sum(len(left) for left, _ in shared.steps)))

    def scores(batch: pd.DataFrame) -> np.ndarray:
        sizes = batch["terms"].map(len).to_numpy()
        column = np.repeat(np.arange(len(batch)), sizes)
        term, count = (np.concatenate(batch[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
        length = 75 + 25 * batch["n"].to_numpy(np.int64) * n_docs // n_terms
        values = np.zeros((len(weights), len(batch)), np.int64)
        values[term, column] = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[column]))
        return shared.totals(values)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.zeros((3, 0), np.int64)  # query, id, score
        least = np.ones(len(shared.queries), np.int64)
        for batch in batches:
            for at in range(0, len(batch), width):
                part = batch[at : at + width]
                found = scores(part)
                query, column = np.nonzero(found >= least[:, None])
                fresh = np.stack([query, part["id"].to_numpy(np.int64)[column], found[query, column]])
                best = np.concatenate([best, fresh], axis=1)
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                starts = np.searchsorted(best[0], np.arange(len(least)))
                place = np.arange(best.shape[1]) - starts[best[0]]
                best = best[:, place < k]
                full = best[:, place[place < k] == k - 1]
                least[full[0]] = full[2]
        yield pd.DataFrame(dict(zip(("query", "id", "score"), best)))

    return counted.where(F.size("terms") > 0).mapInPandas(rank, "query int, id long, score long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(<query_id_col>, rank, <id_col>, score)``: the ``k`` documents that match each query text best.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case. A term weighs more
    the fewer documents hold it, and counts for less the longer the document is (a BM25 score with b = 0.25
    and k1 = 1.2, in whole numbers). Each occurrence of a term in the query counts. Equal scores go by
    ascending id; documents without any of the terms are never listed.

    Ids are whole numbers; a null id ranks behind equal scores. Repeated documents are ranked like others.
    Queries that repeat both id and text count once. Null texts and texts without terms find nothing and are
    never found. Queries are worked on in blocks of about ``block_bytes``, one pass over the documents each.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).where("text is not null").distinct()
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / block_bytes))
    id_type = queries.schema[query_id_col].dataType.simpleString()
    out = spark.createDataFrame([], f"item {id_type}, rank int, id long, score long")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        own = [(row["id"], found) for row in own if (found := terms(row["text"].encode()))]
        if own:
            out = out.unionAll(_rank_block(texts, own, id_type, k))
    return out.select(
        F.col("item").alias(query_id_col), "rank", F.nullif("id", F.lit(LAST_ID)).alias(id_col), "score"
    )


def _rank_block(texts: DataFrame, queries: list[tuple[object, list[bytes]]], id_type: str, k: int) -> DataFrame:
    spark = texts.sparkSession
    vocabulary: dict[bytes, int] = {}
    shared = share_terms([[vocabulary.setdefault(t, len(vocabulary)) for t in own] for _, own in queries])
    counted = written(_count_terms(texts, vocabulary), "query_terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    best = _best(counted, shared, weights, n_docs, max(1, n_terms), k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(number, name) for number, (name, _) in enumerate(queries)], f"query int, item {id_type}")
    return ranked.join(names, "query").select("item", "rank", "id", "score")
