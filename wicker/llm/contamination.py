"""Benchmark decontamination with suffix arrays over the training words.

Each batch of documents is a shard: its word positions are sorted by the words that follow them, and
every suffix of every benchmark text is looked up in that order by binary search. Runs of hits on one
diagonal are the longest verbatim matches. The benchmark travels to the documents, never the reverse,
so the job is one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

RESULT = "n_words long, matches array<struct<start:int,n:int,item:string,item_start:int>>"
SHARD_WORDS = 2_000_000

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(FOLD).split() if text else []


class Benchmark:
    """All suffixes of a block of benchmark texts, ready to be looked up."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        suffixes, lengths, self.items, places = [], [], [], []
        for number, (item, text) in enumerate(items):
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in split_words(text)]
            self.items.append(item)
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                suffixes.append(words[at : at + size] + [0] * (window - size))
                lengths.append(size)
                places.append((number, at))
        self.lengths = np.array(lengths, np.int64)
        self.places = np.array(places, np.int64).reshape(-1, 2)
        self.shortest = int(self.lengths.min()) if lengths else 0
        rows = np.array(suffixes, ">u4").reshape(-1, window)
        self.low = _keys(rows)
        ends = rows.copy()
        ends[np.arange(window) >= self.lengths[:, None]] = 0xFFFFFFFF
        self.high = _keys(ends)


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * 4}").ravel()


def _search_shard(words: np.ndarray, bench: Benchmark) -> np.ndarray:
    """``(position, length, item, place in the item)`` of each maximal match in a shard.

    ``words`` holds word ids; 0 stands for words outside the benchmark and for ends of documents.
    """
    nothing = np.zeros((0, 4), np.int64)
    # A match needs as many known words in a row as the shortest window has.
    ends = np.flatnonzero(words == 0)
    starts = np.flatnonzero(words)
    starts = starts[ends[np.searchsorted(ends, starts)] - starts >= bench.shortest]
    if not len(starts):
        return nothing
    padded = np.concatenate([words, np.zeros(bench.window, words.dtype)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, bench.window)[starts].astype(">u4")
    # What follows the end of a document must not take part in the order.
    rows[np.logical_or.accumulate(rows == 0, axis=1)] = 0
    keys = _keys(rows)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = starts[order], keys[order]
    first, last = np.searchsorted(keys, bench.low), np.searchsorted(keys, bench.high, side="right")
    counts = np.maximum(last - first, 0)
    if not counts.sum():
        return nothing
    which = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = suffixes[first[which] + offset]
    item, place = bench.places[which].T
    # Windows that follow each other in both texts belong to one match.
    order = np.lexsort((place, at - place, item))
    at, item, place, size = at[order], item[order], place[order], bench.lengths[which][order]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(new)
    steps = np.diff(np.append(begin, len(at)))
    return np.stack([at[begin], steps - 1 + size[begin], item[begin], place[begin]], axis=1)


def find_matches(texts: list[bytes | None], bench: Benchmark) -> pd.DataFrame:
    """For each text its number of words and its matches with the benchmark, sorted by position."""
    n_words, matches = np.zeros(len(texts), np.int64), [[] for _ in texts]
    shard, owners, bounds, size = [], [], [0], 0

    def search() -> None:
        if bench.shortest and size:
            for at, n, item, place in _search_shard(np.concatenate(shard), bench).tolist():
                k = int(np.searchsorted(bounds, at, side="right")) - 1
                matches[owners[k]].append((at - bounds[k], n, bench.items[item], place))

    for k, text in enumerate(texts):
        words = split_words(text)
        n_words[k] = len(words)
        if words:
            ids = np.fromiter(map(bench.ids.get, words, repeat(0)), np.uint32, len(words))
            shard += [ids, np.zeros(1, np.uint32)]
            owners.append(k)
            size += len(words) + 1
            bounds.append(size)
        if size >= SHARD_WORDS:
            search()
            shard, owners, bounds, size = [], [], [0], 0
    search()
    names = ("start", "n", "item", "item_start")
    return pd.DataFrame({"n_words": n_words, "matches": [[dict(zip(names, m)) for m in sorted(x)] for x in matches]})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    result_col: str = "contamination",
    window: int = 13,
    min_share: float = 0.05,
    block_bytes: int = 1 << 25,
) -> DataFrame:
    """Add a struct column with the verbatim matches between each document and the benchmark.

    A match has at least ``window`` words, or all words of a shorter item. The struct holds
    ``n_words``, ``matches``, ``n_hit`` (words inside any match), ``items`` (distinct, sorted as
    strings) and ``contaminated`` (hit at all, and at least ``min_share`` of the words).

    The benchmark is broadcast in blocks of about ``block_bytes`` of text, however large it is. Null or
    empty texts have no words and match nothing; an empty benchmark contaminates nothing; repeated
    items count once. A column that is already called ``result_col`` is replaced; all others pass.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    items = items.where(F.length("text") > 0)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    parts = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        bench = Benchmark(sorted({(r["item"] or "", bytes(r["text"])) for r in rows}), window)
        parts.append(_matcher(docs.sparkSession.sparkContext.broadcast(bench))(F.col(text_col).cast("binary")))
    out = docs.withColumns({f"__match_{k}": part for k, part in enumerate(parts)})
    columns = [F.col(f"__match_{k}") for k in range(n_blocks)]
    out = out.withColumn("__matches", F.array_sort(F.flatten(F.array(*[c["matches"] for c in columns]))))
    covered = F.aggregate(
        "__matches",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, m: F.struct(
            F.greatest(acc["end"], m["start"] + m["n"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), m["start"] + m["n"] - F.greatest(acc["end"], m["start"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    out = out.withColumn("__n_hit", covered)
    n_words, n_hit = columns[0]["n_words"], F.col("__n_hit")
    result = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("__matches", lambda m: m["item"]))).alias("items"),
        ((n_hit > 0) & (n_hit >= n_words * F.lit(min_share).cast("decimal(10,6)"))).alias("contaminated"),
        F.col("__matches").alias("matches"),
    )
    return out.withColumn(result_col, result).drop("__matches", "__n_hit", *[f"__match_{k}" for k in range(n_blocks)])


def _matcher(shared):
    """A function of the text column that looks one broadcast block of the benchmark up."""

    @pandas_udf(RESULT)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield find_matches(list(texts), shared.value)

    return match


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that :func:`find_contamination` does not call contaminated, columns unchanged."""
    judged = find_contamination(docs, benchmark, result_col="__contamination", **options)
    return judged.where(~F.col("__contamination.contaminated")).drop("__contamination")
