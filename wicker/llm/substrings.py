"""Exact substring deduplication with a Burrows-Wheeler transform per group of possible repeats.

A stretch of text can only repeat where a sampled anchor in it repeats. Every window of ``min_bytes``
bytes has one anchor, its least hashed k-gram, and equal windows have equal anchors. Windows are therefore
dealt by anchor, and only those whose anchor occurs twice travel, together with neighbours of the same
anchor as one piece of text. Equal pieces are counted before they meet. Within an anchor's group, intervals
of the transform are extended backwards, breadth first: that yields the common prefixes of neighbouring
suffixes by increasing length, and what is still open at ``min_bytes`` repeats.

Groups too large for one task's memory are settled by 128-bit digests of their windows instead, which
Spark counts over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wicker.session import checkpoint_root, written

BASE, OTHER_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BLOCK = 1 << 20
GROUP_BYTES = 3_000_000
KEY = ["__k1", "__k2"]


def _rolling(data: np.ndarray, size: int, base: np.uint64 = BASE) -> np.ndarray:
    """Hashes of all substrings of ``size`` bytes, combined from those of powers of two."""
    part, width, power = (data.astype(np.uint64) + np.uint64(1)) * OTHER_BASE, 1, base
    done, covered = None, 0
    with np.errstate(over="ignore"):
        while True:
            if size & width:
                n = len(data) - covered - width + 1
                done = part[:n].copy() if done is None else done[:n] * power + part[covered : covered + n]
                covered += width
            if covered == size:
                break
            part, power, width = part[:-width] * power + part[width:], power * power, 2 * width
        done ^= done >> np.uint64(32)
        done *= np.uint64(0xFF51AFD7ED558CCD)
        done ^= done >> np.uint64(29)
    return done


def anchors(data: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(anchor hash, first window, number of windows)`` for runs of windows with one anchor."""
    span = window - gram + 1
    for at in range(0, len(data) - window + 1, BLOCK):
        block = data[at : at + BLOCK + window - 1]
        hashes = _rolling(block, gram)
        # The position in the low bits makes the first of equal anchors the least.
        low = (hashes & ~np.uint64(0x1FFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        if width < span:
            low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
        place = (low & np.uint64(0x1FFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        yield hashes[place[first]].view(np.int64), first + at, np.diff(np.append(first, len(place)))


def _suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions sorted by the next ``length`` symbols at least."""
    n, width = len(text), 6
    padded = np.concatenate([text.astype(np.int64), np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(width):
        key = key * 257 + padded[k : k + n]
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if width >= length or rank[order[-1]] == n:
            return order
        key = rank * (n + 1)
        key[: n - width] += rank[width:]
        width *= 2


def repeated_starts(pieces: list[bytes], window: int) -> np.ndarray:
    """Marks each position of the pieces, one separator after each, from which ``window`` bytes repeat.

    Only positions with ``window`` bytes before the next separator are to be read.
    """
    text = np.frombuffer(b"".join(x + b"\0" for x in pieces), np.uint8).astype(np.int16) + 1
    text[np.cumsum([len(x) + 1 for x in pieces]) - 1] = 0
    order = _suffix_order(text, window)
    n = len(text)
    transform = text[order - 1]
    by_symbol = np.argsort(transform, kind="stable")
    back = np.empty(n, np.int64)  # where the suffix one symbol longer stands
    back[by_symbol] = np.arange(n)
    symbols, firsts = np.unique(transform[by_symbol], return_index=True)
    places = np.split(by_symbol, firsts[1:])
    open_ends = np.ones(n + 1, bool)  # entry j: common prefix of the suffixes j - 1 and j not yet known
    open_ends[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for length in range(window):
        width = high - low
        if not length or width.sum() > 16 * len(low):
            found = []
            for symbol, first, place in zip(symbols, firsts, places):
                if symbol or not length:  # nothing that repeats holds a separator
                    a, b = np.searchsorted(place, low), np.searchsorted(place, high)
                    found.append(np.stack([first + a[a < b], first + b[a < b]]))
            low, high = np.concatenate(found, axis=1)
        else:
            owner = np.repeat(np.arange(len(low)), width)
            row = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width) + low[owner]
            row, owner = row[transform[row] > 0], owner[transform[row] > 0]
            to = back[row]
            sort = np.lexsort((to, owner))
            to, owner, symbol = to[sort], owner[sort], transform[row[sort]]
            new = np.ones(len(to), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1])
            begin = np.flatnonzero(new)
            low, high = to[begin], to[np.append(begin[1:], len(to))[: len(begin)] - 1] + 1
        fresh = open_ends[high]
        low, high = low[fresh], high[fresh]
        high, first = np.unique(high, return_index=True)
        low = low[first]
        open_ends[high] = False
        if not len(low):
            break
    out = np.zeros(n, bool)
    out[order] = open_ends[:-1] | open_ends[1:]
    return out


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _judge(group: pd.DataFrame, window: int) -> pd.DataFrame:
    """Repeated windows of each piece; the group holds all pieces of its anchors."""
    marks = repeated_starts(list(group["piece"]), window)
    found, at = [], 0
    for p1, p2, piece, count in group[["p1", "p2", "piece", "count"]].itertuples(index=False):
        n = len(piece) - window + 1
        own = np.ones(n, bool) if count > 1 else marks[at : at + n]
        found += [(p1, p2, a, b, None, None, count) for a, b in zip(*_runs(own))]
        at += len(piece) + 1
    return pd.DataFrame(found, columns=["p1", "p2", "first", "n", "w1", "w2", "count"])


def _digests(group: pd.DataFrame, window: int) -> Iterator[pd.DataFrame]:
    """One row with a digest for each window of each piece."""
    for p1, p2, piece, count in group[["p1", "p2", "piece", "count"]].itertuples(index=False):
        data = np.frombuffer(piece, np.uint8)
        yield pd.DataFrame({
            "p1": p1, "p2": p2, "first": np.arange(len(data) - window + 1), "n": 1,
            "w1": _rolling(data, window).view(np.int64), "w2": _rolling(data, window, OTHER_BASE).view(np.int64), "count": count,
        })


def repeated_windows(pieces: DataFrame, window: int, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(p1, p2, first, n)``: runs of windows in distinct pieces that occur at least twice in all."""
    schema = "p1 long, p2 long, first int, n int, w1 long, w2 long, count long"

    def settle(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Judge complete groups, as many at once as fit."""
        anchor, sizes = rows["anchor"].to_numpy(), rows["piece"].map(len).to_numpy(np.int64)
        same = anchor[1:] == anchor[:-1]
        alone = ~(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
        # A piece without rivals repeats as a whole or not at all.
        whole = rows[alone & (rows["count"].to_numpy() > 1)]
        yield pd.DataFrame({
            "p1": whole["p1"], "p2": whole["p2"], "first": 0, "n": whole["piece"].map(len).astype("int64") - window + 1,
            "w1": None, "w2": None, "count": whole["count"],
        })
        rows, anchor, sizes = rows[~alone], anchor[~alone], sizes[~alone]
        begin, size = 0, 0
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)])
        for start, end in zip(starts, [*starts[1:], len(anchor)]):
            own = int(sizes[start:end].sum())
            if size and size + own > group_bytes:
                yield _judge(rows[begin:start], window)
                begin, size = start, 0
            if own > group_bytes:
                yield from digest(rows[start:end])
                begin, size = end, 0
            else:
                size += own
        if size:
            yield _judge(rows[begin:], window)

    def digest(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for at in range(0, len(rows), 500):
            yield pd.concat(_digests(rows[at : at + 500], window))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, crowded = None, None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            if crowded is not None:
                own = rows["anchor"] == crowded
                yield from digest(rows[own])
                rows = rows[~own]
            if not len(rows):
                rest = None
                continue
            anchor = rows["anchor"].to_numpy()
            end = int(np.searchsorted(anchor, anchor[-1]))  # the last group may go on in the next batch
            if end:
                yield from settle(rows[:end])
            rest, crowded = rows[end:], None
            if rest["piece"].map(len).sum() > group_bytes:
                yield from digest(rest)
                rest, crowded = None, anchor[-1]
        if rest is not None:
            yield from settle(rest)

    checkpoint_root(pieces.sparkSession)
    judged = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(judge, schema).checkpoint()
    digests = judged.where(F.col("w1").isNotNull())
    twice = digests.groupBy("w1", "w2").agg(F.sum("count").alias("total")).where(F.col("total") > 1)
    windows = digests.join(twice, ["w1", "w2"]).select("p1", "p2", "first", "n")
    return judged.where(F.col("w1").isNull()).select("p1", "p2", "first", "n").unionAll(windows)


def remove_repeats(
    docs: DataFrame,
    text_col: str = "text",
    result_col: str = "repeats",
    min_bytes: int = 400,
    gram: int = 192,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Add a struct that tells what is left of a text once repeated stretches are gone.

    A byte is removed if some string of ``min_bytes`` bytes over it also starts anywhere else, in the
    same document or another; all copies go. ``gram`` is the length of the anchors, shorter than
    ``min_bytes``; groups of up to ``group_bytes`` are held in memory at once. The struct has ``n_bytes``, ``n_removed``, the removed
    ``spans`` (first byte and length) and ``kept``, the remaining bytes.

    Null texts count as empty. Repeated rows are copies of each other like any others. A column that is
    already called ``result_col`` is replaced; all others pass through.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.withColumn("__text", text).withColumn("__k1", F.xxhash64("__text"))
    texts = texts.withColumn("__k2", F.xxhash64(F.lit(1), "__text"))
    window = min_bytes

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for k1, k2, text in batch.itertuples(index=False):
                for anchor, first, n in anchors(np.frombuffer(text, np.uint8), window, gram):
                    found.append((anchor, np.full(len(anchor), k1), np.full(len(anchor), k2), first, n))
            if found:
                yield pd.DataFrame(dict(zip(["anchor", *KEY, "first", "n"], map(np.concatenate, zip(*found)))))

    def keep_repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, known = None, False
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            if len(rows):
                anchor = rows["anchor"].to_numpy()
                same = anchor[1:] == anchor[:-1]
                twice = np.concatenate([[known], same]) | np.concatenate([same, [False]])
                yield rows[:-1][twice[:-1]]
                rest, known = rows[-1:], twice[-1]  # its successor may be in the next batch
        if known:
            yield rest

    columns = "anchor long, __k1 long, __k2 long, first int, n int"
    sampled = texts.select(*KEY, "__text").where(F.length("__text") >= window).mapInPandas(sample, columns)
    repeated = sampled.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(keep_repeated, columns)
    # Copies of a whole text have one key; their pieces are counted below.
    marks = repeated.groupBy(*KEY).agg(F.collect_set(F.struct("anchor", "first", "n")).alias("marks"))
    marks = marks.checkpoint()

    cut = lambda m: F.struct(
        m["anchor"].alias("anchor"), m["first"].alias("at"),
        F.substring(F.col("__text"), m["first"] + 1, m["n"] + (window - 1)).alias("piece"),
    )
    pieces = texts.select(*KEY, "__text").join(marks, KEY).select(*KEY, F.explode(F.transform("marks", cut)).alias("x"))
    pieces = pieces.select(*KEY, "x.*").withColumns({"p1": F.xxhash64("anchor", "piece"), "p2": F.xxhash64("piece", "anchor")})
    # Written once, so that texts need not be dealt out again to find where the pieces stand.
    pieces = written(pieces, "repeated_pieces")
    distinct = pieces.groupBy("anchor", "piece", "p1", "p2").agg(F.count(F.lit(1)).alias("count"))
    found = repeated_windows(distinct, window, group_bytes)
    spans = pieces.select(*KEY, "at", "p1", "p2").distinct().join(found, ["p1", "p2"])
    spans = spans.groupBy(*KEY).agg(F.collect_list(F.struct((F.col("at") + F.col("first")).alias("start"), "n")).alias("__spans"))

    @pandas_udf("n_bytes long, n_removed long, spans array<struct<start:int,n:int>>, kept binary")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            gone = np.zeros(len(text) + 1, np.int32)
            for span in own if own is not None else ():
                gone[span["start"]] += 1
                gone[span["start"] + span["n"] + window - 1] -= 1
            marks = np.cumsum(gone)[:-1] > 0
            runs = [{"start": a, "n": n} for a, n in zip(*_runs(marks))]
            kept = np.frombuffer(text, np.uint8)[~marks].tobytes() if runs else text
            out.append((len(text), int(marks.sum()), runs, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "spans", "kept"])

    out = texts.join(spans, KEY, "left").withColumn(result_col, remove("__text", "__spans"))
    return out.drop("__text", "__spans", *KEY)
