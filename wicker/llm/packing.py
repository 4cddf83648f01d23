"""Best-fit packing of token pieces into training sequences after a dominance reduction.

Packing depends on the lengths alone, and there are at most as many lengths as a sequence has tokens.
So the plan is made on the histogram of lengths: sets that provably dominate all alternatives (Martello
and Toth) are fixed first, the rest is packed best fit, longest first. Ranking the pieces of each length
then gives every piece its sequence. The plan's size depends on the sequence length, not on the corpus.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wicker.session import checkpoint_root

# How byte-level BPE cuts text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
ROWS_PER_RANK_GROUP = 500_000


@lru_cache(maxsize=2)
def byte_bpe(vocabulary: str):
    """A fast encoder with the ids of a byte-level BPE ``tokenizer.json``."""
    import tiktoken

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    # Byte-level vocabularies write unprintable bytes as the characters from 256 on.
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
    data = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(ids: np.ndarray, size: int) -> list[dict]:
    """Pieces of at most ``size`` ids; only the first may be shorter than ``size``."""
    first = len(ids) % size or min(size, len(ids))
    starts = [0, *range(first, len(ids), size)]
    return [
        {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))
    ]


def _dominant(counts: np.ndarray, size: int) -> list[tuple[dict[int, int], int]]:
    """Fix sets that dominate every other set with their longest piece; takes them out of ``counts``."""
    fixed = []
    for long in range(size, 0, -1):
        while counts[long]:
            room = size - long
            counts[long] -= 1  # the piece itself is no partner
            fit = np.flatnonzero(counts[: room + 1])
            if not len(fit):
                n = int(counts[long]) + 1
                if long <= room:
                    n = 1
                fixed.append(({long: 1}, n))
                counts[long] -= n - 1
                continue
            partner, least = int(fit[-1]), int(fit[0])
            second = least if counts[least] > 1 else int(fit[1]) if len(fit) > 1 else size + 1
            settled = partner == room or least + second > room
            if not settled and 3 * least > room:
                # Two more pieces fit, never three: the partner wins if it is as long as any such pair.
                best = np.searchsorted(fit, room - fit, side="right") - 1
                ok = best >= 0
                same = ok & (fit[best] == fit) & (counts[fit] < 2)
                pair = np.where(ok & ~same, fit + fit[best], 0)
                pair[same & (best > 0)] = (fit + fit[best - 1])[same & (best > 0)]
                settled = pair.max() <= partner
            counts[long] += 1
            if not settled:
                break
            # One at a time when the last copies could change what is least or fits.
            n = int(counts[long] // 2 if partner == long else min(counts[long], counts[partner]))
            fixed.append((({long: 2} if partner == long else {long: 1, partner: 1}), n))
            counts[long] -= n * (2 if partner == long else 1)
            if partner != long:
                counts[partner] -= n
    return fixed


def _best_fit(counts: np.ndarray, size: int) -> list[tuple[dict[int, int], int]]:
    """Best fit, longest first, with equal bins handled together."""
    bins: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    for length in range(size, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in bins if r >= length):
            if not left:
                break
            each, groups = room // length, bins.pop(room)
            for content, n in groups:
                full = min(n, left // each)
                if full:
                    bins[room - each * length].append((content | {length: each}, full))
                    left -= full * each
                if full < n and left:
                    bins[room - left * length].append((content | {length: left}, 1))
                    full, left = full + 1, 0
                if full < n:
                    bins[room].append((content, n - full))
        each = size // length
        if left // each:
            bins[size - each * length].append(({length: each}, left // each))
        if left % each:
            bins[size - left % each * length].append(({length: left % each}, 1))
    return [group for groups in bins.values() for group in groups]


def plan_sequences(histogram: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """``(pieces by length, number of such sequences)`` that hold all pieces of the histogram."""
    counts = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    return _dominant(counts, size) + _best_fit(counts, size)


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """By length, rows ``(first rank, first sequence, pieces a sequence, offset)`` in order of rank."""
    places, used, sequence = defaultdict(list), defaultdict(int), 0
    for content, n in plan:
        offset = 0
        for length, each in content.items():
            places[length].append((used[length], sequence, each, offset))
            used[length] += n * each
            offset += each * length
        sequence += n
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def tokenize_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, size: int) -> DataFrame:
    """One row per piece of at most ``size`` tokens; a document's ids end with id 0."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_bpe(shared.value)
        for texts in batches:
            yield pd.Series([
                cut(np.append(encoder.encode_to_numpy(x or "", allowed_special="all"), 0).astype("<u4"), size)
                for x in texts
            ])

    return docs.select(F.col(id_col).alias("doc_id"), F.inline(pieces(F.col(text_col))))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document.

    ``tokenizer_path`` names a byte-level BPE ``tokenizer.json`` that the calling process can read.
    Null and empty texts give one piece that holds only the end id. Repeated rows and ids are packed
    each on their own; an empty table gives no rows. Other columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    checkpoint_root(docs.sparkSession)
    pieces = tokenize_pieces(docs, vocabulary, id_col, text_col, size).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # A length may hold most of the pieces, so each is ranked in groups and the groups are then lined up.
    n_groups = sum(histogram.values()) // ROWS_PER_RANK_GROUP + 8
    own = ["doc_id", "piece", "start", "ids_crc32"]
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64(*own), F.lit(n_groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(*own))
    ranked = pieces.withColumn("number", number).join(firsts, ["length", "part"])
    shared = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, size)))

    @pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for length, at in lengths.groupby(lengths).indices.items():
            rows, rank = shared.value[length], ranks.to_numpy()[at]
            first, sequence, each, offset = rows[np.searchsorted(rows[:, 0], rank, side="right") - 1].T
            out[at, 0] = sequence + (rank - first) // each
            out[at, 1] = offset + (rank - first) % each * length
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.withColumn("place", place("length", F.col("first") + F.col("number") - 1))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
