"""SimHash near-duplicates by multi-index hashing.

A fingerprint is cut into segments. Two fingerprints within the allowed distance agree up to a small
radius in at least one segment, so each one is filed under the members of a small Hamming ball around
every segment, and only fingerprints that share a file are compared in full. Files hold distinct
fingerprints of eight bytes; a crowded one is settled by growing groups, which emits one link per member
instead of all pairs. Copies share a fingerprint and never multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wicker.operators.graph import connected_components
from wicker.session import checkpoint_root

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BLOCK = 1 << 16
CROWDED = 16


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, repeats included; 0 without words."""
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        cuts = zip(starts[at : min(n, at + BLOCK)].tolist(), last[at : at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in cuts], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << k for k in np.flatnonzero(2 * ones > n).tolist())


def add_fingerprints(docs: DataFrame, text_col: str = "text", result_col: str = "fingerprint", shingle: int = 4) -> DataFrame:
    """Add the SimHash of each text as a signed 64-bit number; null and empty texts get 0."""

    @pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))

    return docs.withColumn(result_col, run(F.col(text_col).cast("binary")))


def segment_plan(max_distance: int, segments: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` per segment, such that close fingerprints meet in one of them.

    If every segment differed by more than its radius, the distance would exceed ``max_distance``.
    """
    radius, extra = divmod(max_distance, segments)
    radii = [radius] * (extra + 1) + [radius - 1] * (segments - extra - 1)
    edges = [round(64 * k / segments) for k in range(segments + 1)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii) if r >= 0]


def file_keys(prints: np.ndarray, plan: list[tuple[int, int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(keys, fingerprints)``: the files that each fingerprint belongs to.

    Only zero bits are flipped: two segments within the radius meet where the bits of both are set.
    """
    for number, (shift, width, radius) in enumerate(plan):
        value = (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        tag = np.uint64(number << 58)
        for flips in range(radius + 1):
            for bits in combinations(range(width), flips):
                mask = np.uint64(sum(1 << b for b in bits))
                free = (value & mask) == 0
                yield (value[free] | mask) | tag, prints[free]


def close_pairs(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Links that connect whatever is connected by close pairs within each file. ``keys`` must be sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    crowded = np.repeat(sizes > CROWDED, sizes)
    found = [np.zeros((0, 2), np.uint64)]
    some_keys, some = keys[~crowded], prints[~crowded]
    for step in range(1, CROWDED):
        a, b = some[:-step], some[step:]
        near = (some_keys[:-step] == some_keys[step:]) & (np.bitwise_count(a ^ b) <= max_distance)
        found.append(np.stack([a[near], b[near]], axis=1))
    for start, size in zip(starts[sizes > CROWDED].tolist(), sizes[sizes > CROWDED].tolist()):
        rest = np.unique(prints[start : start + size])
        while len(rest):
            root, rest = rest[0], rest[1:]
            front = [root]
            while front and len(rest):
                near = np.bitwise_count(rest ^ front.pop()) <= max_distance
                members, rest = rest[near], rest[~near]
                front.extend(members)
                found.append(np.stack([np.full(len(members), root, np.uint64), members], axis=1))
    return np.concatenate(found)


def link_fingerprints(prints: DataFrame, column: str, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """``(src, dst)`` links that connect all distinct fingerprints within ``max_distance`` bits."""
    plan = segment_plan(max_distance, segments)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, own in file_keys(batch["fp"].to_numpy(np.int64).view(np.uint64), plan):
                yield pd.DataFrame({"key": keys.view(np.int64), "fp": own.view(np.int64)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.zeros((0, 2), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, batch[["key", "fp"]].to_numpy(np.int64)])
            # The last file may go on in the next batch.
            end = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            rest = rows[end:]
            yield settled(rows[:end])
        yield settled(rest)

    def settled(rows: np.ndarray) -> pd.DataFrame:
        keys, own = np.ascontiguousarray(rows[:, 0]), np.ascontiguousarray(rows[:, 1]).view(np.uint64)
        links = close_pairs(keys, own, max_distance) if len(rows) else np.zeros((0, 2), np.uint64)
        return pd.DataFrame(links.view(np.int64), columns=["src", "dst"])

    distinct = prints.select(F.col(column).alias("fp")).where(F.col(column).isNotNull()).distinct()
    filed = distinct.mapInPandas(file, "key long, fp long")
    return filed.repartition("key").sortWithinPartitions("key").mapInPandas(link, "src long, dst long").distinct()


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_distance: int = 4,
    segments: int = 3,
) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, is_first)`` per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to. ``is_first`` marks the smallest
    ``(doc_id, text_hash)`` of each component, so identical rows are marked together.

    Null and empty texts have the fingerprint 0 and are linked like any other. Null ids sort first but
    are never a component's id, unless it has no other. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("__text"))
    rows = rows.withColumn("text_hash", F.xxhash64("__text"))
    rows = add_fingerprints(rows, "__text", shingle=shingle).drop("__text").checkpoint()
    # One row per fingerprint, however many copies there are.
    prints = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("low_id"), F.min(F.struct("doc_id", "text_hash")).alias("low_row")
    )
    links = link_fingerprints(prints, "fingerprint", max_distance, segments).checkpoint()
    vertices = links.select(F.col("src").alias("name")).unionAll(links.select("dst")).distinct()
    labels = connected_components(vertices, links).withColumnRenamed("name", "fingerprint")
    prints = prints.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    components = prints.groupBy("component").agg(F.min("low_id").alias("component_id"), F.min("low_row").alias("first_row"))
    named = prints.select("fingerprint", "component").join(components, "component").drop("component")
    return rows.join(named, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        "component_id",
        F.struct("doc_id", "text_hash").eqNullSafe(F.col("first_row")).alias("is_first"),
    )
