"""Dropping lines that many documents share.

Lines are normalised and hashed where they stand; only hashes travel. Spark counts the distinct documents of
each hash, and the lines over the threshold go back to their documents as positions, by which each text is
put together again. A line that a third of all documents hold is counted in parts before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wicker.session import written

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
KEY, LINE = ["__k1", "__k2"], ["__h1", "__h2"]


def long_lines(text: bytes, min_chars: int) -> tuple[list[int], list[bytes]]:
    """Positions of the lines whose normalised form has ``min_chars`` characters, and digests of these forms."""
    places, digests = [], []
    for place, line in enumerate(text.translate(LOWER).split(b"\n")):
        if len(line) >= min_chars:
            line = line.strip()
            if len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars):
                places.append(place)
                digests.append(xxhash.xxh3_128_digest(line))
    return places, digests


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    result_col: str = "lines",
    min_documents: int = 3,
    min_chars: int = 20,
) -> DataFrame:
    """Add a struct with the text that is left once lines shared by ``min_documents`` documents are dropped.

    Lines are compared without the ASCII white space around them and with A-Z in lower case; those that then
    have fewer than ``min_chars`` characters always stay. Of a shared line, the document with the largest id
    keeps all its copies. The struct has ``n_lines`` before dropping, ``n_dropped`` and ``text``.

    Rows with the same id count as one document. A null text is one empty line, like an empty one; a null id
    is the smallest of all. A column already called ``result_col`` is replaced; all others pass through.
    """
    # The whole row is one column, so that none of its names is in the way.
    rows = docs.select(F.struct("*").alias("__row"))
    text = F.coalesce(F.col("__row")[text_col], F.lit("")).cast("binary")
    rows = rows.withColumns({KEY[0]: F.xxhash64(F.col("__row")[id_col], text), KEY[1]: F.xxhash64(text, F.col("__row")[id_col])})
    names = [*KEY, "__id", "__place", *LINE]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [long_lines(text, min_chars) for text in batch.column("__text").to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
            places = np.array([p for own, _ in found for p in own], np.int32)
            digests = np.frombuffer(b"".join(d for _, own in found for d in own), np.int64).reshape(-1, 2)
            own = [batch.column(name).take(pa.array(row)) for name in names[:3]]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, (places, digests[:, 0], digests[:, 1]))], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = rows.select(*KEY, F.col("__row")[id_col].alias("__id"), text.alias("__text")).where(F.length("__text") >= min_chars)
    lines = texts.mapInArrow(split, f"__k1 long, __k2 long, __id {id_type}, __place int, __h1 long, __h2 long")
    lines = written(lines, "shared_lines")
    document = F.struct("__id")  # never null itself
    shared = lines.groupBy(*LINE).agg(F.count_distinct(document).alias("__n"), F.max(document).alias("__keeper"))
    shared = shared.where(F.col("__n") >= min_documents).drop("__n")
    dropped = lines.join(shared, LINE).where(document != F.col("__keeper"))
    dropped = dropped.groupBy(*KEY).agg(F.collect_set("__place").alias("__gone"))

    @pandas_udf("n_lines long, n_dropped long, text binary")
    def keep(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, gone):
            n = text.count(b"\n") + 1
            if places is not None:
                left = text.split(b"\n")
                for place in places:
                    left[place] = None
                text = b"\n".join(line for line in left if line is not None)
            rows.append((n, 0 if places is None else len(places), text))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])

    out = rows.join(dropped, KEY, "left").withColumn("__kept", keep(text, "__gone"))
    kept = F.col("__kept").withField("text", F.col("__kept")["text"].cast("string"))
    others = [F.col("__row")[name].alias(name) for name in docs.columns if name != result_col]
    return out.select(*others, kept.alias(result_col))
