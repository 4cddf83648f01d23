"""Laying out a table so that ranges of two columns together can be read without reading much else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
BITS = 6


def quantile_bounds(df: DataFrame, columns: list[str], bits: int = BITS, sample_rows: int = SAMPLE_ROWS) -> list[list]:
    """For each column, values that part a random sample of ``sample_rows`` rows into ``2 ** bits`` equal shares.

    Bounds that repeat, as around a value that many rows have, come once. Nulls are left out.
    """
    sample = df.select(*columns).orderBy(F.rand(42)).limit(sample_rows).collect()
    parts = 2**bits
    bounds = []
    for column in columns:
        values = sorted(row[column] for row in sample if row[column] is not None)
        bounds.append(sorted({values[k * len(values) // parts] for k in range(1, parts)} if values else set()))
    return bounds


def curve_position(columns: list[str], bounds: list[list], bits: int = BITS) -> Column:
    """Where a row lies on a Z-order curve over the shares of the columns: rows close in all columns lie close."""
    position = F.lit(0).cast("bigint")
    for number, (column, own) in enumerate(zip(columns, bounds)):
        if own:
            share = F.coalesce(F.size(F.filter(F.lit(own), lambda bound: bound <= F.col(column))), F.lit(0))
            for bit in range(bits):
                position += F.shiftleft(F.shiftright(share, bit).bitwiseAND(1).cast("bigint"), bit * len(columns) + number)
    return position


def clustered_by_area(df: DataFrame, columns: list[str], partitions: int | None = None) -> DataFrame:
    """The rows of ``df`` in order of a space-filling curve over ``columns``, for writing.

    Each file, and each row group in it, then holds a small range of every column, which Parquet statistics
    tell. The bounds behind the curve come from a random sample; they decide where rows lie, not which.
    """
    placed = df.withColumn("_curve", curve_position(columns, quantile_bounds(df, columns)))
    order = ["_curve", *columns]
    ranged = placed.repartitionByRange(partitions, *order) if partitions else placed.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order).drop("_curve")
