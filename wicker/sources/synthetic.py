"""A seeded generator of call records of any size, for load tests of the call jobs.

Rows come from ``spark.range``, so generation is spread over all tasks and needs no driver-side
data. Every field is drawn from the row id with seeded integer arithmetic (two steps of a
Lehmer generator modulo the prime 2^31 - 1), so the same arguments always give the same rows and
nothing overflows 64 bits.

Domains: subscribers ``158`` + eight digits (0 to 998),
other parties ``177`` + eight digits (0 to 998), lengths 0 to 98, type ``0`` (outgoing) or ``1``
(incoming), and dates in the given year with month 00 to 10, day 00 to 30, hour 00 to 11 and
minute and second 00 to 59, which a lenient calendar rolls over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Modulus and multipliers of the Lehmer ("minimal standard") generator.
MODULUS = 2147483647
MULTIPLIERS = (48271, 69621)

# Arrival time of the first generated row; later rows arrive one second apart.
FIRST_ARRIVAL_SECONDS = 1546300800  # 2019-01-01 00:00:00 UTC


def draw(index: Column, seed: int, field: int, bound: int) -> Column:
    """A value in ``[0, bound)`` determined by ``index``, ``seed`` and ``field``."""
    x = F.pmod(F.pmod(index, F.lit(MODULUS)) * F.lit(MULTIPLIERS[0]) + F.lit(seed * 7919 + field * 104729), F.lit(MODULUS))
    x = F.pmod(x * F.lit(MULTIPLIERS[1]), F.lit(MODULUS))
    return F.pmod(x, F.lit(bound))


def _two(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def generate_calls(spark: SparkSession, subscribers: int = 10, calls_each: int = 1000, year: int = 2018, seed: int = 0) -> DataFrame:
    """``subscribers * calls_each`` raw call rows: ``phone, dnum, length, type, date, ingested_at``."""
    ids = spark.range(subscribers * calls_each)
    subscriber = F.floor(F.col("id") / F.lit(calls_each))
    date = F.concat(
        F.lit(f"{year:04d}"),
        _two(draw(F.col("id"), seed, 5, 11)),
        _two(draw(F.col("id"), seed, 6, 31)),
        _two(draw(F.col("id"), seed, 7, 12)),
        _two(draw(F.col("id"), seed, 8, 60)),
        _two(draw(F.col("id"), seed, 9, 60)),
    )
    return ids.select(
        F.concat(F.lit("158"), F.lpad(draw(subscriber, seed, 1, 999).cast("string"), 8, "0")).alias("phone"),
        F.concat(F.lit("177"), F.lpad(draw(F.col("id"), seed, 2, 999).cast("string"), 8, "0")).alias("dnum"),
        draw(F.col("id"), seed, 3, 99).cast("string").alias("length"),
        draw(F.col("id"), seed, 4, 2).cast("string").alias("type"),
        date.alias("date"),
        F.timestamp_seconds(F.lit(FIRST_ARRIVAL_SECONDS) + F.col("id")).alias("ingested_at"),
    )
