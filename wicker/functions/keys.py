"""Row keys of the call table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest signed 64-bit integer; subtracting epoch milliseconds from it makes later calls sort
# first under a phone prefix.
REVERSED_TIME_BASE = 9223372036854775807


def reversed_millis(ts: Column) -> Column:
    """``Long.MAX_VALUE - epoch milliseconds`` of a timestamp."""
    # Times before 1970 are negative and lead beyond 64 bits.
    return F.lit(REVERSED_TIME_BASE).cast("decimal(20,0)") - F.unix_millis(ts).cast("decimal(20,0)")


def call_row_key(phone: Column, ts: Column) -> Column:
    """``phone + '_' + reversed epoch milliseconds``: a phone's calls read newest first."""
    return F.concat(phone, F.lit("_"), reversed_millis(ts).cast("string"))
