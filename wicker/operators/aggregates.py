"""Aggregations. All use Spark's partial (map-side) aggregation, so a hot key is combined before
the shuffle instead of sending every record to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicker.functions.fields import is_ascii_digits
from wicker.functions.tokens import space_tokens


def explode_tokens(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per space-separated word of each line, as ``word`` (plus the ``keep`` columns)."""
    return lines.select(*(keep or []), F.explode(space_tokens(F.col(value))).alias("word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, count)`` over all lines; repeated lines count every time."""
    return explode_tokens(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def traffic_totals(flows: DataFrame) -> DataFrame:
    """Per phone: summed upload, download and their total, as exact 64-bit integers."""
    return flows.groupBy("phone").agg(
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
        # One line's sum may exceed 64 bits although the totals of a phone fit.
        F.sum(F.col("up_flow").cast("decimal(20,0)") + F.col("down_flow")).cast("bigint").alias("total_flow"),
    )


def order_max(items: DataFrame) -> DataFrame:
    """The largest amount of each order; ties give one row."""
    return items.groupBy("order_id").agg(F.max("amount").alias("amount"))


def column_average(rows: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Mean of an integer-text column over the rows whose value is ``-?[0-9]+``.

    Grouping by a literal gives no row when nothing qualifies (a global aggregate would give a
    null row instead). The sum is exact up to 38 digits; longer values are averaged as doubles.
    """
    value = F.col(column)
    exact = value.try_cast("decimal(38,0)")
    qualifying = rows.where(value.rlike(r"^-?[0-9]+\z"))
    return (
        qualifying.groupBy(F.lit(name or column).alias("name"))
        .agg(
            F.when(F.count(exact) == F.count(F.lit(1)), F.try_sum(exact).cast("double") / F.count(F.lit(1))).alias("_exact"),
            F.avg(value.cast("double")).alias("_rough"),
        )
        .select("name", F.coalesce("_exact", "_rough").alias("average"))
    )


def collect_sorted(values: Column | str) -> Column:
    """Aggregate expression: a group's values sorted ascending and joined with commas (no trailing comma)."""
    return F.array_join(F.sort_array(F.collect_list(values)), ",")


def approx_distinct(values: Column | str, lg_k: int = 16) -> Column:
    """Aggregate expression: a HyperLogLog estimate of the number of distinct non-null values.

    Uses Spark's DataSketches HLL sketch with ``2^lg_k`` buckets; its relative standard error is
    about ``1.04 / sqrt(2^lg_k)`` (0.41% at 16, 0.81% at 14), and small sets are counted exactly.
    The sketch is a compact object, merged map-side before the shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)).cast("double")


def digits_length(length: Column) -> Column:
    """A duration made only of ASCII digits as bigint, else null."""
    return F.when(is_ascii_digits(length), length.try_cast("bigint"))
