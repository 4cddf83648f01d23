"""Order item jobs over ``order-product-amount`` lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators.aggregates import order_max
from wicker.operators.ordering import first_per_group, secondary_sort, top_k
from wicker.functions.fields import pieces
from wicker.sources.delimited import parse_orders, rejected, valid
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_lines, read_table

# DuckDB form of the order line rules, shared by the check SQL below.
VALID_ITEMS_SQL = """
SELECT p[1] AS order_id, p[2] AS product_id, CAST(p[3] AS DOUBLE) AS amount,
       CAST(p[3] AS DECIMAL(38, 12)) AS amount_exact
FROM (SELECT string_split(regexp_replace(value, '-+$', ''), '-') AS p FROM order_lines)
WHERE len(p) >= 3 AND p[1] <> '' AND regexp_full_match(p[3], '[0-9]+(\\.[0-9]+)?')
"""

ORDER_MAX_SQL = f"SELECT order_id, max(amount) AS amount FROM ({VALID_ITEMS_SQL}) GROUP BY order_id"

ORDER_TOP_ITEM_SQL = f"""
SELECT order_id, product_id, amount FROM ({VALID_ITEMS_SQL})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, product_id) = 1
"""

ORDER_ITEMS_SECONDARY_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY order_id, amount DESC, product_id)::BIGINT AS position,
       order_id, product_id, amount
FROM ({VALID_ITEMS_SQL})
"""

ORDER_SUMMARY_SQL = f"""
SELECT order_id, count(*)::BIGINT AS items, count(DISTINCT product_id)::BIGINT AS products,
       sum(amount_exact)::DOUBLE AS total_amount, max(amount) AS max_amount, min(amount) AS min_amount
FROM ({VALID_ITEMS_SQL}) GROUP BY order_id
"""

TOP_ORDERS_BY_MAX_SQL = f"""
SELECT (row_number() OVER (ORDER BY amount DESC, order_id))::INTEGER AS rank, order_id, amount
FROM ({ORDER_MAX_SQL}) QUALIFY rank <= 10
"""

PRODUCT_ORDER_STATS_SQL = f"""
SELECT product_id, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       sum(amount_exact)::DOUBLE AS total_amount, max(amount) AS max_amount
FROM ({VALID_ITEMS_SQL}) GROUP BY product_id
"""

ORDER_AMOUNT_HISTOGRAM_SQL = f"""
SELECT CASE WHEN amount = 0 THEN '0' ELSE '1e' || floor(log10(amount_exact))::INTEGER END AS bucket, count(*)::BIGINT AS items
FROM ({VALID_ITEMS_SQL}) GROUP BY bucket
"""

# Labelled record written per order by the order job.
ORDER_RECORD = "order_id=%s, amount=%s"


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order items of ``order_lines``: ``order_id, product_id, amount``."""
    return valid(parse_orders(read_table(spark, data_dir, "order_lines"))).select("order_id", "product_id", "amount")


def exact_sum(amount: str = "amount") -> Column:
    """Sum of amounts added as decimals, so the total does not depend on the order of addition.

    A group with an amount that twelve decimals or 38 digits cannot hold is summed as doubles.
    """
    value = F.col(amount)
    exact = value.cast("string").try_cast("decimal(38,12)")
    unchanged = F.count(F.when(exact.cast("double") == value, F.lit(1))) == F.count(value)
    return F.coalesce(F.when(unchanged, F.try_sum(exact).cast("double")), F.sum(value))


def order_max_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest item amount of each order."""
    return order_max(items(spark, data_dir))


def run_order_max_job(spark: SparkSession, input_path: str, output_root: str, quarantine_root: str) -> tuple[str, str]:
    """Parse order lines, quarantine the invalid ones, publish one labelled record per order.

    The records are range-partitioned and sorted by order id, so the part files read in order.
    """
    parsed = parse_orders(read_lines(spark, input_path))
    bad = VersionedFolder(quarantine_root).publish_parquet(rejected(parsed, "order_lines"))
    best = order_max(valid(parsed).select("order_id", "product_id", "amount")).orderBy("order_id")
    out = VersionedFolder(output_root).publish_text(
        best.select(F.format_string(ORDER_RECORD, "order_id", F.col("amount").cast("string")).alias("value"))
    )
    return out, bad


def order_top_item_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's item with the largest amount, ties to the smallest product id."""
    best = first_per_group(items(spark, data_dir), ["order_id"], [F.col("amount").desc(), F.col("product_id").asc()])
    return best.select("order_id", "product_id", "amount")


def order_items_secondary_sort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid items ordered by order id, then amount descending, numbered by ``position``."""
    return secondary_sort(items(spark, data_dir), "order_id", "amount", "product_id").select("position", "order_id", "product_id", "amount")


def order_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: item lines, distinct products, total, largest and smallest amount."""
    return items(spark, data_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("product_id").alias("products"),
        exact_sum().alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )


def top_orders_by_max_query(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` orders whose largest item amount is highest."""
    ranked = top_k(order_max_query(spark, data_dir), [F.col("amount").desc(), F.col("order_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "order_id", "amount")


def product_order_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: item lines, distinct orders, total and largest amount."""
    return items(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        exact_sum().alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def amount_bucket(amount: Column) -> Column:
    """``0`` or the power of ten at or below an amount, as ``1e2``, read off its decimal text of any length."""
    whole = F.regexp_extract(amount, r"^0*([0-9]*)", 1)
    # Zeros between the decimal point and the first other digit.
    zeros = F.length(F.regexp_extract(amount, r"\.(0*)", 1))
    exponent = F.when(whole != "", F.length(whole) - 1).otherwise(-zeros - 1)
    return F.when(amount.rlike("[1-9]"), F.concat(F.lit("1e"), exponent.cast("string"))).otherwise(F.lit("0"))


def order_amount_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order items per power of ten of their amount, which shows parsing faults at a glance."""
    lines = valid(parse_orders(read_table(spark, data_dir, "order_lines")))
    return lines.groupBy(amount_bucket(F.get(pieces(F.col("value"), "-"), 2)).alias("bucket")).agg(F.count(F.lit(1)).alias("items"))
