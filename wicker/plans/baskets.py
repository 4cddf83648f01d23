"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators.pairs import pairs_within_groups
from wicker.plans.orders import VALID_ITEMS_SQL
from wicker.session import scratch_path
from wicker.sources.delimited import parse_orders, valid
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_lines, table_path

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM ({VALID_ITEMS_SQL})),
     n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
     pairs AS (
       SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders
       FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, pairs.orders, na.orders AS orders_a, nb.orders AS orders_b,
       pairs.orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (na.orders::DOUBLE * nb.orders) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""


def products_bought_together(items: DataFrame) -> DataFrame:
    """Per pair of products in one order: orders with both, with each, and the lift over chance.

    A lift of 1 means that the two meet as often as if orders chose them independently. An order holds a
    product once, however often it names it.
    """
    held = items.select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    together = pairs_within_groups(held, "order_id", "product_id").groupBy(
        F.col("product_id_a").alias("product_a"), F.col("product_id_b").alias("product_b")
    ).agg(F.count(F.lit(1)).alias("orders"))
    of_a = orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    of_b = orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    all_orders = items.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    lift = F.col("orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")
    )


def run_products_bought_together_job(spark: SparkSession, input_path: str, output_root: str) -> str:
    """Publish the pairs of products that the orders of ``input_path`` hold together."""
    items = valid(parse_orders(read_lines(spark, input_path)))
    return VersionedFolder(output_root).publish_parquet(products_bought_together(items))


def products_bought_together_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are ordered together, and how much more often than by chance."""
    output = f"{scratch_path(spark, 'products_bought_together')}/pairs"
    return spark.read.parquet(run_products_bought_together_job(spark, table_path(data_dir, "order_lines"), output))
