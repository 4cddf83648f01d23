"""Per-subscriber usage: data traffic from flow lines next to call activity from call records.

Both inputs are reduced to one row per phone before they meet (map-side combined aggregations),
so the join is between two per-phone tables and a subscriber holding a large share of all lines
or calls costs one row on each side. A full outer join keeps phones seen in only one input; a
missing side reads as zero traffic or zero calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators.aggregates import digits_length
from wicker.plans import calls as C
from wicker.plans import traffic as T

# Check SQL: DuckDB statement of the query's result.
SUBSCRIBER_USAGE_PROFILE_SQL = f"""
WITH t AS ({T.TRAFFIC_TOTALS_SQL}),
c AS (
  SELECT phone, count(*)::BIGINT AS calls, count(*) FILTER (WHERE type = '0')::BIGINT AS outgoing,
         count(*) FILTER (WHERE type = '1')::BIGINT AS incoming,
         coalesce(sum(CASE WHEN regexp_full_match(length, '[0-9]+') THEN CAST(length AS BIGINT) END), 0)::BIGINT AS call_seconds
  FROM ({C.CALL_RECORDS_INDEX_SQL}) GROUP BY phone
)
SELECT coalesce(t.phone, c.phone) AS phone,
       coalesce(t.up_flow, 0)::BIGINT AS up_flow, coalesce(t.down_flow, 0)::BIGINT AS down_flow,
       coalesce(t.total_flow, 0)::BIGINT AS total_flow,
       coalesce(c.calls, 0)::BIGINT AS calls, coalesce(c.outgoing, 0)::BIGINT AS outgoing,
       coalesce(c.incoming, 0)::BIGINT AS incoming, coalesce(c.call_seconds, 0)::BIGINT AS call_seconds
FROM t FULL OUTER JOIN c ON t.phone = c.phone
"""


def usage_profile(traffic: DataFrame, call_table: DataFrame) -> DataFrame:
    """Join per-phone traffic totals with per-phone call counts and durations."""
    activity = call_table.groupBy("phone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("type") == "0", 1)).alias("outgoing"),
        F.count(F.when(F.col("type") == "1", 1)).alias("incoming"),
        F.coalesce(F.sum(digits_length(F.col("length"))), F.lit(0)).cast("bigint").alias("call_seconds"),
    )
    zero = F.lit(0).cast("bigint")
    return traffic.join(activity, "phone", "full_outer").select(
        "phone",
        *[F.coalesce(c, zero).alias(c) for c in ["up_flow", "down_flow", "total_flow", "calls", "outgoing", "incoming", "call_seconds"]],
    )


def subscriber_usage_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: upload, download and total traffic, calls by direction and total call seconds."""
    return usage_profile(T.traffic_totals_query(spark, data_dir), C.calls(spark, data_dir))
