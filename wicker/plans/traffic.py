"""Traffic totals per phone from ``phone up down`` flow lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators.aggregates import traffic_totals
from wicker.operators.ordering import top_k
from wicker.sources.delimited import parse_flows, rejected, valid
from wicker.sources.sinks import export_records
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_lines, read_table

# DuckDB form of the flow line rules, shared by the check SQL below.
_FLOW_PIECES = """
SELECT path, byte_offset, value,
       string_split(regexp_replace(value, ' +$', ''), ' ') AS p
FROM flow_lines
"""

_VALID_FLOWS = f"""
SELECT p[1] AS phone, CAST(p[2] AS BIGINT) AS up_flow, CAST(p[3] AS BIGINT) AS down_flow
FROM ({_FLOW_PIECES})
WHERE len(p) >= 3 AND p[1] <> ''
  AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
"""

TRAFFIC_TOTALS_SQL = f"""
SELECT phone, sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow,
       sum(up_flow + down_flow)::BIGINT AS total_flow
FROM ({_VALID_FLOWS}) GROUP BY phone
"""

TRAFFIC_TOP_SUBSCRIBERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_flow DESC, phone))::INTEGER AS rank, phone, total_flow
FROM ({TRAFFIC_TOTALS_SQL}) QUALIFY rank <= 10
"""

# Labelled record written per phone by the traffic job.
TRAFFIC_RECORD = "up_flow=%d, down_flow=%d, total_flow=%d"


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed flow lines of ``flow_lines`` (valid and invalid, with ``reason``)."""
    return parse_flows(read_table(spark, data_dir, "flow_lines"))


def traffic_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: upload, download and total traffic over the valid flow lines."""
    return traffic_totals(valid(flows(spark, data_dir)).select("phone", "up_flow", "down_flow"))


def traffic_top_subscribers_query(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` phones with the largest total traffic."""
    ranked = top_k(traffic_totals_query(spark, data_dir), [F.col("total_flow").desc(), F.col("phone").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "phone", "total_flow")


def run_traffic_totals_job(spark: SparkSession, input_path: str, output_root: str, quarantine_root: str) -> tuple[str, str]:
    """Parse flow lines, quarantine the invalid ones and publish one labelled record per phone.

    The parsed lines are read once per output; both outputs are new versions of their folders.
    Returns the published paths ``(output, quarantine)``.
    """
    parsed = parse_flows(read_lines(spark, input_path))
    bad = VersionedFolder(quarantine_root).publish_parquet(rejected(parsed, "flow_lines"))
    totals = traffic_totals(valid(parsed).select("phone", "up_flow", "down_flow"))
    out = export_records(totals, output_root, TRAFFIC_RECORD, ["up_flow", "down_flow", "total_flow"], key="phone")
    return out, bad
