"""Data-quality reports over the delimited inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicker.sources.delimited import parse_adjacency, parse_flows, parse_orders, parse_people, rejected
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_table

MALFORMED_LINE_REPORT_SQL = """
WITH f AS (
  SELECT 'flow_lines' AS source, path, byte_offset, value, string_split(regexp_replace(value, ' +$', ''), ' ') AS p FROM flow_lines
), o AS (
  SELECT 'order_lines' AS source, path, byte_offset, value, string_split(regexp_replace(value, '-+$', ''), '-') AS p FROM order_lines
), pe AS (
  SELECT 'people_lines' AS source, path, byte_offset, value, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM people_lines
)
SELECT source, path, byte_offset, value,
  CASE WHEN len(p) < 3 THEN 'short' WHEN p[1] = '' THEN 'empty_key'
       WHEN NOT (regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
                 AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL) THEN 'bad_number' END AS reason
FROM f WHERE reason IS NOT NULL
UNION ALL
SELECT source, path, byte_offset, value,
  CASE WHEN len(p) < 3 THEN 'short' WHEN p[1] = '' THEN 'empty_key'
       WHEN NOT regexp_full_match(p[3], '[0-9]+(\\.[0-9]+)?') THEN 'bad_number' END AS reason
FROM o WHERE reason IS NOT NULL
UNION ALL
SELECT 'friend_lines', path, byte_offset, value,
  CASE WHEN NOT contains(value, ':') THEN 'no_colon' WHEN split_part(value, ':', 1) = '' THEN 'empty_key' END AS reason
FROM friend_lines WHERE reason IS NOT NULL
UNION ALL
SELECT source, path, byte_offset, value, CASE WHEN len(p) < 2 THEN 'short' WHEN p[1] = '' THEN 'empty_key' END AS reason
FROM pe WHERE reason IS NOT NULL
"""


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line of the four delimited inputs, with the first failing check."""

    def lines(name: str) -> DataFrame:
        return read_table(spark, data_dir, name).select("path", "byte_offset", "value")

    return (
        rejected(parse_flows(lines("flow_lines")), "flow_lines")
        .unionByName(rejected(parse_orders(lines("order_lines")), "order_lines"))
        .unionByName(rejected(parse_adjacency(lines("friend_lines")), "friend_lines"))
        .unionByName(rejected(parse_people(lines("people_lines")), "people_lines"))
    )


def malformed_line_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line the delimited jobs reject, with the reason."""
    return malformed_lines(spark, data_dir)


def run_malformed_line_report_job(spark: SparkSession, data_dir: str, output_root: str) -> str:
    """Publish the report as a new version next to the jobs' outputs."""
    return VersionedFolder(output_root).publish_parquet(malformed_lines(spark, data_dir))
