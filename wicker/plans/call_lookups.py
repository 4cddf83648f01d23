"""Finding calls in the published call table by other columns than its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.functions.dates import epoch_seconds
from wicker.operators.layout import clustered_by_area
from wicker.plans.calls import CALL_RECORDS_INDEX_SQL, ROWS_PER_GROUP, published_calls, run_call_records_index_job
from wicker.session import scratch_path
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import table_path

LOOKUP_COLUMNS = ["row_key", "phone", "dnum", "length", "type", "date", "ts"]
CONTACTS = ["17739830264", "15800990001", "17700000121"]
AREA_PHONES = ("15800000020", "15800000122")
AREA_PERIOD = ("2018-04-30 00:00:00", "2018-05-31 00:00:00")

CALLS_BY_CONTACT_SQL = f"""
SELECT row_key, phone, dnum, length, type, date, ts FROM ({CALL_RECORDS_INDEX_SQL})
WHERE dnum IN ({", ".join(f"'{c}'" for c in CONTACTS)})
"""

CALL_AREA_SCAN_SQL = f"""
SELECT row_key, phone, dnum, length, type, date, ts FROM ({CALL_RECORDS_INDEX_SQL})
WHERE phone >= '{AREA_PHONES[0]}' AND phone < '{AREA_PHONES[1]}'
  AND ts >= TIMESTAMP '{AREA_PERIOD[0]}' AND ts < TIMESTAMP '{AREA_PERIOD[1]}'
"""


def calls_by_contact(table: DataFrame, contacts: list[str]) -> DataFrame:
    """Calls whose other party is one of ``contacts``, each call once.

    The published table is ordered by subscriber, so a contact's calls may lie anywhere in it. Its row groups
    carry Bloom filters of ``dnum``; those that hold none of the contacts are skipped.
    """
    return table.where(F.col("dnum").isin(sorted(set(contacts)))).select(*LOOKUP_COLUMNS)


def calls_by_contact_query(spark: SparkSession, data_dir: str, contacts: list[str] = CONTACTS) -> DataFrame:
    """Publish the call table, then find the calls with a few numbers in it."""
    root = scratch_path(spark, "calls_by_contact")
    run_call_records_index_job(spark, table_path(data_dir, "call_records"), f"{root}/calls", f"{root}/quarantine")
    return calls_by_contact(published_calls(spark, f"{root}/calls"), contacts)


def run_call_area_job(
    spark: SparkSession, table_root: str, area_root: str, partitions: int | None = None, rows_per_group: int | None = None
) -> str:
    """Publish the call table once more, laid out for ranges of phones and times together.

    ``second`` repeats ``ts`` as a whole number, whose range Parquet statistics tell for every row group. By
    default a small table still gets about a thousand row groups, so that a scan can leave most of them out.
    """
    calls = published_calls(spark, table_root).withColumn("second", F.unix_seconds("ts"))
    rows_per_group = rows_per_group or min(ROWS_PER_GROUP, max(100, calls.count() // 1000))
    laid_out = clustered_by_area(calls, ["phone", "second"], partitions)
    return VersionedFolder(area_root).publish_parquet(laid_out, options={"parquet.block.row.count.limit": rows_per_group})


def calls_in_area(area: DataFrame, phones: tuple[str, str], period: tuple[str, str]) -> DataFrame:
    """Calls with a phone (in byte order) and a time (UTC) from the first bound, inclusive, to the second, exclusive."""
    start, end = map(epoch_seconds, period)
    inside = (F.col("phone") >= phones[0]) & (F.col("phone") < phones[1]) & (F.col("second") >= start) & (F.col("second") < end)
    return area.where(inside).select(*LOOKUP_COLUMNS)


def call_area_scan_query(
    spark: SparkSession, data_dir: str, phones: tuple[str, str] = AREA_PHONES, period: tuple[str, str] = AREA_PERIOD
) -> DataFrame:
    """Publish the call table by area, then fetch the calls of a range of phones within a period."""
    root = scratch_path(spark, "call_area_scan")
    run_call_records_index_job(spark, table_path(data_dir, "call_records"), f"{root}/calls", f"{root}/quarantine")
    run_call_area_job(spark, f"{root}/calls", f"{root}/areas")
    return calls_in_area(VersionedFolder(f"{root}/areas").read_parquet(spark), phones, period)
