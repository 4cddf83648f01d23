"""Call records: indexing into the call table and queries over it.

The call table is keyed ``phone_<Long.MAX_VALUE - epoch ms>``, so in byte order each phone's
calls read newest first. Raw rows are validated (a fourteen-digit ``yyyyMMddHHmmss`` date, read
leniently in a zone), keyed, and deduplicated per key: the latest ``ingested_at`` wins, then the
greatest ``dnum``, ``length`` and ``type`` (null lowest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.functions.dates import (
    epoch_seconds, is_calendar_time, is_date_text, lenient_epoch_millis, lenient_timestamp, utc_date, utc_hour,
)
from wicker.functions.fields import is_ascii_digits
from wicker.functions.keys import REVERSED_TIME_BASE, call_row_key
from wicker.operators import keyed as K
from wicker.operators.aggregates import approx_distinct, digits_length
from wicker.operators.ordering import top_k_per_group
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_table

CALL_FIELDS = ["dnum", "length", "type", "date"]
CALL_COLUMNS = ["row_key", "phone", "dnum", "length", "type", "date", "ts", "ingested_at"]
RAW_COLUMNS = ["phone", "dnum", "length", "type", "date", "ingested_at"]

DEFAULT_PHONE = "15800990001"
# Rows of a Parquet row group of the published call table, the least that a lookup reads.
ROWS_PER_GROUP = 100_000
LOOKUP_PHONE = "15800990002"
LOOKUP_DATE_PREFIX = "201806"
LOOKUP_EXTRA_KEYS = ["x_1"]
SCAN_START_DATE = "20180500000000"
PERIOD_START = "2018-03-01 00:00:00"
PERIOD_END = "2018-04-01 00:00:00"

# ---------------------------------------------------------------- check SQL: DuckDB statements of each query's result

_CALLS_TS = """
SELECT *, make_timestamp(CAST(substr(date, 1, 4) AS BIGINT), 1, 1, 0, 0, 0)
          + to_months(CAST(substr(date, 5, 2) AS INTEGER) - 1) + to_days(CAST(substr(date, 7, 2) AS INTEGER) - 1)
          + to_hours(CAST(substr(date, 9, 2) AS BIGINT)) + to_minutes(CAST(substr(date, 11, 2) AS BIGINT))
          + to_seconds(CAST(substr(date, 13, 2) AS BIGINT)) AS ts
FROM call_records WHERE regexp_full_match(date, '[0-9]{14}')
"""

_CALLS_KEYED = f"""
SELECT phone || '_' || CAST(9223372036854775807 - epoch_ms(ts) AS VARCHAR) AS row_key, *
FROM ({_CALLS_TS})
"""

CALL_RECORDS_INDEX_SQL = f"""
SELECT row_key, phone, dnum, length, type, date, ts, ingested_at FROM ({_CALLS_KEYED})
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ingested_at DESC, dnum DESC NULLS LAST,
        length DESC NULLS LAST, type DESC NULLS LAST, date DESC NULLS LAST) = 1
"""

CALL_KEY_LOOKUP_SQL = f"""
SELECT row_key, dnum, length, type, date FROM ({CALL_RECORDS_INDEX_SQL})
WHERE (phone = '{LOOKUP_PHONE}' AND starts_with(date, '{LOOKUP_DATE_PREFIX}')) OR row_key = 'x_1'
"""

CALLS_SCAN_FROM_KEY_SQL = f"""
SELECT row_key, phone, dnum, length, type, date FROM ({CALL_RECORDS_INDEX_SQL})
WHERE row_key >= '{DEFAULT_PHONE}_' || CAST(9223372036854775807 - 1525046400000 AS VARCHAR)
"""

SUBSCRIBER_CALLS_IN_PERIOD_SQL = f"""
SELECT row_key, phone, dnum, length, type, date, ts FROM ({CALL_RECORDS_INDEX_SQL})
WHERE phone = '{DEFAULT_PHONE}' AND ts >= TIMESTAMP '{PERIOD_START}' AND ts < TIMESTAMP '{PERIOD_END}'
"""

OUTGOING_CALLS_ALL_SQL = f"""
SELECT row_key, phone, dnum, length, type, date FROM ({CALL_RECORDS_INDEX_SQL})
WHERE type IS NULL OR type = '0'
"""

SUBSCRIBER_OUTGOING_CALLS_SQL = f"""
SELECT row_key, phone, dnum, length, type, date FROM ({CALL_RECORDS_INDEX_SQL})
WHERE starts_with(row_key, '{DEFAULT_PHONE}_') AND (type IS NULL OR type = '0')
"""

CALL_KEY_COLLISIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({_CALLS_KEYED})),
k AS (SELECT row_key, ingested_at AS kept FROM ({CALL_RECORDS_INDEX_SQL}))
SELECT d.row_key, any_value(d.phone) AS phone, count(*)::BIGINT AS versions, any_value(k.kept) AS kept_ingested_at
FROM d JOIN k USING (row_key) GROUP BY d.row_key HAVING count(*) >= 2
"""

ROWS_TO_CELLS_SQL = f"""
SELECT row_key, 'cf' AS family, q AS qualifier, v AS value, epoch_us(ingested_at) // 1000 AS version
FROM ({CALL_RECORDS_INDEX_SQL}),
     (VALUES ('dnum'), ('length'), ('type'), ('date')) AS names(q),
     LATERAL (SELECT CASE q WHEN 'dnum' THEN dnum WHEN 'length' THEN length WHEN 'type' THEN type ELSE date END AS v)
WHERE v IS NOT NULL
"""

CALL_REPORT_EXPORT_SQL = f"""
SELECT row_key, concat_ws(',', row_key, coalesce(phone, 'null'), coalesce(dnum, 'null'), coalesce(length, 'null'),
       coalesce(type, 'null'), coalesce(date, 'null')) AS line
FROM ({CALL_RECORDS_INDEX_SQL})
"""

_LEN = "CASE WHEN regexp_full_match(length, '[0-9]+') THEN CAST(length AS BIGINT) END"

SUBSCRIBER_CALL_SUMMARY_SQL = f"""
SELECT phone, count(*)::BIGINT AS calls, count(*) FILTER (WHERE type = '0')::BIGINT AS outgoing,
       count(*) FILTER (WHERE type = '1')::BIGINT AS incoming, coalesce(sum({_LEN}), 0)::BIGINT AS total_length,
       min(ts) AS first_call, max(ts) AS last_call, count(DISTINCT dnum)::BIGINT AS contacts
FROM ({CALL_RECORDS_INDEX_SQL}) GROUP BY phone
"""

SUBSCRIBER_MONTHLY_CALLS_SQL = f"""
SELECT phone, CAST(date_trunc('month', ts) AS DATE) AS month, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE type = '0')::BIGINT AS outgoing, coalesce(sum({_LEN}), 0)::BIGINT AS total_length
FROM ({CALL_RECORDS_INDEX_SQL}) GROUP BY ALL
"""

SUBSCRIBER_TOP_CONTACTS_SQL = f"""
SELECT phone, (row_number() OVER (PARTITION BY phone ORDER BY count(*) DESC, dnum))::INTEGER AS rank,
       dnum, count(*)::BIGINT AS calls
FROM ({CALL_RECORDS_INDEX_SQL}) WHERE dnum IS NOT NULL GROUP BY phone, dnum
QUALIFY rank <= 3
"""

MUTUAL_CALLERS_SQL = f"""
WITH c AS (SELECT phone, dnum, count(*) AS n FROM ({CALL_RECORDS_INDEX_SQL})
           WHERE dnum IS NOT NULL AND dnum <> phone GROUP BY ALL)
SELECT a.phone AS phone_a, a.dnum AS phone_b, a.n::BIGINT AS calls_ab, b.n::BIGINT AS calls_ba
FROM c a JOIN c b ON a.phone = b.dnum AND a.dnum = b.phone
WHERE a.phone < a.dnum
"""

HOURLY_CALL_VOLUME_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, type, count(*)::BIGINT AS calls, avg({_LEN}) AS avg_length
FROM ({CALL_RECORDS_INDEX_SQL}) GROUP BY ALL
"""

CALL_RECORDS_VALIDATION_SQL = f"""
WITH flags AS (
  SELECT
    count(*) FILTER (WHERE date IS NULL) AS missing_date,
    count(*) FILTER (WHERE date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{{14}}')) AS bad_date,
    count(*) FILTER (WHERE regexp_full_match(date, '[0-9]{{14}}') AND (
        TRY_CAST(substr(date, 5, 2) AS INTEGER) NOT BETWEEN 1 AND 12
        OR TRY_CAST(substr(date, 7, 2) AS INTEGER) < 1
        OR TRY_CAST(substr(date, 7, 2) AS INTEGER) > day(last_day(make_date(TRY_CAST(substr(date, 1, 4) AS INTEGER),
             CASE WHEN TRY_CAST(substr(date, 5, 2) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(substr(date, 5, 2) AS INTEGER) ELSE 1 END, 1)))
        OR TRY_CAST(substr(date, 9, 2) AS INTEGER) > 23 OR TRY_CAST(substr(date, 11, 2) AS INTEGER) > 59
        OR TRY_CAST(substr(date, 13, 2) AS INTEGER) > 59)) AS lenient_date,
    count(*) FILTER (WHERE dnum IS NULL) AS missing_dnum,
    count(*) FILTER (WHERE length IS NULL) AS missing_length,
    count(*) FILTER (WHERE type IS NULL) AS missing_type,
    count(*) FILTER (WHERE length IS NOT NULL AND NOT regexp_full_match(length, '[0-9]+')) AS bad_length,
    count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('0', '1')) AS bad_type
  FROM call_records
), repeats AS (
  SELECT coalesce(sum(n - 1), 0) AS exact_repeat FROM (SELECT count(*) AS n FROM call_records GROUP BY phone, dnum, length, type, date, ingested_at)
), collisions AS (
  SELECT coalesce(sum(n - 1), 0) AS key_collision FROM (
    SELECT count(*) AS n FROM (SELECT DISTINCT * FROM ({_CALLS_KEYED})) GROUP BY row_key)
)
SELECT issue, rows::BIGINT AS rows FROM (
  UNPIVOT (SELECT * FROM flags, repeats, collisions) ON COLUMNS(*) INTO NAME issue VALUE rows
)
"""

# ---------------------------------------------------------------- library


def raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_records").select(*RAW_COLUMNS)


def keyed_calls(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid raw rows with their lenient ``ts`` and ``row_key`` (not yet deduplicated)."""
    ts = lenient_timestamp(F.col("date"), zone)
    return (
        raw.where(is_date_text(F.col("date")))
        .withColumn("ts", ts)
        .withColumn("row_key", call_row_key(F.col("phone"), F.col("ts")))
    )


def index_calls(raw: DataFrame, zone: str = "UTC", in_key_order: bool = False) -> DataFrame:
    """The call table: one row per row key, the latest write of a key kept.

    A single aggregation per key with a struct maximum, which combines map-side; a subscriber
    with a large share of all calls still spreads over many keys. With ``in_key_order``, rows are dealt out by
    ranges of keys, so that ordering the table by ``row_key`` afterwards moves and sorts nothing again.
    """
    keyed = keyed_calls(raw, zone)
    if in_key_order:
        keyed = keyed.repartitionByRange("row_key")
    # Phone and time fix the key; grouping by them too lets filters on them reach the scan.
    best = F.max(F.struct("ingested_at", "dnum", "length", "type", "date")).alias("_w")
    return keyed.groupBy("row_key", "phone", "ts").agg(best).select(
        "row_key", "phone", "_w.dnum", "_w.length", "_w.type", "_w.date", "ts", "_w.ingested_at"
    )


def calls(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """The indexed call table built from ``call_records``."""
    return index_calls(raw_calls(spark, data_dir), zone)


def call_records_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw call records into the call table keyed by phone and reversed time."""
    return calls(spark, data_dir)


def run_call_records_index_job(
    spark: SparkSession, input_path: str, table_root: str, quarantine_root: str, zone: str = "UTC",
    rows_per_group: int = ROWS_PER_GROUP,
) -> tuple[str, str]:
    """Index raw call records into a new version of the call table, clustered by row key.

    Rows with a missing or malformed date go to the quarantine. The table is range-partitioned
    and sorted by ``row_key``, so a phone's calls sit together newest first and Parquet
    statistics let key scans skip files. Bloom filters of ``dnum`` let lookups by the other party skip row
    groups. A rerun over the same input gives the same table.
    """
    raw = spark.read.parquet(input_path).select(*RAW_COLUMNS)
    bad = raw.where(~is_date_text(F.col("date")) | F.col("date").isNull()).withColumn(
        "reason", F.when(F.col("date").isNull(), F.lit("missing_date")).otherwise(F.lit("bad_date"))
    )
    quarantine = VersionedFolder(quarantine_root).publish_parquet(bad)
    table = index_calls(raw, zone).repartitionByRange("row_key")
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.bloom.filter.enabled#dnum": True,
        "parquet.bloom.filter.expected.ndv#dnum": rows_per_group,
    }
    return VersionedFolder(table_root).publish_parquet(table, sort_within=["row_key"], options=options), quarantine


def published_calls(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest call table published by :func:`run_call_records_index_job`.

    The query building blocks (:func:`calls_in_period`, :func:`calls_by_type`, key lookups and
    scans) take it in place of an index built from raw rows; it is clustered by ``row_key``, so
    key filters reach the Parquet scan and skip row groups.
    """
    table = VersionedFolder(table_root).read_parquet(spark)
    if table is None:
        raise FileNotFoundError(f"no published call table under {table_root}")
    return table


def call_key_lookup_query(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Calls with the given row keys.

    Without ``keys``, the keys are every call of one subscriber dated in June 2018 plus a key
    that does not exist, expressed as a predicate on the table itself.
    """
    table = calls(spark, data_dir)
    if keys is not None:
        found = K.get_rows(table, keys)
    else:
        wanted = (
            (F.col("phone") == LOOKUP_PHONE) & F.col("date").startswith(LOOKUP_DATE_PREFIX)
        ) | F.col("row_key").isin(LOOKUP_EXTRA_KEYS)
        found = table.where(wanted)
    return found.select("row_key", "dnum", "length", "type", "date")


def scan_start_key(phone: str = DEFAULT_PHONE, date: str = SCAN_START_DATE, zone: str = "UTC") -> str:
    """The row key of ``phone`` at a lenient date: where a newest-first scan from that time starts."""
    return f"{phone}_{REVERSED_TIME_BASE - lenient_epoch_millis(date, zone)}"


def calls_scan_from_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call from the start key to the end of the table, in key order."""
    start = scan_start_key()
    return K.scan_from(index_calls(raw_calls(spark, data_dir), in_key_order=True), start).select("row_key", "phone", "dnum", "length", "type", "date").orderBy("row_key")


def calls_in_period(table: DataFrame, phone: str, start: str, end: str) -> DataFrame:
    """One subscriber's calls with ``start <= ts < end``, both in UTC, newest first."""
    first, last = (F.timestamp_seconds(F.lit(epoch_seconds(time))) for time in (start, end))
    return table.where((F.col("phone") == phone) & (F.col("ts") >= first) & (F.col("ts") < last)).orderBy(F.col("ts").desc())


def subscriber_calls_in_period_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One subscriber's calls in March 2018, newest first."""
    return calls_in_period(calls(spark, data_dir), DEFAULT_PHONE, PERIOD_START, PERIOD_END).select(
        "row_key", "phone", "dnum", "length", "type", "date", "ts"
    )


def calls_by_type(table: DataFrame, call_type: str, phone: str | None = None) -> DataFrame:
    """Calls of one direction, a call without a type passing; optionally of one subscriber."""
    out = K.filter_all(table, [K.equals_or_absent("type", call_type)])
    if phone is not None:
        out = K.scan_prefix(out, f"{phone}_")
    return out.select("row_key", "phone", "dnum", "length", "type", "date")


def outgoing_calls_all_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's outgoing calls (type ``0`` or absent)."""
    return calls_by_type(calls(spark, data_dir), "0")


def subscriber_outgoing_calls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One subscriber's outgoing calls."""
    return calls_by_type(calls(spark, data_dir), "0", DEFAULT_PHONE)


def call_key_collisions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys that several distinct call records map to, with the write the index keeps."""
    distinct_rows = keyed_calls(raw_calls(spark, data_dir)).distinct()
    best = F.max(F.struct("ingested_at", "dnum", "length", "type", "date")).alias("_w")
    return (
        distinct_rows.groupBy("row_key")
        .agg(F.first("phone").alias("phone"), F.count(F.lit(1)).alias("versions"), best)
        .where(F.col("versions") >= 2)
        .select("row_key", "phone", "versions", F.col("_w.ingested_at").alias("kept_ingested_at"))
    )


def rows_to_cells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed calls as keyed cells, one per present field, versioned by ingestion time."""
    return K.rows_to_cells(calls(spark, data_dir), "cf", CALL_FIELDS, F.unix_millis(F.col("ingested_at")))


def report_line(columns: list[str]) -> Column:
    """Comma-joined report line; an absent value is written ``null``, nothing is quoted."""
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("null")) for c in columns])


def call_report_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comma-separated report line per call."""
    return calls(spark, data_dir).select(
        "row_key", report_line(["row_key", "phone", "dnum", "length", "type", "date"]).alias("line")
    )


def run_call_report_export_job(spark: SparkSession, data_dir: str, output_root: str) -> str:
    """Publish the call report as text lines in row key order."""
    lines = call_report_export_query(spark, data_dir).orderBy("row_key").select(F.col("line").alias("value"))
    return VersionedFolder(output_root).publish_text(lines)


def subscriber_call_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: calls, directions, total duration, first and last call, distinct contacts."""
    return calls(spark, data_dir).groupBy("phone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("type") == "0", 1)).alias("outgoing"),
        F.count(F.when(F.col("type") == "1", 1)).alias("incoming"),
        F.coalesce(F.sum(digits_length(F.col("length"))), F.lit(0)).cast("bigint").alias("total_length"),
        F.min("ts").alias("first_call"),
        F.max("ts").alias("last_call"),
        F.count_distinct("dnum").alias("contacts"),
    )


def subscriber_monthly_calls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and total duration per subscriber per calendar month (UTC)."""
    month = F.trunc(utc_date(F.col("ts")), "month")
    return calls(spark, data_dir).groupBy("phone", month.alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("type") == "0", 1)).alias("outgoing"),
        F.coalesce(F.sum(digits_length(F.col("length"))), F.lit(0)).cast("bigint").alias("total_length"),
    )


def subscriber_top_contacts_query(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each subscriber's ``k`` most frequent other parties."""
    pairs = calls(spark, data_dir).where(F.col("dnum").isNotNull()).groupBy("phone", "dnum").agg(F.count(F.lit(1)).alias("calls"))
    ranked = top_k_per_group(pairs, ["phone"], [F.col("calls").desc(), F.col("dnum").asc()], k)
    return ranked.select("phone", F.col("rank").cast("int"), "dnum", "calls")


def mutual_callers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of subscribers that appear as the other party in each other's calls.

    Directed call counts are aggregated first; each pair is then keyed by its ordered ends, so
    one more aggregation brings both directions together without a self-join.
    """
    directed = (
        calls(spark, data_dir)
        .where(F.col("dnum").isNotNull() & (F.col("dnum") != F.col("phone")))
        .groupBy("phone", "dnum")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = F.least("phone", "dnum")
    b = F.greatest("phone", "dnum")
    return (
        directed.groupBy(a.alias("phone_a"), b.alias("phone_b"))
        .agg(
            F.sum(F.when(F.col("phone") < F.col("dnum"), F.col("n"))).alias("calls_ab"),
            F.sum(F.when(F.col("phone") > F.col("dnum"), F.col("n"))).alias("calls_ba"),
        )
        .where(F.col("calls_ab").isNotNull() & F.col("calls_ba").isNotNull())
    )


def hourly_call_volume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call counts and mean duration by UTC hour of day and direction."""
    return calls(spark, data_dir).groupBy(utc_hour(F.col("ts")).alias("hour"), "type").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg(digits_length(F.col("length"))).alias("avg_length"),
    )


def approx_distinct_contacts_query(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """One pass: a HyperLogLog estimate (0.81% standard error) of each subscriber's distinct other parties."""
    return (
        calls(spark, data_dir)
        .where(F.col("dnum").isNotNull())
        .groupBy("phone")
        .agg(approx_distinct("dnum", lg_k).alias("contacts_est"))
    )


def approx_call_length_quantiles_query(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per subscriber (rank error 1/accuracy)."""
    lengths = calls(spark, data_dir).select("phone", digits_length(F.col("length")).alias("len")).where(F.col("len").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("phone").agg(q.alias("q")).select(
        "phone", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def call_records_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of data problem in the raw call records (zero counts included)."""
    raw = raw_calls(spark, data_dir)
    date = F.col("date")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    flags = raw.agg(
        n(date.isNull()).alias("missing_date"),
        n(date.isNotNull() & ~is_date_text(date)).alias("bad_date"),
        n(is_date_text(date) & ~is_calendar_time(date)).alias("lenient_date"),
        n(F.col("dnum").isNull()).alias("missing_dnum"),
        n(F.col("length").isNull()).alias("missing_length"),
        n(F.col("type").isNull()).alias("missing_type"),
        n(F.col("length").isNotNull() & ~is_ascii_digits(F.col("length"))).alias("bad_length"),
        n(F.col("type").isNotNull() & ~F.col("type").isin("0", "1")).alias("bad_type"),
    )
    repeats = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("exact_repeat")
    )
    collisions = (
        keyed_calls(raw).distinct().groupBy("row_key").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("key_collision"))
    )

    def issues(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "issue", "rows").select("issue", F.col("rows").cast("bigint"))

    return issues(flags).unionByName(issues(repeats)).unionByName(issues(collisions))


def call_graph_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers grouped into the connected groups of who calls whom (direction ignored)."""
    from wicker.operators.graph import connected_components
    from wicker.session import checkpoint_root

    # The links feed both the edge set and the vertex list; writing them once to the shared
    # checkpoint folder keeps the call index from being built twice.
    checkpoint_root(spark)
    links = (
        calls(spark, data_dir).where(F.col("dnum").isNotNull())
        .select(F.col("phone").alias("src"), F.col("dnum").alias("dst"))
        .distinct()
        .checkpoint(eager=True)
    )
    numbers = links.select(F.col("src").alias("name")).union(links.select(F.col("dst").alias("name"))).distinct()
    return connected_components(numbers, links).select(F.col("name").alias("number"), "component")
