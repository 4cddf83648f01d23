"""Questions about how a subscriber's calls follow each other, and lookups in the published call table.

One subscriber may hold a large share of all calls, so no window here runs over all calls of a
subscriber. Calls are worked on per day; a small table with one row per day carries over what the other
days of the subscriber contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicker.functions.dates import utc_date
from wicker.functions.fields import is_ascii_digits
from wicker.operators.intervals import overlapping_pairs
from wicker.operators.item_sets import ordered_patterns
from wicker.plans.calls import CALL_RECORDS_INDEX_SQL, calls, published_calls, run_call_records_index_job
from wicker.plans.traffic import TRAFFIC_TOTALS_SQL
from wicker.session import scratch_path, written
from wicker.sources.delimited import parse_flows, valid
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_lines, table_path

DAY_SECONDS = 86400
# Call dates have four-digit years, so a call of a million years outlasts every other call.
ENDLESS_SECONDS = 365 * DAY_SECONDS * 1_000_000

PEAK_CONCURRENT_CALLS_SQL = f"""
WITH c AS (
  SELECT phone, epoch(ts)::BIGINT AS t, CAST(length AS BIGINT) AS len FROM ({CALL_RECORDS_INDEX_SQL})
  WHERE regexp_full_match(length, '[0-9]+') AND CAST(length AS BIGINT) > 0
), steps AS (
  SELECT phone, t, sum(step) AS step
  FROM (SELECT phone, t, 1 AS step FROM c UNION ALL SELECT phone, t + len, -1 FROM c) GROUP BY phone, t
), going AS (SELECT phone, t, sum(step) OVER (PARTITION BY phone ORDER BY t) AS n FROM steps)
SELECT phone, max(n)::BIGINT AS peak_calls, make_timestamp(arg_min(t, (-n, t)) * 1000000) AS peak_start
FROM going GROUP BY phone
"""

RETURN_CALLS_SQL = f"""
WITH c AS (SELECT * FROM ({CALL_RECORDS_INDEX_SQL})),
     o AS (SELECT phone, dnum, ts AS returned_at FROM c WHERE type = '0')
SELECT i.row_key, i.phone, i.dnum, i.ts, min(o.returned_at) AS returned_at,
       (epoch(min(o.returned_at)) - epoch(i.ts))::BIGINT AS wait_seconds
FROM c i LEFT JOIN o ON o.phone = i.phone AND o.dnum = i.dnum AND o.returned_at > i.ts
WHERE i.type = '1' AND i.dnum IS NOT NULL
GROUP BY i.row_key, i.phone, i.dnum, i.ts
"""

OVERLAPPING_CALLS_SQL = f"""
WITH c AS (
  SELECT phone, dnum, epoch(ts)::BIGINT AS t, epoch(ts)::BIGINT + coalesce(TRY_CAST(length AS INTEGER), {ENDLESS_SECONDS}) AS e
  FROM ({CALL_RECORDS_INDEX_SQL}) WHERE dnum IS NOT NULL AND regexp_full_match(length, '[0-9]*[1-9][0-9]*')
)
SELECT a.phone AS phone_a, b.phone AS phone_b, a.dnum, count(*)::BIGINT AS overlaps,
       make_timestamp(min(greatest(a.t, b.t)) * 1000000) AS first_overlap
FROM c a JOIN c b ON a.dnum = b.dnum AND a.phone < b.phone AND a.t < b.e AND b.t < a.e
GROUP BY ALL
"""

LATEST_CALL_LOOKUP_SQL = f"""
SELECT phone, row_key, dnum, length, type, date, ts FROM ({CALL_RECORDS_INDEX_SQL})
WHERE phone IN (SELECT phone FROM ({TRAFFIC_TOTALS_SQL}))
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY ts DESC) = 1
"""


def timed_calls(table: DataFrame) -> DataFrame:
    """``(phone, dnum, start, end)`` in epoch seconds of calls whose length is a positive whole number."""
    length, start = F.col("length"), F.unix_seconds("ts")
    lasting = F.least(F.coalesce(length.try_cast("bigint"), F.lit(ENDLESS_SECONDS)), F.lit(ENDLESS_SECONDS))
    return table.where(is_ascii_digits(length) & length.rlike("[1-9]")).select(
        "phone", "dnum", start.alias("start"), (start + lasting).alias("end")
    )


def overlapping_calls(table: DataFrame) -> DataFrame:
    """``(phone_a, phone_b, dnum, overlaps, first_overlap)``: subscribers on the phone with one number at once.

    A call lasts from ``ts`` inclusive to ``ts`` plus its length exclusive; calls without a number or a positive
    length made of ASCII digits are left out. ``overlaps`` counts pairs of calls that overlap.
    """
    spans = written(timed_calls(table.where(F.col("dnum").isNotNull())), "timed_calls")
    return (
        overlapping_pairs(spans, "dnum", "phone")
        .groupBy("phone_a", "phone_b", "dnum")
        .agg(F.count(F.lit(1)).alias("overlaps"), F.timestamp_seconds(F.min("start")).alias("first_overlap"))
    )


def overlapping_calls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of subscribers who were on the phone with the same number at the same time, as in a conference."""
    return overlapping_calls(calls(spark, data_dir))


def peak_concurrent_calls(table: DataFrame) -> DataFrame:
    """``(phone, peak_calls, peak_start)``: the most calls going at once, and the first moment of it.

    A call lasts from ``ts`` inclusive to ``ts`` plus its length exclusive. Calls without a positive
    length made of ASCII digits are left out, and so are phones that have no other calls.
    """
    length = F.col("length")
    timed = table.where(is_ascii_digits(length) & length.rlike("[1-9]")).select(
        "phone", F.unix_seconds("ts").alias("t"), length.try_cast("bigint").alias("len")
    )
    ends = timed.where(F.col("len") < ENDLESS_SECONDS).select("phone", (F.col("t") + F.col("len")).alias("t"), F.lit(-1).alias("step"))
    steps = (
        timed.select("phone", "t", F.lit(1).alias("step")).unionByName(ends)
        .groupBy("phone", F.floor(F.col("t") / DAY_SECONDS).alias("day"), "t")
        .agg(F.sum("step").alias("step"))
    )
    earlier_days = Window.partitionBy("phone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("phone", "day").agg(F.sum("step").alias("step")).select(
        "phone", "day", F.coalesce(F.sum("step").over(earlier_days), F.lit(0)).alias("carried")
    )
    within_day = Window.partitionBy("phone", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    going = steps.withColumn("going", F.sum("step").over(within_day)).join(carried, ["phone", "day"])
    best = F.max(F.struct((F.col("going") + F.col("carried")).alias("n"), (-F.col("t")).alias("back"))).alias("best")
    return going.groupBy("phone").agg(best).select(
        "phone", F.col("best.n").alias("peak_calls"), F.timestamp_seconds(-F.col("best.back")).alias("peak_start")
    )


def peak_concurrent_calls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most calls each subscriber had going at once; many point to a shared or copied number."""
    return peak_concurrent_calls(calls(spark, data_dir))


def return_calls(table: DataFrame) -> DataFrame:
    """Every incoming call of a known number with the subscriber's next call back to it, if any."""
    known = table.where(F.col("dnum").isNotNull() & F.col("type").isin("0", "1")).select(
        "row_key", "phone", "dnum", "type", "ts", F.to_date("ts").alias("day"),
        F.when(F.col("type") == "0", F.col("ts")).alias("out_ts"),
    )
    pair = ["phone", "dnum"]
    later_days = Window.partitionBy(*pair).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy(*pair, "day").agg(F.min("out_ts").alias("first_out")).select(
        *pair, "day", F.last("first_out", ignorenulls=True).over(later_days).alias("next_day_out")
    )
    # Latest first, so that the last outgoing call seen is the next one in time.
    later_that_day = Window.partitionBy(*pair, "day").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    answered = (
        known.withColumn("same_day_out", F.last("out_ts", ignorenulls=True).over(later_that_day))
        .where(F.col("type") == "1")
        .join(carried, [*pair, "day"])
        .withColumn("returned_at", F.coalesce("same_day_out", "next_day_out"))
    )
    wait = F.unix_seconds("returned_at") - F.unix_seconds("ts")
    return answered.select("row_key", "phone", "dnum", "ts", "returned_at", wait.alias("wait_seconds"))


def return_calls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every incoming call, when the subscriber next called that number back."""
    return return_calls(calls(spark, data_dir))


def call_sequences(table: DataFrame, min_days: int = 10) -> DataFrame:
    """``(phone, contacts, n_contacts, days)``: numbers that a subscriber keeps calling in one order on the same day.

    Only outgoing calls to numbers made of ASCII digits count. Days are those of UTC.
    """
    outgoing = table.where((F.col("type") == "0") & is_ascii_digits(F.col("dnum")))
    outgoing = outgoing.select("phone", "dnum", "ts", utc_date(F.col("ts")).alias("day"))
    found = ordered_patterns(outgoing, "phone", "day", "dnum", "ts", min_days)
    return found.select(
        "phone", F.array_join("items", ",").alias("contacts"), F.size("items").alias("n_contacts"), F.col("groups").alias("days")
    )


def call_sequence_patterns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which contacts a subscriber keeps calling one after another on the same day."""
    return call_sequences(calls(spark, data_dir))


def latest_calls(table: DataFrame, phones: DataFrame) -> DataFrame:
    """The newest call of each phone in ``phones`` (any number of rows); phones without calls drop out."""
    newest = F.max(F.struct("ts", "row_key", "dnum", "length", "type", "date")).alias("c")
    wanted = table.join(phones.select("phone").distinct(), "phone", "left_semi")
    return wanted.groupBy("phone").agg(newest).select("phone", "c.row_key", "c.dnum", "c.length", "c.type", "c.date", "c.ts")


def flow_phones(spark: SparkSession, flows_path: str) -> DataFrame:
    """Phones of the valid lines of traffic files."""
    return valid(parse_flows(read_lines(spark, flows_path))).select("phone")


def run_latest_call_lookup_job(spark: SparkSession, table_root: str, flows_path: str, output_root: str) -> str:
    """Publish the newest call of every phone in the traffic files, read from the published call table."""
    found = latest_calls(published_calls(spark, table_root), flow_phones(spark, flows_path))
    return VersionedFolder(output_root).publish_parquet(found)


def latest_call_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the call table, then look up the newest call of every phone in the traffic files."""
    root = scratch_path(spark, "latest_call_lookup")
    run_call_records_index_job(spark, table_path(data_dir, "call_records"), f"{root}/calls", f"{root}/quarantine")
    return spark.read.parquet(
        run_latest_call_lookup_job(spark, f"{root}/calls", table_path(data_dir, "flow_lines"), f"{root}/latest")
    )
