"""Per-phone usage profile on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import rows
from wicker.plans import usage


def test_phones_on_one_side_read_as_zero(spark, scratch):
    root = os.path.join(scratch, "tables")
    # Flow lines and call records made up for the test; 158...3 has traffic only, 158...4 calls only.
    flows = ["15800000001 10 20", "15800000001 1 2", "15800000003 5 5", "15800000004 x 1"]
    spark.createDataFrame([("f", i, v) for i, v in enumerate(flows)], "path string, byte_offset bigint, value string") \
        .write.parquet(os.path.join(root, "flow_lines.parquet"))
    at = dt.datetime(2019, 1, 1)
    calls = [
        ("15800000001", "17700000001", "30", "0", "20180301120000", at),
        ("15800000001", "17700000002", "12s", "1", "20180301130000", at),
        ("15800000001", "17700000002", "12s", "1", "20180301130000", at),
        ("15800000004", None, "7", " 0", "20180302120000", at),
        ("15800000005", "17700000001", "9", "0", "bad", at),
    ]
    spark.createDataFrame(calls, "phone string, dnum string, length string, type string, date string, ingested_at timestamp") \
        .write.parquet(os.path.join(root, "call_records.parquet"))
    assert rows(usage.subscriber_usage_profile_query(spark, root)) == [
        ("15800000001", 11, 22, 33, 2, 1, 1, 30),
        ("15800000003", 5, 5, 10, 0, 0, 0, 0),
        ("15800000004", 0, 0, 0, 1, 0, 0, 7),
    ]
