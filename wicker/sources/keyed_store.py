"""Keyed tables stored as versioned Parquet folders.

A table version is written range-partitioned by ``row_key`` and sorted by the cell key inside
each file, so Parquet min/max statistics let key lookups, range and prefix scans skip most row
groups. Publishing a version is atomic (see :mod:`wicker.sources.store`).

A change to few rows rewrites few files: the new version holds those whose key ranges it touches, and a list
under ``carried/`` names the files of earlier versions that stay as they are. The list is complete before the
version becomes visible, so readers see the old table or the new one.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wicker._worker import ship_by_value
from wicker.operators.keyed import CELL, CELL_COLUMNS, stored_table
from wicker.sources.store import VersionedFolder, exists

ship_by_value(__name__)

EMPTY_CELLS = "row_key string, family string, qualifier string, value string, version bigint"


class KeyRange(NamedTuple):
    """A file of a table and the least and greatest row key in it."""

    low: str
    high: str
    path: str


def _places(keys: pd.Series, ranges: list[KeyRange]) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the sorted ranges that hold each key; a key between two ranges goes to the lower one."""
    first = np.searchsorted(np.array([r.high for r in ranges], object), keys.to_numpy(object), "left")
    last = np.searchsorted(np.array([r.low for r in ranges], object), keys.to_numpy(object), "right") - 1
    last = np.maximum(last, 0)
    return np.minimum(first, last), last


class KeyedTable:
    """One keyed table in cell form under ``root``."""

    def __init__(self, root: str, partition_by: list[str] | None = None):
        self.folder = VersionedFolder(root)
        self.partition_by = partition_by or []

    def read(self, spark: SparkSession, seed: DataFrame | None = None) -> DataFrame:
        """The current version, or ``seed`` (else an empty table) when none is published yet."""
        # A partitioned table without cells has no file to take a schema from.
        schema = ", ".join([f"{c} string" for c in self.partition_by] + [EMPTY_CELLS])
        current = self.folder.current_path(spark)
        if current is not None and not self.partition_by:
            carried = [r.path for r in self._carried(spark, current)]
            return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(current, *carried)
        if current is not None:
            return spark.read.schema(schema).parquet(current)
        if seed is not None:
            return seed
        return spark.createDataFrame([], schema)

    def recreate(self, spark: SparkSession) -> str:
        """Publish an empty version: the table exists and holds no cells, ready for a load.

        Earlier versions stay on disk untouched; readers move to the empty version atomically.
        """
        schema = ", ".join([f"{c} string" for c in self.partition_by] + [EMPTY_CELLS])
        return self.publish(spark.createDataFrame([], schema))

    def publish(self, cells: DataFrame) -> str:
        """Write ``cells`` as the next version, clustered by key; returns its path."""
        keys = self.partition_by + CELL
        clustered = cells.select(*self.partition_by, *CELL_COLUMNS).repartitionByRange(*keys).sortWithinPartitions(*keys)
        spark = cells.sparkSession
        path = self.folder.next_path(spark, self.folder.root, f"{self.folder.root}/carried")
        writer = clustered.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path

    def _list_path(self, version: str) -> str:
        return f"{self.folder.root}/carried/{version.rsplit('/', 1)[1]}"

    def _carried(self, spark: SparkSession, version: str) -> list[KeyRange]:
        """Files of earlier versions that belong to ``version``."""
        path = self._list_path(version)
        return [KeyRange(*json.loads(row["value"])) for row in spark.read.text(path).collect()] if exists(spark, path) else []

    def ranges(self, spark: SparkSession) -> list[KeyRange]:
        """All files of the current version with their key ranges, in key order.

        Only files that this version wrote are looked into; there is one entry per file.
        """
        current = self.folder.current_path(spark)
        if current is None:
            return []
        own = spark.read.schema(EMPTY_CELLS).option("recursiveFileLookup", True).parquet(current)
        own = own.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"))
        found = [KeyRange(row["low"], row["high"], row["path"]) for row in own.collect()]
        return sorted(found + self._carried(spark, current))

    def update(self, keys: DataFrame, merge: Callable[[DataFrame], DataFrame], seed: DataFrame | None = None) -> str:
        """Change some rows and publish the result, rewriting only the files that may hold them.

        ``merge`` takes the cells of these files and returns what they become; it may add, change and remove
        cells of the rows that ``keys`` names (``row_key``) and must leave all others as they are. Without keys
        the current version stays. Tables that are partitioned by further columns are published as a whole.
        """
        spark = keys.sparkSession
        ranges = self.ranges(spark)
        if not ranges or self.partition_by:
            return self.publish(merge(self.read(spark, seed)))

        @pandas_udf("first int, last int")
        def places(values: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(dict(zip(("first", "last"), _places(values, ranges))))

        named = keys.select("row_key").where(F.col("row_key").isNotNull())
        spans = named.select(places("row_key").alias("p")).select("p.*").distinct().collect()
        touched = {k for row in spans for k in range(row["first"], row["last"] + 1)}
        if not touched:
            return self.folder.current_path(spark)
        path = self.folder.next_path(spark, self.folder.root, f"{self.folder.root}/carried")
        kept = [(json.dumps(r),) for k, r in enumerate(ranges) if k not in touched]
        spark.createDataFrame(kept, "value string").coalesce(1).write.mode("errorifexists").text(self._list_path(path))
        old = spark.read.schema(EMPTY_CELLS).parquet(*[ranges[k].path for k in sorted(touched)])
        # Each range keeps files of its own, so ranges never grow into those of files that stay.
        order = ["key_range", *CELL]
        new = merge(old).select(*CELL_COLUMNS, places("row_key")["first"].alias("key_range"))
        new = new.repartitionByRange(*order).sortWithinPartitions(*order)
        new.write.mode("errorifexists").partitionBy("key_range").parquet(path)
        return path


def seed_from_cells(kv_cells: DataFrame, table: str) -> DataFrame:
    """A table's stored cells taken from a multi-table cell dump (``tbl`` column)."""
    return stored_table(kv_cells, table)
