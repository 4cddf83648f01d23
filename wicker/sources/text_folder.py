"""Lines of text files with exact byte offsets.

Spark reads a large file in splits, in order within each. A line's offset is the width of all earlier lines
of its split plus the widths of the file's earlier splits, so no task sees more than one split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicker.sources.store import VersionedFolder

BYTE_ORDER_MARK = "\ufeff"


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """``(path, byte_offset, value)`` of every line of a text file or of all files below a folder.

    A line ends at a line feed, a carriage return or both together. Empty lines count; nothing follows a
    file's last line end. The text between two line feeds must fit in one row.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"), F.monotonically_increasing_id().alias("line"), "value",
    )
    # A carriage return just before the line feed belongs to the same line end.
    both = F.col("value").endswith("\r").cast("int")
    parts = F.split(F.regexp_replace("value", r"\r\z", ""), "\r", -1)
    pieces = lines.select(
        "path", "split", "file_size", "line", both.alias("both"), F.size(parts).alias("parts"), F.posexplode(parts).alias("part", "value")
    )
    last = F.col("part") == F.col("parts") - 1
    sized = pieces.withColumn("width", F.octet_length("value") + 1 + F.when(last, F.col("both")).otherwise(0))
    splits = sized.groupBy("path", "split", "file_size").agg(F.sum("width").alias("width"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    starts = splits.select(
        "path", "split", F.coalesce(F.sum("width").over(earlier), F.lit(0)).alias("start"),
        # Spark skips a byte order mark, which leaves the file three bytes longer than its lines.
        (F.col("file_size") - F.sum("width").over(whole) >= 2).alias("marked"),
    )
    before = Window.partitionBy("path", "split").orderBy("line", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("width").over(before), F.lit(0))).join(starts, ["path", "split"])
    at = F.col("start") + F.col("before")
    return placed.select(
        "path", F.when(F.col("marked") & (at > 0), at + 3).otherwise(at).alias("byte_offset"),
        F.when(F.col("marked") & (at == 0), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value")).alias("value"),
    )


def run_text_folder_read_job(spark: SparkSession, input_path: str, output_root: str) -> str:
    """Publish the lines of a folder of text files as a line table."""
    return VersionedFolder(output_root).publish_parquet(read_text_folder(spark, input_path))
