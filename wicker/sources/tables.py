"""Reading the input tables.

Line tables (``text_lines``, ``flow_lines``, ...) hold one row per line of a text file with
``path``, ``byte_offset`` and ``value``. Jobs also accept a folder of plain text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.sources.text_folder import read_text_folder

LINE_SCHEMA = "path string, byte_offset bigint, value string"


def table_path(data_dir: str, name: str) -> str:
    """Location of the table ``name`` in a folder of one-Parquet-file-per-table inputs."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str, fmt: str = "auto", offsets: bool = True) -> DataFrame:
    """Read lines as ``(path, byte_offset, value)``.

    ``fmt`` is ``parquet`` for a line table, ``text`` for a file or folder of text files, or
    ``auto`` to choose by the ``.parquet`` suffix. Offsets in text files take a shuffle of the lines; jobs that
    don't report where a line stands leave them null with ``offsets=False``.
    """
    if fmt == "auto":
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        return spark.read.parquet(path).select("path", "byte_offset", "value")
    if offsets:
        return read_text_folder(spark, path)
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(None).cast("bigint").alias("byte_offset"),
        F.col("value"),
    )


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    The streaming file source needs a folder or a glob. A single Parquet file is turned into a
    glob that matches only itself.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path
