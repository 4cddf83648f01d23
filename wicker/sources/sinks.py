"""Text sinks: ``key<TAB>value`` lines and labelled records, published as new folder versions.

Both sinks format rows with built-in expressions and write them with one distributed write; an
existing output is replaced by publishing a complete new version (see
:class:`wicker.sources.store.VersionedFolder`), never by deleting it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicker.sources.store import VersionedFolder


def key_value_lines(df: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """One ``value`` column of ``key<TAB>value`` lines, or the key alone when there is no value."""
    if value is None:
        return df.select(F.col(key).cast("string").alias("value"))
    return df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def write_key_value_text(df: DataFrame, output_root: str, key: str, value: str | None = None) -> str:
    """Publish ``key<TAB>value`` lines as the next version of ``output_root``; returns its path."""
    return VersionedFolder(output_root).publish_text(key_value_lines(df, key, value))


def labelled_record(template: str, columns: list[str]) -> Column:
    """A record such as ``Name{a=1, b=2}`` from a ``format_string`` template; absent values print ``null``."""
    return F.format_string(template, *[F.col(c) for c in columns])


def export_records(df: DataFrame, output_root: str, template: str, columns: list[str], key: str | None = None) -> str:
    """Publish one labelled record per row (``key<TAB>record`` when ``key`` is given)."""
    record = labelled_record(template, columns)
    line = F.concat_ws("\t", F.col(key).cast("string"), record) if key else record
    return VersionedFolder(output_root).publish_text(df.select(line.alias("value")))
