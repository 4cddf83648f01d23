"""Keyed sparse tables.

A keyed table is held in *cell form*: ``row_key, family, qualifier, value, version``, unique on
the first three columns, keys ordered as UTF-8 bytes (Spark's string order). Only the newest
version of a cell is kept. *Row form* presents chosen cells of one row as nullable columns.

Every merge below is one aggregation over the union of its inputs, picking per cell the greatest
``(version, source priority, value)`` struct. Aggregating a struct maximum is partial on the map
side, so a cell rewritten many times costs one record per partition in the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL + ["value", "version"]


def latest_cells(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep, per cell, the row of greatest version and then greatest value."""
    keys = keys or CELL
    best = F.max(F.struct("version", "value")).alias("_best")
    return cells.groupBy(*keys).agg(best).select(*keys, "_best.value", "_best.version")


def stored_table(kv_cells: DataFrame, table: str) -> DataFrame:
    """The stored cells of one table: ``tbl`` filtered at the scan, newest version per cell."""
    return latest_cells(kv_cells.where(F.col("tbl") == table).select(*CELL_COLUMNS))


def upsert_cells(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert or replace the cells named by ``changes``; all other cells stay.

    Per cell the greatest version wins, then an incoming cell over a stored one, then the
    greatest value. Applying the same changes twice gives the same table.
    """
    both = cells.select(*CELL_COLUMNS, F.lit(0).alias("_incoming")).unionByName(
        changes.select(*CELL_COLUMNS, F.lit(1).alias("_incoming"))
    )
    best = F.max(F.struct("version", "_incoming", "value")).alias("_best")
    return both.groupBy(*CELL).agg(best).select(*CELL, "_best.value", "_best.version")


def logged_puts(log: DataFrame) -> DataFrame:
    """The puts of a mutation log that name a whole cell: family, qualifier and value present.

    A put lacking any of them does not describe a cell of the table, so it changes nothing.
    """
    return log.where(
        (F.col("op") == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull() & F.col("value").isNotNull()
    )


def delete_columns(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove the cells named by ``targets`` (row_key, family, qualifier), whatever their version."""
    return cells.join(targets.select(*CELL).distinct(), CELL, "left_anti")


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every cell of the rows named by ``keys`` (row_key)."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def select_family(cells: DataFrame, family: str) -> DataFrame:
    """Every cell of one family."""
    return cells.where(F.col("family") == family)


def select_columns(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """Only the named columns; rows holding none of them drop out."""
    return cells.where((F.col("family") == family) & F.col("qualifier").isin(qualifiers))


def latest_rows(cells: DataFrame, columns: dict[str, tuple[str, str]], extra_keys: list[str] | None = None) -> DataFrame:
    """Row form straight from raw (possibly multi-version) cells in a single aggregation.

    ``columns`` maps an output name to ``(family, qualifier)``. Every row key with any cell gives
    one row; an absent cell is null. For each column the newest version, then the greatest value,
    is taken, which equals deduplicating the cells first and pivoting afterwards.
    """
    keys = (extra_keys or []) + ["row_key"]
    aggs = [
        F.max(
            F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.struct("version", "value"))
        ).alias(name)
        for name, (fam, qual) in columns.items()
    ]
    return cells.groupBy(*keys).agg(*aggs).select(*keys, *[F.col(f"{name}.value").alias(name) for name in columns])


def cells_to_rows(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Row form of deduplicated cells (see :func:`latest_rows`)."""
    return latest_rows(cells, columns)


def rows_to_cells(rows: DataFrame, family: str, fields: list[str], version: Column) -> DataFrame:
    """Cell form: one cell per present (non-null) field of each row."""
    stacked = rows.select(
        "row_key",
        version.cast("bigint").alias("version"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("qualifier"), F.col(f).cast("string").alias("value")) for f in fields])
        ).alias("_cell"),
    )
    return stacked.where(F.col("_cell.value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "_cell.qualifier", "_cell.value", "version"
    )


def scan_from(df: DataFrame, start: str) -> DataFrame:
    """Keys from ``start`` (inclusive) to the end of the table, in byte order."""
    return df.where(F.col("row_key") >= start)


def scan_range(df: DataFrame, start: str, stop: str) -> DataFrame:
    """Keys in the half-open byte range ``[start, stop)``."""
    return df.where((F.col("row_key") >= start) & (F.col("row_key") < stop))


def scan_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Keys beginning with ``prefix``."""
    return df.where(F.col("row_key").startswith(prefix))


def get_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with exactly these keys; a key asked for twice still gives one row."""
    return df.where(F.col("row_key").isin(sorted(set(keys))))


def lookup_rows(cells: DataFrame, keys: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Chosen columns of the rows whose ``row_key`` is in ``keys``, a table of any size, repeats included.

    ``columns`` maps an output name to ``(family, qualifier)``. Unknown keys and rows holding none of the
    columns give no row.
    """
    chosen = reduce(or_, [(F.col("family") == f) & (F.col("qualifier") == q) for f, q in columns.values()])
    rows = latest_rows(cells.where(chosen), columns)
    return rows.join(keys.select("row_key").distinct(), "row_key", "left_semi")


def cell_history(cells: DataFrame) -> DataFrame:
    """Every stored version of each cell: ``nth`` is 1 for the newest, ``replaced_value`` is the one before."""
    versions = cells.groupBy(*CELL, "version").agg(F.max("value").alias("value"))
    newest = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    return versions.select(
        *CELL, "version", F.row_number().over(newest).alias("nth"), "value", F.lead("value").over(newest).alias("replaced_value")
    )


def equals_or_absent(column: str, value: str) -> Column:
    """Value filter of a sparse table: the column equals ``value`` or the row lacks it."""
    return F.col(column).isNull() | (F.col(column) == value)


def equals_required(column: str, value: str) -> Column:
    """The column is present and equals ``value``."""
    return F.col(column).isNotNull() & (F.col(column) == value)


def filter_all(rows: DataFrame, predicates: list[Column]) -> DataFrame:
    """Rows passing every predicate."""
    return rows.where(reduce(and_, predicates))


def filter_any(rows: DataFrame, predicates: list[Column]) -> DataFrame:
    """Rows passing at least one predicate."""
    return rows.where(reduce(or_, predicates))


def apply_change_log(cells: DataFrame, changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bring cells up to date with a log of puts and deletes, versions deciding.

    ``cells`` has ``keys + CELL_COLUMNS``; ``changes`` has ``keys``, ``op`` (``put`` or
    ``delete``), ``row_key``, ``family``, ``qualifier``, ``value`` and ``version``. A delete with a
    qualifier masks that cell at versions up to its own; a delete without family and qualifier
    masks its whole row the same way. Puts lacking a family, qualifier or value are skipped (see
    :func:`logged_puts`). A cell takes the unmasked candidate of greatest version,
    then a put over a stored cell, then the greatest value.

    If the best candidate of a cell is masked, every other candidate (all of lower or equal
    version) is masked too, so it is enough to compare the best candidate with the newest delete.
    Cell candidates and column deletes are combined in one aggregation; row deletes are reduced
    to one version per row before a join on the row key.
    """
    keys = keys or []
    cell_keys = keys + CELL
    candidates = cells.select(
        *cell_keys,
        F.struct("version", F.lit(0).alias("put"), "value").alias("_cand"),
        F.lit(None).cast("bigint").alias("_del"),
    )
    log = changes.select(*keys, "op", *CELL, "value", "version")
    puts = logged_puts(log).select(
        *cell_keys,
        F.struct("version", F.lit(1).alias("put"), "value").alias("_cand"),
        F.lit(None).cast("bigint").alias("_del"),
    )
    column_deletes = log.where((F.col("op") == "delete") & F.col("qualifier").isNotNull()).select(
        *cell_keys, F.lit(None).cast("struct<version:bigint,put:int,value:string>").alias("_cand"), F.col("version").alias("_del")
    )
    per_cell = (
        candidates.unionByName(puts)
        .unionByName(column_deletes)
        .groupBy(*cell_keys)
        .agg(F.max("_cand").alias("_best"), F.max("_del").alias("_col_del"))
        .where(F.col("_best").isNotNull())
    )
    row_deletes = (
        log.where((F.col("op") == "delete") & F.col("family").isNull() & F.col("qualifier").isNull())
        .groupBy(*keys, "row_key")
        .agg(F.max("version").alias("_row_del"))
    )
    mask = F.greatest(F.col("_col_del"), F.col("_row_del"))
    return (
        per_cell.join(row_deletes, keys + ["row_key"], "left")
        .where(mask.isNull() | (F.col("_best.version") > mask))
        .select(*cell_keys, F.col("_best.value").alias("value"), F.col("_best.version").alias("version"))
    )


def table_diff(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Cell-by-cell comparison of two tables, versions ignored.

    One row per cell held by either table unless both hold it with equal value; ``status`` is
    ``only_<left>``, ``only_<right>`` or ``changed``. A full outer join on the cell key.
    """
    l = left.select(*CELL, F.col("value").alias(f"{left_name}_value"))
    r = right.select(*CELL, F.col("value").alias(f"{right_name}_value"))
    lv, rv = F.col(f"{left_name}_value"), F.col(f"{right_name}_value")
    status = F.when(rv.isNull(), F.lit(f"only_{left_name}")).when(lv.isNull(), F.lit(f"only_{right_name}")).otherwise(F.lit("changed"))
    return (
        l.join(r, CELL, "full_outer")
        .where(lv.isNull() | rv.isNull() | (lv != rv))
        .select(*CELL, status.alias("status"), lv, rv)
    )
