"""Jobs and queries over the keyed sparse tables in ``kv_cells`` and the change log.

The stored form of table ``T`` is the ``kv_cells`` rows with ``tbl = T``, keeping per cell the
greatest version, then the greatest value. Student rows present ``cf:name``, ``cf:age`` and
``info:note`` as the columns ``name``, ``age`` and ``note``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.functions.fields import is_ascii_digits
from wicker.operators import keyed as K
from wicker.operators.aggregates import column_average
from wicker.operators.ordering import with_position
from wicker.sources.delimited import parse_delimited, parse_people, rejected, valid
from wicker.sources.keyed_store import KeyedTable
from wicker.sources.sinks import write_key_value_text
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_lines, read_table

# Version stamped on cells loaded from people lines: 2019-01-01 00:00:00 UTC in epoch ms.
PEOPLE_LOAD_VERSION = 1546300800000

STUDENT_COLUMNS = {"name": ("cf", "name"), "age": ("cf", "age"), "note": ("info", "note")}
PEOPLE_QUALIFIERS = ["name", "age", "place"]
HUMAN_COLUMNS = {"name": ("cf", "name"), "age": ("cf", "age"), "place": ("cf", "place")}
LOOKUP_COLUMNS = {"name": ("cf", "name"), "age": ("cf", "age")}
DEFAULT_LOOKUP_KEYS = ["101", "102", "103", "0", "no-such-key"]
CHANGE_LOG_TABLES = ["student", "person", "human"]

# ---------------------------------------------------------------- check SQL: DuckDB statements of each query's result

_STORED = """
SELECT tbl, row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM kv_cells GROUP BY tbl, row_key, family, qualifier
"""

_STUDENT_ROWS = """
SELECT row_key,
  arg_max(value, (version, value)) FILTER (WHERE family = 'cf' AND qualifier = 'name') AS name,
  arg_max(value, (version, value)) FILTER (WHERE family = 'cf' AND qualifier = 'age') AS age,
  arg_max(value, (version, value)) FILTER (WHERE family = 'info' AND qualifier = 'note') AS note
FROM kv_cells WHERE tbl = 'student' GROUP BY row_key
"""

CELLS_TO_ROWS_SQL = _STUDENT_ROWS

KEYED_ROW_LOOKUP_SQL = f"SELECT * FROM ({_STUDENT_ROWS}) WHERE row_key IN ('101', '102', '103', '0', 'no-such-key')"

KEYED_FILTERED_SCAN_SQL = f"""
SELECT * FROM ({_STUDENT_ROWS})
WHERE (name IS NULL OR name = 'lisi') AND (age IS NULL OR age = '23')
"""

FILTER_EQUALS_REQUIRED_SQL = f"SELECT * FROM ({_STUDENT_ROWS}) WHERE age IS NOT NULL AND age = '23'"

KEYED_FILTER_ANY_SCAN_SQL = f"""
SELECT * FROM ({_STUDENT_ROWS})
WHERE (name IS NULL OR name = 'lisi') OR (age IS NULL OR age = '23')
"""

KEY_RANGE_SCAN_SQL = f"SELECT * FROM ({_STUDENT_ROWS}) WHERE row_key >= '101' AND row_key < '103'"

KEY_PREFIX_SCAN_SQL = f"SELECT * FROM ({_STUDENT_ROWS}) WHERE starts_with(row_key, '12')"

SELECT_COLUMNS_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM ({_STORED})
WHERE tbl = 'person' AND family = 'cf' AND qualifier = 'age'
"""

SELECT_FAMILY_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM ({_STORED}) WHERE tbl = 'student' AND family = 'cf'
"""

KEYED_TABLE_SORTED_SCAN_SQL = f"""
SELECT row_number() OVER (ORDER BY row_key, family, qualifier)::BIGINT AS position,
       row_key, family, qualifier, value, version
FROM ({_STORED}) WHERE tbl = 'student'
"""

AVERAGE_AGE_SQL = f"""
SELECT 'age' AS name, (sum(CAST(value AS HUGEINT)) / count(*))::DOUBLE AS average
FROM ({_STORED})
WHERE tbl = 'person' AND family = 'cf' AND qualifier = 'age' AND regexp_full_match(value, '-?[0-9]+')
GROUP BY 1
"""

_MERGE = """
SELECT row_key, family, qualifier, arg_max(value, (version, incoming, value)) AS value, max(version) AS version
FROM ({inputs}) GROUP BY row_key, family, qualifier
"""

_PEOPLE_CELLS = f"""
WITH parsed AS (
  SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM people_lines
), ok AS (SELECT p FROM parsed WHERE len(p) >= 2 AND p[1] <> '')
SELECT p[1] AS row_key, 'cf' AS family, 'name' AS qualifier, p[2] AS value, {PEOPLE_LOAD_VERSION}::BIGINT AS version FROM ok
UNION ALL
SELECT p[1], 'cf', 'age', p[3], {PEOPLE_LOAD_VERSION}::BIGINT FROM ok WHERE len(p) >= 3
UNION ALL
SELECT p[1], 'cf', 'place', p[4], {PEOPLE_LOAD_VERSION}::BIGINT FROM ok WHERE len(p) >= 4
"""

PEOPLE_TABLE_LOAD_SQL = _MERGE.format(
    inputs=f"""
    SELECT row_key, family, qualifier, value, version, 0 AS incoming FROM ({_STORED}) WHERE tbl = 'human'
    UNION ALL SELECT *, 1 AS incoming FROM ({_PEOPLE_CELLS})
    """
)

FAMILY_COPY_SQL = _MERGE.format(
    inputs=f"""
    SELECT row_key, family, qualifier, value, version, 0 AS incoming FROM ({_STORED}) WHERE tbl = 'new_student'
    UNION ALL
    SELECT row_key, family, qualifier, value, version, 1 AS incoming FROM ({_STORED})
    WHERE tbl = 'student' AND family = 'cf'
    """
)

CELL_PUTS_APPLY_SQL = _MERGE.format(
    inputs=f"""
    SELECT row_key, family, qualifier, value, version, 0 AS incoming FROM ({_STORED}) WHERE tbl = 'student'
    UNION ALL
    SELECT DISTINCT row_key, family, qualifier, value, version, 1 AS incoming FROM cell_changes
    WHERE tbl = 'student' AND op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL
    """
)

CELL_COLUMNS_DELETE_SQL = f"""
SELECT s.row_key, s.family, s.qualifier, s.value, s.version FROM ({_STORED}) s
WHERE s.tbl = 'student' AND NOT EXISTS (
  SELECT 1 FROM cell_changes c
  WHERE c.tbl = 'student' AND c.op = 'delete' AND c.qualifier IS NOT NULL
    AND c.row_key = s.row_key AND c.family = s.family AND c.qualifier = s.qualifier)
"""

CELL_ROWS_DELETE_SQL = f"""
SELECT s.row_key, s.family, s.qualifier, s.value, s.version FROM ({_STORED}) s
WHERE s.tbl = 'student' AND NOT EXISTS (
  SELECT 1 FROM cell_changes c
  WHERE c.tbl = 'student' AND c.op = 'delete' AND c.family IS NULL AND c.qualifier IS NULL
    AND c.row_key = s.row_key)
"""

CELL_CHANGE_LOG_APPLY_SQL = f"""
WITH changes AS (SELECT DISTINCT * FROM cell_changes WHERE tbl IN ('student', 'person', 'human')),
cand AS (
  SELECT tbl, row_key, family, qualifier, value, version, 0 AS put FROM ({_STORED})
  WHERE tbl IN ('student', 'person', 'human')
  UNION ALL
  SELECT tbl, row_key, family, qualifier, value, version, 1 FROM changes
  WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL
), col_del AS (
  SELECT tbl, row_key, family, qualifier, max(version) AS v FROM changes
  WHERE op = 'delete' AND qualifier IS NOT NULL GROUP BY ALL
), row_del AS (
  SELECT tbl, row_key, max(version) AS v FROM changes
  WHERE op = 'delete' AND family IS NULL AND qualifier IS NULL GROUP BY ALL
), live AS (
  SELECT c.* FROM cand c
  LEFT JOIN col_del d USING (tbl, row_key, family, qualifier)
  LEFT JOIN row_del r USING (tbl, row_key)
  WHERE c.version > coalesce(d.v, -9223372036854775808) AND c.version > coalesce(r.v, -9223372036854775808)
)
SELECT tbl, row_key, family, qualifier, arg_max(value, (version, put, value)) AS value, max(version) AS version
FROM live GROUP BY tbl, row_key, family, qualifier
"""

KEYED_TABLE_DIFF_SQL = f"""
WITH s AS (SELECT * FROM ({_STORED}) WHERE tbl = 'student'),
n AS (SELECT * FROM ({_STORED}) WHERE tbl = 'new_student')
SELECT coalesce(s.row_key, n.row_key) AS row_key, coalesce(s.family, n.family) AS family,
       coalesce(s.qualifier, n.qualifier) AS qualifier,
       CASE WHEN n.value IS NULL THEN 'only_student' WHEN s.value IS NULL THEN 'only_new' ELSE 'changed' END AS status,
       s.value AS student_value, n.value AS new_value
FROM s FULL OUTER JOIN n ON s.row_key = n.row_key AND s.family = n.family AND s.qualifier = n.qualifier
WHERE s.value IS NULL OR n.value IS NULL OR s.value <> n.value
"""

PEOPLE_BY_PLACE_SQL = f"""
WITH cells AS ({PEOPLE_TABLE_LOAD_SQL}),
r AS (
  SELECT row_key, any_value(value) FILTER (WHERE family = 'cf' AND qualifier = 'age') AS age,
         any_value(value) FILTER (WHERE family = 'cf' AND qualifier = 'place') AS place
  FROM cells GROUP BY row_key
)
SELECT place, count(*)::BIGINT AS people,
       count(*) FILTER (WHERE regexp_full_match(age, '[0-9]{{1,3}}'))::BIGINT AS with_age,
       avg(TRY_CAST(age AS INTEGER)) FILTER (WHERE regexp_full_match(age, '[0-9]{{1,3}}')) AS avg_age
FROM r WHERE place IS NOT NULL GROUP BY place
"""

# ---------------------------------------------------------------- library

KEYED_BATCH_LOOKUP_SQL = f"""
SELECT row_key, name, age FROM ({_STUDENT_ROWS})
WHERE (name IS NOT NULL OR age IS NOT NULL) AND row_key IN (SELECT row_key FROM cell_changes WHERE tbl = 'student')
"""

KEYED_TABLE_HISTORY_SQL = """
SELECT row_key, family, qualifier, version, (row_number() OVER newest)::INTEGER AS nth, value,
       lead(value) OVER newest AS replaced_value
FROM (SELECT DISTINCT * FROM kv_cells WHERE tbl = 'student')
WINDOW newest AS (PARTITION BY row_key, family, qualifier ORDER BY version DESC)
"""


def kv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_cells")


def stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stored cells of one table."""
    return K.stored_table(kv_cells(spark, data_dir), table)


def student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows ``row_key, name, age, note`` in one aggregation over the raw cells."""
    cells = kv_cells(spark, data_dir).where(F.col("tbl") == "student")
    return K.latest_rows(cells, STUDENT_COLUMNS)


def keyed_batch_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and age of the student rows that the mutation log mentions, whatever the log does to them."""
    keys = change_log(spark, data_dir).where(F.col("tbl") == "student")
    cells = kv_cells(spark, data_dir).where(F.col("tbl") == "student")
    return K.lookup_rows(cells, keys, LOOKUP_COLUMNS)


def keyed_table_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of each student cell, newest first, with the value it replaced."""
    return K.cell_history(kv_cells(spark, data_dir).where(F.col("tbl") == "student"))


def cells_to_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table as one row per key with a column per qualifier."""
    return student_rows(spark, data_dir)


def keyed_row_lookup_query(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Student rows with the given keys; the key predicate reaches the Parquet scan."""
    return K.get_rows(student_rows(spark, data_dir), DEFAULT_LOOKUP_KEYS if keys is None else keys)


def keyed_filtered_scan_query(spark: SparkSession, data_dir: str, name: str = "lisi", age: str = "23") -> DataFrame:
    """Student rows with name and age equal to the values, an absent column passing its filter."""
    return K.filter_all(student_rows(spark, data_dir), [K.equals_or_absent("name", name), K.equals_or_absent("age", age)])


def filter_equals_required_query(spark: SparkSession, data_dir: str, age: str = "23") -> DataFrame:
    """Student rows whose age is present and equal to the value."""
    return K.filter_all(student_rows(spark, data_dir), [K.equals_required("age", age)])


def keyed_filter_any_scan_query(spark: SparkSession, data_dir: str, name: str = "lisi", age: str = "23") -> DataFrame:
    """Student rows passing at least one of the two absent-passing value filters."""
    return K.filter_any(student_rows(spark, data_dir), [K.equals_or_absent("name", name), K.equals_or_absent("age", age)])


def key_range_scan_query(spark: SparkSession, data_dir: str, start: str = "101", stop: str = "103") -> DataFrame:
    """Student rows with keys in ``[start, stop)`` in byte order, in key order."""
    return K.scan_range(student_rows(spark, data_dir), start, stop).orderBy("row_key")


def key_prefix_scan_query(spark: SparkSession, data_dir: str, prefix: str = "12") -> DataFrame:
    """Student rows whose key starts with ``prefix``, in key order."""
    return K.scan_prefix(student_rows(spark, data_dir), prefix).orderBy("row_key")


def select_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the ``cf:age`` cells of the person table."""
    return K.select_columns(stored(spark, data_dir, "person"), "cf", ["age"])


def select_family_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``cf`` cell of the student table."""
    return K.select_family(stored(spark, data_dir, "student"), "cf")


def keyed_table_sorted_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student cell in key order, numbered by ``position``."""
    cells = stored(spark, data_dir, "student")
    numbered = with_position(cells, [F.col("row_key"), F.col("family"), F.col("qualifier")])
    return numbered.select("position", *K.CELL_COLUMNS)


def average_age(cells: DataFrame) -> DataFrame:
    """Mean of the integer ``cf:age`` cells; other values are skipped."""
    ages = K.select_columns(cells, "cf", ["age"])
    return column_average(ages, "value", "age")


def average_age_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean integer age of the person table (no row when no age qualifies)."""
    return average_age(stored(spark, data_dir, "person"))


def run_average_age_job(spark: SparkSession, cells: DataFrame, output_root: str) -> tuple[str, int]:
    """Publish an ``age<TAB>average`` line and return its path with the number of skipped ages."""
    ages = K.select_columns(cells, "cf", ["age"])
    skipped = ages.where(~F.col("value").rlike(r"^-?[0-9]+\z")).count()
    out = write_key_value_text(average_age(cells), output_root, "name", "average")
    return out, skipped


def delimited_cells(
    lines: DataFrame, qualifiers: list[str], separator: str = ",", family: str = "cf", version: int = PEOPLE_LOAD_VERSION
) -> DataFrame:
    """Cells of delimited lines: the first field is the row key, the next become ``family`` cells.

    Fields are assigned by position; a line needs a key and at least one more field, a short line
    gives fewer cells, and pieces beyond ``qualifiers`` are ignored.
    """
    fields = [("row_key", "string")] + [(q, "string") for q in qualifiers]
    rows = valid(parse_delimited(lines, separator, fields, required=2))
    return K.rows_to_cells(rows, family, qualifiers, F.lit(version))


def load_delimited_table(
    lines: DataFrame, stored: DataFrame, qualifiers: list[str], separator: str = ",", family: str = "cf",
    version: int = PEOPLE_LOAD_VERSION,
) -> DataFrame:
    """A keyed table after merging the cells of delimited lines into it (newest version wins)."""
    return K.upsert_cells(stored, delimited_cells(lines, qualifiers, separator, family, version))


def people_cells(lines: DataFrame, version: int = PEOPLE_LOAD_VERSION) -> DataFrame:
    """``cf:name``, ``cf:age`` and ``cf:place`` cells of the valid people lines, by position."""
    return delimited_cells(lines, PEOPLE_QUALIFIERS, version=version)


def people_table_load(lines: DataFrame, stored_human: DataFrame, version: int = PEOPLE_LOAD_VERSION) -> DataFrame:
    """The human table after merging the people lines into it."""
    return load_delimited_table(lines, stored_human, PEOPLE_QUALIFIERS, version=version)


def people_table_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored human table merged with the cells of ``people_lines``."""
    return people_table_load(read_table(spark, data_dir, "people_lines"), stored(spark, data_dir, "human"))


def run_people_table_load_job(
    spark: SparkSession, input_path: str, table_root: str, report_root: str, seed: DataFrame | None = None
) -> tuple[str, str]:
    """Load people lines into the versioned human table; report lines that give no cells."""
    lines = read_lines(spark, input_path)
    report = VersionedFolder(report_root).publish_parquet(rejected(parse_people(lines), "people_lines"))
    table = KeyedTable(table_root)
    return table.update(people_cells(lines), lambda cells: people_table_load(lines, cells), seed), report


def family_copy(source: DataFrame, target: DataFrame, family: str = "cf") -> DataFrame:
    """Merge one family of ``source`` into ``target``, keeping keys, values and versions."""
    return K.upsert_cells(target, K.select_family(source, family))


def family_copy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``new_student`` after copying every ``cf`` cell of ``student`` into it."""
    return family_copy(stored(spark, data_dir, "student"), stored(spark, data_dir, "new_student"))


def run_family_copy_job(
    spark: SparkSession, source_root: str, target_root: str, family: str = "cf",
    source_seed: DataFrame | None = None, target_seed: DataFrame | None = None,
) -> str:
    """Merge one family of the source table into the target table and publish the target's next version."""
    source = KeyedTable(source_root).read(spark, source_seed)
    target = KeyedTable(target_root)
    return target.publish(family_copy(source, target.read(spark, target_seed), family))


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mutation log. A redelivered change is an exact copy of the first delivery, and every
    merge applies changes with an idempotent maximum per cell, so copies need no separate pass."""
    return read_table(spark, data_dir, "cell_changes")


def apply_puts(cells: DataFrame, log: DataFrame, table: str) -> DataFrame:
    """``cells`` of ``table`` with the log's puts for it inserted or replacing the named cells."""
    return K.upsert_cells(cells, K.logged_puts(log.where(F.col("tbl") == table)))


def delete_logged_columns(cells: DataFrame, log: DataFrame, table: str) -> DataFrame:
    """``cells`` of ``table`` without the cells named by the log's column deletes, whatever the versions."""
    targets = log.where((F.col("tbl") == table) & (F.col("op") == "delete") & F.col("qualifier").isNotNull())
    return K.delete_columns(cells, targets)


def delete_logged_rows(cells: DataFrame, log: DataFrame, table: str) -> DataFrame:
    """``cells`` of ``table`` without the rows named by the log's whole-row deletes."""
    targets = log.where(
        (F.col("tbl") == table) & (F.col("op") == "delete") & F.col("family").isNull() & F.col("qualifier").isNull()
    )
    return K.delete_rows(cells, targets)


def cell_puts_apply_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table after applying the logged puts."""
    return apply_puts(stored(spark, data_dir, "student"), change_log(spark, data_dir), "student")


def cell_columns_delete_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table without the cells named by logged column deletes."""
    return delete_logged_columns(stored(spark, data_dir, "student"), change_log(spark, data_dir), "student")


def cell_rows_delete_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table without the rows named by logged row deletes."""
    return delete_logged_rows(stored(spark, data_dir, "student"), change_log(spark, data_dir), "student")


def _run_log_step(step, spark: SparkSession, log_path: str, table_root: str, table: str, seed: DataFrame | None) -> str:
    keyed = KeyedTable(table_root)
    log = spark.read.parquet(log_path)
    return keyed.update(log.where(F.col("tbl") == table), lambda cells: step(cells, log, table), seed)


def run_cell_puts_job(spark: SparkSession, log_path: str, table_root: str, table: str = "student", seed: DataFrame | None = None) -> str:
    """Apply the logged puts for ``table`` and publish its next version; a rerun changes nothing."""
    return _run_log_step(apply_puts, spark, log_path, table_root, table, seed)


def run_cell_columns_delete_job(
    spark: SparkSession, log_path: str, table_root: str, table: str = "student", seed: DataFrame | None = None
) -> str:
    """Remove the columns named by the logged column deletes and publish the next version."""
    return _run_log_step(delete_logged_columns, spark, log_path, table_root, table, seed)


def run_cell_rows_delete_job(
    spark: SparkSession, log_path: str, table_root: str, table: str = "student", seed: DataFrame | None = None
) -> str:
    """Remove the rows named by the logged row deletes and publish the next version."""
    return _run_log_step(delete_logged_rows, spark, log_path, table_root, table, seed)


def apply_log_to_tables(kv: DataFrame, log: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Stored cells of ``tables`` brought up to date with the whole log (``tbl`` kept)."""
    tables = tables or CHANGE_LOG_TABLES
    cells = kv.where(F.col("tbl").isin(tables)).select("tbl", *K.CELL_COLUMNS)
    return K.apply_change_log(cells, log.where(F.col("tbl").isin(tables)), keys=["tbl"])


def cell_change_log_apply_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student, person and human tables after the whole mutation log, versions deciding."""
    return apply_log_to_tables(kv_cells(spark, data_dir), read_table(spark, data_dir, "cell_changes"))


def run_cell_change_log_apply_job(spark: SparkSession, log_path: str, tables_root: str, seed: DataFrame | None = None) -> str:
    """Apply a change log to the versioned multi-table store and publish all tables at once.

    The store holds every table in one version, partitioned by ``tbl``, so the three tables move
    to their new state in a single atomic publish. A rerun over the same log changes nothing.
    """
    store = KeyedTable(tables_root, partition_by=["tbl"])
    current = store.read(spark, seed)
    log = spark.read.parquet(log_path)
    return store.publish(apply_log_to_tables(current, log))


def keyed_table_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-by-cell differences between ``student`` and ``new_student``."""
    return K.table_diff(stored(spark, data_dir, "student"), stored(spark, data_dir, "new_student"), "student", "new")


def people_by_place_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place of the loaded human table: people, people with an age, and their mean age."""
    cells = people_table_load_query(spark, data_dir)
    rows = K.latest_rows(cells, {"age": ("cf", "age"), "place": ("cf", "place")})
    with_age = is_ascii_digits(F.col("age"), 3)
    return (
        rows.where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count(F.when(with_age, F.lit(1))).alias("with_age"),
            F.avg(F.when(with_age, F.col("age").cast("int"))).alias("avg_age"),
        )
    )
