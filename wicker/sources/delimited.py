"""Parsers for the four delimited line formats.

Each parser returns the lines with typed fields and a ``reason`` column that is null for a valid
line and otherwise names the first failing check: ``no_colon``, ``short``, ``empty_key`` or
``bad_number``. Parsing is by position with a fixed schema; no inference is done. The flow,
order and people formats are instances of :func:`parse_delimited`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicker.functions.fields import is_decimal_amount, is_signed_integer, pieces

LINE_COLUMNS = ["path", "byte_offset", "value"]


def _int_text(text: Column) -> Column:
    return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("int").isNotNull()


# Validity check of a field's text per target type; text fields are taken as written.
FIELD_CHECKS = {"bigint": is_signed_integer, "int": _int_text, "double": is_decimal_amount}


def parse_delimited(lines: DataFrame, separator: str, fields: list[tuple[str, str]], required: int | None = None) -> DataFrame:
    """Pick and cast fields by position from lines split on a one-character ``separator``.

    ``fields`` lists ``(name, type)`` in position order; the first is the key and must not be
    empty. A line is ``short`` with fewer than ``required`` pieces (default: all fields); a
    typed field whose text fails its check (``FIELD_CHECKS``) makes the line ``bad_number``.
    Optional fields beyond the line's pieces are null; further pieces are ignored.
    """
    p = pieces(F.col("value"), separator)
    required = len(fields) if required is None else required
    reason = F.when(F.size(p) < required, F.lit("short")).when(F.get(p, 0) == "", F.lit("empty_key"))
    checks = [FIELD_CHECKS[t](F.get(p, i)) for i, (_, t) in enumerate(fields[:required]) if t in FIELD_CHECKS]
    if checks:
        reason = reason.when(~reduce(and_, checks), F.lit("bad_number"))
    columns = [
        (F.get(p, i) if t == "string" else F.get(p, i).try_cast(t)).alias(name) for i, (name, t) in enumerate(fields)
    ]
    return lines.select(*LINE_COLUMNS, *columns, reason.alias("reason"))


def parse_flows(lines: DataFrame) -> DataFrame:
    """``phone up down`` separated by single spaces; extra fields are ignored.

    Adds ``phone``, ``up_flow``, ``down_flow`` (bigint) and ``reason``.
    """
    return parse_delimited(lines, " ", [("phone", "string"), ("up_flow", "bigint"), ("down_flow", "bigint")])


def parse_orders(lines: DataFrame) -> DataFrame:
    """``order-product-amount`` separated by ``-``; extra fields are ignored.

    Adds ``order_id``, ``product_id`` (text, so ``0001`` and ``1`` differ), ``amount`` (double)
    and ``reason``.
    """
    return parse_delimited(lines, "-", [("order_id", "string"), ("product_id", "string"), ("amount", "double")])


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """``person:friend1,friend2`` lines.

    Adds ``person``, ``friends`` (the list up to any second ``:``, split on ``,``, empty names
    dropped) and ``reason`` (``no_colon`` or ``empty_key``).
    """
    parts = F.split(F.col("value"), ":", -1)
    person = F.get(parts, 0)
    friends = F.filter(F.split(F.get(parts, 1), ",", -1), lambda name: name != F.lit(""))
    reason = F.when(~F.col("value").contains(":"), F.lit("no_colon")).when(person == "", F.lit("empty_key"))
    return lines.select(*LINE_COLUMNS, person.alias("person"), friends.alias("friends"), reason.alias("reason"))


PEOPLE_FIELDS = [("row_key", "string"), ("name", "string"), ("age", "string"), ("place", "string")]


def parse_people(lines: DataFrame) -> DataFrame:
    """``id,name,age,place`` lines, trailing commas removed first.

    Adds ``row_key``, ``name``, ``age``, ``place`` (text as written, null where the line has no
    such piece) and ``reason`` (``short`` without a name piece, ``empty_key``).
    """
    return parse_delimited(lines, ",", PEOPLE_FIELDS, required=2)


def valid(parsed: DataFrame) -> DataFrame:
    """Lines that passed every check."""
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame, source: str) -> DataFrame:
    """Rejected lines as ``(source, path, byte_offset, value, reason)``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), *LINE_COLUMNS, "reason"
    )
