"""Field splitting and validation for delimited text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(value: Column, separator: str) -> Column:
    """Split on every occurrence of a one-character separator, dropping trailing empty pieces.

    This is the splitting rule of the line formats: ``"a-b--"`` gives ``[a, b]`` while
    inner empty pieces are kept. A line made only of separators gives one empty piece, which
    every validity check treats the same as no piece.
    """
    sep = re.escape(separator)
    return F.split(F.regexp_replace(value, f"{sep}+\\z", ""), sep, -1)


def is_signed_integer(text: Column) -> Column:
    """Text is an optional sign and ASCII digits that fit in a signed 64-bit integer."""
    return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull()


def is_decimal_amount(text: Column) -> Column:
    """Text is ASCII digits, optionally followed by a dot and more digits."""
    return text.rlike(r"^[0-9]+(\.[0-9]+)?\z")


def is_ascii_digits(text: Column, max_len: int | None = None) -> Column:
    """Text is one or more ASCII digits (at most ``max_len`` of them when given)."""
    pattern = r"^[0-9]+\z" if max_len is None else rf"^[0-9]{{1,{max_len}}}\z"
    return text.isNotNull() & text.rlike(pattern)
