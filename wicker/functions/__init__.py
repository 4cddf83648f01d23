"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from wicker.functions.dates import is_calendar_time, lenient_timestamp
from wicker.functions.fields import is_ascii_digits, is_decimal_amount, is_signed_integer, pieces
from wicker.functions.keys import REVERSED_TIME_BASE, call_row_key
from wicker.functions.tokens import folded_word, space_tokens

__all__ = [
    "REVERSED_TIME_BASE",
    "call_row_key",
    "folded_word",
    "is_ascii_digits",
    "is_calendar_time",
    "is_decimal_amount",
    "is_signed_integer",
    "lenient_timestamp",
    "pieces",
    "space_tokens",
]
