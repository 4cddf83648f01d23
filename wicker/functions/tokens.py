"""Word splitting.

``space_tokens`` follows the word-count splitting rule: split on single
spaces after removing trailing spaces. An empty line gives one empty word, a line made only of
spaces gives none, and tabs, punctuation, case and Unicode form are kept.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(value: Column | str) -> Column:
    """Array of the space-separated words of a line (see module docstring)."""
    value = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(value)  # rtrim removes trailing U+0020 only, not tabs
    return F.when((value != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


# Characters with the Unicode property White_Space.
WHITE_SPACE = "[\\t-\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]+"


def white_space_tokens(value: Column | str) -> Column:
    """Array of the words of a line between runs of Unicode white space."""
    return F.filter(F.split(value, WHITE_SPACE, -1), lambda word: word != F.lit(""))


def _fold(word: str) -> str:
    import unicodedata

    word = unicodedata.normalize("NFC", word.lower())
    start, end = 0, len(word)
    while start < end and unicodedata.category(word[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(word[end - 1]).startswith("P"):
        end -= 1
    return word[start:end]


def _fold_words(words: pd.Series) -> pd.Series:
    return words.map(_fold, na_action="ignore")


def folded_word(word: Column | str) -> Column:
    """A word in lower case and NFC, without punctuation (general category P) at its edges.

    Spark has no Unicode normalisation function, so this step is an Arrow-batched pandas UDF. Apply it to
    distinct words rather than to every occurrence.
    """
    return F.pandas_udf(_fold_words, "string")(word)


from wicker._worker import ship_by_value

ship_by_value(__name__)
