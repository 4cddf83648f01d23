"""Line-first cleaning: judge every line, drop the failing ones, reject documents that lose too much.

Everything is a built-in SQL expression over one row, so the job is a single scan without a shuffle,
whatever the sizes of sources or groups of copies are.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5

# A line of prose ends in one of these.
LINE_ENDS = [
    ".", "!", "?", "…", ":", ";", '"', "'", "”", "»", ")", "。", "！", "？",
    "।", "॥", "؟", "۔", "؛", "።", "။", "។", "։", "」", "』", "）", "’", "]",
]
# Three separators in one line make it a menu or a breadcrumb trail.
SEPARATORS = r"[|»›•·]"
MENU_SEPARATORS = 3
NOISE = r"[!#*$%&|<>~^=+]+"
BOILERPLATE = [
    "all rights reserved", "copyright", "privacy policy", "terms of use", "terms of service", "cookie",
    "enable javascript", "subscribe to our", "sign up for", "click here", "licensed under",
]
# Prose can speak of copyright or cookies. A line with such a phrase is boilerplate if it is as short as a notice
# or holds another of the phrases.
NOTICE_CHARS = 80


def _count_covered(grams: Column) -> Column:
    """Words inside windows whose hash occurs at least twice in ``grams``."""
    placed = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(placed: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(placed, j)["h"] == x["h"], F.lit(False))
        return F.sort_array(
            F.transform(F.filter(placed, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])
        )

    # A one-element transform names the sorted array, so that the filter does not sort it per element.
    starts = F.get(F.transform(F.array(placed), repeated), 0)
    total = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(grams)) < F.size(grams), total).otherwise(0).cast("long")


def clean_lines(
    docs: DataFrame,
    text_col: str = "text",
    result_col: str = "line_quality",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_lost_share: float = 0.5,
    max_noise_share: float = 0.08,
) -> DataFrame:
    """Add a struct column with text statistics, the cleaned text and the verdict.

    A line with a word fails if it does not end like a sentence, if over ``max_noise_share`` of its
    characters are symbols, if it looks like a menu, or if it is a notice by its boilerplate phrases and length. ``cleaned``
    is the text without failing lines. ``kept`` is false for ``base_failed`` documents (fewer than
    ``min_words`` words, or over ``max_repeat_percent`` percent of the words in repeated five-word
    windows) and for those that lose more than ``max_lost_share`` of their line characters.

    A null text counts as empty, has no words and is not kept. Repeated rows stay repeated. A column
    that is already called ``result_col`` is replaced; all others pass through.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumn("__lq_text", text).withColumn("__lq_bare", F.btrim("__lq_text", F.lit(WHITE)))
    out = out.withColumn(
        "__lq_words",
        F.when(F.col("__lq_bare") == "", F.array().cast("array<string>")).otherwise(F.split("__lq_bare", WHITE_RUN)),
    )
    words = F.col("__lq_words")
    out = out.withColumn(
        "__lq_grams",
        F.when(
            F.size(words) >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size(words) - WINDOW),
                lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    out = out.withColumn(
        "__lq_lines", F.filter(F.split("__lq_text", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    )

    def good(line: Column) -> Column:
        removed = lambda pattern: F.length(line) - F.length(F.regexp_replace(line, pattern, ""))
        noise = removed(NOISE)
        return (
            F.substring(F.btrim(line, F.lit(WHITE)), -1, 1).isin(LINE_ENDS)
            & (noise <= F.length(line) * F.lit(max_noise_share))
            & (removed(SEPARATORS) < MENU_SEPARATORS)
        )

    # Few documents hold a boilerplate phrase at all; only their lines are searched one by one.
    holds_phrase = lambda x: reduce(or_, [F.contains(x, F.lit(p)) for p in BOILERPLATE])
    phrases = lambda x: reduce(add, [F.contains(x, F.lit(p)).cast("int") for p in BOILERPLATE])
    notice = lambda x: phrases(F.lower(x)) >= F.when(F.length(x) < NOTICE_CHARS, 1).otherwise(2)
    lines = F.col("__lq_lines")
    out = out.withColumn("__lq_lower", F.lower("__lq_text")).withColumn("__lq_prose", F.filter(lines, good))
    prose = F.col("__lq_prose")
    out = out.withColumn(
        "__lq_good",
        F.when(holds_phrase(F.col("__lq_lower")), F.filter(prose, lambda x: ~notice(x))).otherwise(prose),
    )
    # One column each: the optimizer would copy the members of a struct into every place that reads them.
    stats = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length("__lq_text") - F.length(F.regexp_replace("__lq_text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _count_covered(F.col("__lq_grams")),
        "line_chars": F.length(F.array_join(lines, "")).cast("long"),
        "good_line_chars": F.length(F.array_join("__lq_good", "")).cast("long"),
        "cleaned": F.array_join("__lq_good", "\n"),
    }
    out = out.withColumns({f"__lq_{name}": value for name, value in stats.items()})
    s = {name: F.col(f"__lq_{name}") for name in stats}
    failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])
    enough = s["good_line_chars"] >= s["line_chars"] * F.lit(1 - max_lost_share)
    result = F.struct(
        *[value.alias(name) for name, value in s.items()], failed.alias("base_failed"), (~failed & enough).alias("kept")
    )
    inner = ["text", "bare", "words", "grams", "lines", "lower", "prose", "good", *stats]
    return out.withColumn(result_col, result).drop(*[f"__lq_{name}" for name in inner])
