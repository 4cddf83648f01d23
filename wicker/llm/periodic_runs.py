"""Periodic runs of words: passages that say the same words over and over.

The words of a text are appended to a suffix automaton one by one. Its suffix links form a tree whose nodes
stand for the word sequences that end at the current place. A link-cut tree over it keeps, on each preferred
path, where its sequences last ended. Appending a word accesses the node of the whole text so far, which
gives all sequences on the way to the root a new last end. Wherever the previous end lies ``d`` words back
and a sequence of ``d`` words is on that part of the path, these ``d`` words have just been said twice in a
row: a square. Squares of one period that end at consecutive words make up a run.

Words that are too rare around their place to take part in a run are set aside first, so ordinary prose
never reaches the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

Run = tuple[int, int, int]


class LastEnds:
    """A suffix automaton whose link tree tells where each sequence of words last ended."""

    def __init__(self) -> None:
        self.length, self.link, self.next = [0], [-1], [{}]
        # Splay trees over preferred paths: children, and the parent or else the node above the path.
        self.upper, self.lower, self.parent = [-1], [-1], [-1]
        self.last_end = [-1]  # valid at the root of each splay tree
        self.whole, self.words = 0, 0

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.upper.append(-1)
        self.lower.append(-1)
        self.parent.append(link)
        self.last_end.append(-1)
        return len(self.length) - 1

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        upper, lower, parent, last_end = self.upper, self.lower, self.parent, self.last_end
        while (p := parent[x]) >= 0 and (upper[p] == x or lower[p] == x):
            g = parent[p]
            for y in (p, x) if g >= 0 and (upper[g] == p) == (upper[p] == x) and (upper[g] == p or lower[g] == p) else (x,):
                top = parent[y]
                above = parent[top]
                if upper[top] == y:
                    moved, lower[y] = lower[y], top
                    upper[top] = moved
                else:
                    moved, upper[y] = upper[y], top
                    lower[top] = moved
                if moved >= 0:
                    parent[moved] = top
                parent[top], parent[y] = y, above
                if above >= 0:
                    if upper[above] == top:
                        upper[above] = y
                    elif lower[above] == top:
                        lower[above] = y
                last_end[y] = last_end[top]

    def append(self, word: int) -> list[int]:
        """Take in a word and return the periods of all squares that end with it and repeat nothing shorter."""
        length, link, following = self.length, self.link, self.next
        state = self._add(self.words + 1, 0, {})
        at = self.whole
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            found = following[at][word]
            if length[found] != length[at] + 1:
                found = self._split(at, word, found)
            link[state] = self.parent[state] = found
        self.whole = state
        self.words += 1
        return self._access(state)

    def _split(self, at: int, word: int, old: int) -> int:
        """Give the sequences of ``old`` that have just ended again, the shorter ones, a node of their own."""
        self._splay(old)
        new = self._add(self.length[at] + 1, self.link[old], dict(self.next[old]))
        above = self.upper[new] = self.upper[old]
        if above >= 0:
            self.parent[above] = new
        self.upper[old], self.parent[new], self.link[old] = new, old, new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _access(self, state: int) -> list[int]:
        """Move the last end of everything between ``state`` and the root to the current word."""
        length, parent, lower, last_end = self.length, self.parent, self.lower, self.last_end
        periods, below, x = [], -1, state
        while x >= 0:
            self._splay(x)
            above = parent[x]
            if last_end[x] >= 0:
                period = self.words - last_end[x]
                if (length[above] if above >= 0 else 0) < period <= length[x]:
                    periods.append(period)
            if lower[x] >= 0:
                last_end[lower[x]] = last_end[x]
            lower[x] = below
            if below >= 0:
                parent[below] = x
            below, x = x, above
        last_end[below] = self.words
        return periods


def all_runs(words: list[int]) -> Iterator[Run]:
    """``(start, length, period)`` of every maximal run that holds its period at least twice."""
    ends, going = LastEnds(), {}
    for end, word in enumerate(words, 1):
        for period in ends.append(word):
            first, last = going.get(period, (end, end - 1))
            if last != end - 1:
                yield first - 2 * period, last - first + 2 * period, period
                first = end
            going[period] = (first, end)
    for period, (first, last) in going.items():
        yield first - 2 * period, last - first + 2 * period, period


def _stretches(words: np.ndarray, min_words: int, repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches outside which no run lies: each word in them occurs ``repeats`` times in its stretch."""
    kinds = int(words.max(initial=0)) + 1
    place = np.flatnonzero(np.bincount(words, minlength=1)[words] >= repeats)
    stretch = np.zeros(len(place), np.int64)
    while len(place) >= min_words:
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1] + 1) | (stretch[1:] != stretch[:-1])
        stretch = np.cumsum(new) - 1
        sizes = np.bincount(stretch)
        long = sizes[stretch] >= min_words
        place, stretch = place[long], stretch[long]
        if not len(place):
            return
        _, kind, times = np.unique(stretch * kinds + words[place], return_inverse=True, return_counts=True)
        common = times[kind] >= repeats
        if common.all():
            starts = np.flatnonzero(np.diff(stretch, prepend=-1))
            yield from zip(place[starts].tolist(), (place[np.append(starts[1:], len(place)) - 1] + 1).tolist())
            return
        place, stretch = place[common], stretch[common]


def periodic_runs(words: list[bytes], min_words: int = 6, repeats: int = 4) -> list[Run]:
    """Runs of at least ``min_words`` words and ``repeats`` periods, by start and period."""
    if len(words) < min_words:
        return []
    numbers: dict[bytes, int] = {}
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = []
    for start, end in _stretches(coded, min_words, repeats):
        for first, length, period in all_runs(coded[start:end].tolist()):
            if length >= max(min_words, repeats * period):
                found.append((start + first, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run only repeats; the first period of a run stays unless another drops it."""
    if not runs:
        return words
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()]


def _most_repeated(runs: list[Run]) -> Run | None:
    best = None
    for run in runs:  # by start and period, so the first of equals stays
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def find_periodic_runs(
    docs: DataFrame, text_col: str = "text", result_col: str = "periodic", min_words: int = 6, repeats: int = 4
) -> DataFrame:
    """Add a struct that tells which passages of a text say the same words over and over.

    A run is a stretch of words in which words ``period`` apart are the same, as long as it can be. Runs of
    fewer than ``min_words`` words or fewer than ``repeats`` periods are left alone. The struct has ``runs``
    (``start`` counted in words from 0, ``length`` and ``period``, by start and period), ``top``, the run with
    the most periods (the first of equals), and ``collapsed``, the words that remain when each run keeps its
    first period only, joined by single spaces. Words are what stands between ASCII white space.

    Null and empty texts have no runs, a null ``top`` and an empty ``collapsed``. Rows are judged one by
    one, so repeated rows get equal results. A column already called ``result_col`` is replaced; all others
    pass through.
    """
    run = "struct<start:long,length:long,period:long>"

    @pandas_udf(f"runs array<{run}>, top {run}, collapsed binary")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        named = lambda run: dict(zip(("start", "length", "period"), run))
        for text in texts:
            words = text.split() if text else []
            runs = periodic_runs(words, min_words, repeats)
            top = _most_repeated(runs)
            rows.append(([named(r) for r in runs], named(top) if top else None, b" ".join(collapse(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "top", "collapsed"])

    found = docs.withColumn(result_col, judge(F.col(text_col).cast("binary")))
    return found.withColumn(result_col, F.col(result_col).withField("collapsed", F.col(result_col)["collapsed"].cast("string")))
