"""Finding and collapsing stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: words that many apart are equal.
Its first and second period start a maximal pair, two equal stretches that
cannot be extended to either side.  The suffixes of a text, sorted, form a tree
of intervals that share their first words; merging the intervals from the
longest shared start to the shortest meets every such pair once.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame

from ordertide.llm.texts import PLACES, text_function

#: A run has at least this many words, and at least this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: A pair's stretches are one period shorter than the run, so they have at least this many words.
SHARED = MIN_WORDS - MIN_WORDS // MIN_PERIODS


def _repeated(words: np.ndarray) -> np.ndarray:
    """Positions within any stretch of ``SHARED`` words that occurs twice."""
    n = len(words) - SHARED + 1
    if n < 2:
        return np.empty(0, np.int64)
    mixed, plain = np.zeros(n, np.uint64), words.astype(np.uint64)
    for place in range(SHARED):
        mixed += plain[place:place + n] * PLACES[place]
    order = np.sort(mixed)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return np.empty(0, np.int64)
    at = np.flatnonzero(np.isin(mixed, twice))
    held = np.zeros(len(words), bool)
    for place in range(SHARED):
        held[at + place] = True
    return np.flatnonzero(held)


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and how many words each suffix shares with the one before.

    Ranks by the first 1, 2, 4 ... words follow from each other; they give the
    order, and comparing them from the longest down gives the shared lengths.
    """
    n, step = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64) + 1]
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = ranks[-1][step:]
        key = ranks[-1] * (n + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[1], np.diff(key[order]) != 0]))
        if new[order[-1]] == n:
            break
        ranks.append(new)
        step *= 2
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[power][a[inside]] == ranks[power][b[inside]]
        for x in (a, b, shared):
            x[same] += 1 << power
    return order, np.concatenate([[0], shared])


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period, in an array of numbers that stand for words."""
    at = _repeated(words)
    if not len(at):
        return []
    # Words that occur in no repeated stretch cannot belong to a pair; one mark, unlike any word, stands for each gap.
    gaps = np.flatnonzero(np.diff(at, append=at[-1] + 2) != 1)
    text = np.insert(words[at], gaps + 1, -1 - np.arange(len(gaps)))
    place = np.insert(at, gaps + 1, -1)
    order, shared = _sorted_suffixes(text)

    joins = np.flatnonzero(shared >= SHARED)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    # Positions fall into classes by the word before them; two of one class would extend to the left.
    lengths, place, left = shared.tolist(), place[order].tolist(), [-1, *words.tolist()]
    # An interval is known at both of its ends: (first, last, its positions in the order of the text).
    intervals, found = {}, {}
    for k in joins.tolist():
        length = lengths[k]
        first, _, few = intervals.get(k - 1) or (k - 1, k - 1, [place[k - 1]])
        _, last, many = intervals.get(k) or (k, k, [place[k]])
        if len(few) > len(many):
            few, many = many, few
        for p in few:
            i = bisect(many, p)
            # Between a run's first and second period its words never start again, so neighbours are enough.
            for a, b in [(x, p) for x in many[max(i - 1, 0):i]] + [(p, x) for x in many[i:i + 1]]:
                period = b - a
                if 0 < period <= length // (MIN_PERIODS - 1) and length + period >= MIN_WORDS and left[a] != left[b]:
                    run = a, length + period
                    found[run] = min(period, found.get(run, period))
        for p in few:
            insort(many, p)
        intervals[first] = intervals[last] = first, last, many
    return sorted((start, length, period) for (start, length), period in found.items())


def repetition_finder() -> Callable[[object], Column]:
    """Column function ``text -> struct<n_words, runs, collapsed>``; see ``collapse_repetition``."""
    def of_text(text: bytes | None) -> tuple:
        words = text.split() if text else []
        numbers = defaultdict(count().__next__)
        runs = runs_of(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        kept = words
        if runs:
            dropped = np.zeros(len(words), bool)
            for start, length, period in runs:
                dropped[start + period:start + length] = True
            kept = [words[i] for i in np.flatnonzero(~dropped).tolist()]
        return len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(kept)

    return text_function(lambda: of_text, "struct<n_words: long, runs: array<struct<start: long, length: long, "
                                          "period: long>>, collapsed: string>")


def collapse_repetition(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find the runs of every text and keep one period of each.

    Adds ``n_words``, ``runs`` (each with the number of its first word, its
    words and its smallest period, by start and period) and ``collapsed``, the
    words that are left, joined by a blank; columns of those names are replaced.
    A run has ``MIN_WORDS`` words and ``MIN_PERIODS`` periods or more, and no
    neighbouring word continues it.  Words end at blanks and count as equal only
    if they are spelt the same.  Null and empty texts have no words and no runs.
    """
    found = docs.withColumn("_found", repetition_finder()(text_col))
    return found.select(*[c for c in docs.columns if c not in ("n_words", "runs", "collapsed")], "_found.*")
