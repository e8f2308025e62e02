"""Repeated stretches against a search that tries every period at every place.  All texts are made up for the tests."""

import random
import time

import numpy as np
from hypothesis import given, settings, strategies as st

from ordertide.llm import repetition


def brute(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(len(words) // 4, 0, -1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found[start, end - start] = period  # smaller periods come later
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def runs(words: list) -> list[tuple[int, int, int]]:
    return repetition.runs_of(np.array(words, np.int64))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_short_texts_of_few_words(words):
    assert runs(words) == brute(words)


def test_texts_made_of_repetitions():
    rng = random.Random(4)
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.randrange(rng.choice([2, 5, 50])) for _ in range(rng.randrange(1, 9))]
            words += (unit * 9)[:rng.randrange(1, len(unit) * 8)] if rng.random() < 0.7 else unit
        if rng.random() < 0.3:
            words *= rng.randrange(1, 6)
        assert runs(words) == brute(words), words


def test_very_long_repetitions_take_little_time():
    rng = random.Random(5)
    started = time.process_time()
    assert runs([0] * 100_000) == [(0, 100_000, 1)]
    unit = list(range(30_000))
    assert runs(unit * 4) == [(0, 120_000, 30_000)]
    # One line again and again, after another word each time.
    lines = [x for i in range(20_000) for x in (*range(8), 100 + rng.randrange(1000))]
    assert all(n >= 4 * p for _, n, p in runs(lines))
    assert time.process_time() - started < 30


def test_collapsed_texts(spark):
    rows = [(1, "see a b a b\ta b a b end", "x"), (2, None, "x"), (3, "", None), (4, "  \n", "x"), (5, "ha " * 9, "x"),
            (5, "ha " * 9, "x"), (6, "ha ha ha ha ha", "x"), (7, "A a A a A a A a", "x"), (8, "é " * 6 + "漢 " * 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = repetition.collapse_repetition(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()) == [
        (1, 10, [(1, 8, 2)], "see a b end"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 9, [(0, 9, 1)], "ha"),
        (5, 9, [(0, 9, 1)], "ha"), (6, 5, [], "ha ha ha ha ha"), (7, 8, [(0, 8, 2)], "A a"), (8, 11, [(0, 6, 1)], "é 漢 漢 漢 漢 漢")]
    assert repetition.collapse_repetition(docs.where("false")).count() == 0
