"""Benchmark passages in training texts, found with a generalised suffix automaton.

The automaton accepts every run of words of the test items.  Training texts
stream through it; the longest match that ends at each word tells whether the
word closes a passage, and the state reached tells which items hold it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from ordertide.llm.components import materialise
from ordertide.llm.texts import text_function

WINDOW = 10
#: Item words in one automaton (about 1 kB each in a Python worker); more items take further passes over the texts.
AUTOMATON_WORDS = 200_000
#: Words consist of the letters a-z, digits and everything beyond ASCII.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))


def item_words(text: bytes | None) -> list[bytes]:
    return text.translate(LETTERS).split() if text else []


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class PassageAutomaton:
    """Suffix automaton over the words of all items, with the items behind each state."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window, self.codes = window, {}
        self.next, self.link, self.length, self.own = [{}], [-1], [0], [None]
        whole, last, pairs = [], 0, set()
        for number, (item, tokens) in enumerate(items):
            codes = [self.codes.setdefault(w, len(self.codes)) for w in tokens]
            pairs.update(zip(codes, codes[1:]))
            for code in codes:
                last = self._extend(last, code, item)
            if 0 < len(codes) < window:
                whole.append((codes, item))
            last = self._extend(last, -2 - number, None)  # no text has this word, so no match crosses two items
        self.children = [[] for _ in self.link]
        for state, up in enumerate(self.link[1:], 1):
            self.children[up].append(state)
        self.short = {}
        for codes, item in whole:
            state = 0
            for code in codes:
                state = self.next[state][code]
            self.short.setdefault(state, []).append((len(codes), item))
        self.least = min([window, *(len(codes) for codes, _ in whole)])
        self.pairs = np.array(sorted(a * len(self.codes) + b for a, b in pairs), np.int64)
        self.known: dict[int, frozenset] = {}

    def _extend(self, last: int, code: int, item: str | None) -> int:
        now = len(self.next)
        self._state({}, self.length[last] + 1, 0, item)
        at = last
        while at != -1 and code not in self.next[at]:
            self.next[at][code] = now
            at = self.link[at]
        if at != -1:
            to = self.next[at][code]
            if self.length[to] != self.length[at] + 1:
                copy = len(self.next)
                self._state(dict(self.next[to]), self.length[at] + 1, self.link[to], None)
                while at != -1 and self.next[at].get(code) == to:
                    self.next[at][code] = copy
                    at = self.link[at]
                self.link[to] = copy
                to = copy
            self.link[now] = to
        return now

    def _state(self, following: dict, length: int, link: int, item: str | None) -> None:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.own.append(item)

    def items(self, state: int) -> frozenset:
        """Items that hold the words of ``state``: those that end at it or below it."""
        if state not in self.known:
            found, open_ = set(), [state]
            while open_:
                at = open_.pop()
                found.add(self.own[at])
                open_ += self.children[at]
            self.known[state] = frozenset(found - {None})
        return self.known[state]

    def passages(self, tokens: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie inside an occurrence of a window, and the items of those windows."""
        codes = np.fromiter(map(self.codes.get, tokens, repeat(-1)), np.int64, len(tokens))
        hit, items = np.zeros(len(tokens) + 1, np.int64), set()
        inside = codes >= 0
        if self.least > 1:
            # Every two neighbours within a window are neighbours in an item as well.
            pairs = codes[:-1] * len(self.codes) + codes[1:]
            near = np.zeros(len(tokens) + 1, bool)
            near[1:-1] = inside[:-1] & inside[1:] & _among(pairs, self.pairs)
            inside &= near[:-1] | near[1:]
        edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.least:
                self._stream(codes[start:end].tolist(), int(start), hit, items)
        return np.cumsum(hit)[:-1] > 0, items

    def _stream(self, codes: list[int], start: int, hit: np.ndarray, items: set) -> None:
        state = matched = 0
        for at, code in enumerate(codes, start + 1):
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if code not in self.next[state]:
                continue
            state, matched = self.next[state][code], matched + 1
            covered, up = 0, state
            if matched >= self.window:
                covered = matched
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                items |= self.items(up)
                up = state
            while self.short and up > 0:
                for length, item in self.short.get(up, ()):
                    if length <= matched:
                        covered = max(covered, length)
                        items.add(item)
                up = self.link[up]
            if covered:
                hit[at - covered] += 1
                hit[at] -= 1


def automata(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
             window: int = WINDOW) -> Iterator[PassageAutomaton]:
    """Automata of about AUTOMATON_WORDS item words, read and built one after the other."""
    items = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    blocks = int((items.agg(F.sum(F.length("text") / 4)).first()[0] or 0) // AUTOMATON_WORDS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator()
        yield PassageAutomaton(((x.item, item_words((x.text or "").encode())) for x in rows), window)


def _passage_finder(automaton: PassageAutomaton):
    def make():
        def of_text(text: bytes | None) -> tuple:
            tokens = item_words(text)
            hit, items = automaton.passages(tokens)
            runs = []
            if hit.any():
                places = np.array([m.span() for m in re.finditer(rb"[^ ]+", text.translate(LETTERS))])
                characters = np.r_[0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)]
                edges = np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2)
                runs = [{"first": int(a), "last": int(b) - 1, "start": int(characters[places[a, 0]]),
                         "end": int(characters[places[b - 1, 1]])} for a, b in edges]
            return len(tokens), runs, sorted(items)
        return of_text

    return text_function(make, f"struct<n_words: long, passages: {RUNS}, items: array<string>>")


RUNS = "array<struct<first: int, last: int, start: int, end: int>>"


def _joined(runs: Column) -> Column:
    """Overlapping, adjoining and repeated runs of words as one, in order."""
    def step(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.when(run["last"] > last["last"], run).otherwise(last)
        both = F.struct(last["first"].alias("first"), longer["last"].alias("last"), last["start"].alias("start"),
                        longer["end"].alias("end"))
        meets = (F.size(done) > 0) & (run["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1)
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(
            F.concat(done, F.array(run)))

    return F.when(F.size(runs) < 2, runs).otherwise(
        F.aggregate(F.array_sort(runs), F.array().cast(RUNS), step))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Passages of test items in every document.

    Returns one row per row of ``docs``: ``doc_id, text, n_words, passages,
    items``.  A passage is a run of words (``first`` to ``last``, counted from
    0) at the characters ``start`` to ``end``, in which every word lies inside
    an occurrence of ``window`` successive words of an item, or of a whole item
    that is shorter.  ``items`` are the ids of those items as text, in order;
    an item without id still marks its passages.  Null and empty texts have no
    words, and items without words match nothing.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    passes = [rows.withColumn("found", _passage_finder(automaton)("text")).select("doc_id", "text", "found.*")
              for automaton in automata(items, window=window)]
    if len(passes) == 1:
        return passes[0]
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    # Each row came once from every pass; rows that repeat as a whole are dealt out again.
    merged = found.groupBy("doc_id", "text").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / len(passes)).cast("int").alias("copies"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "text", "n_words", _joined(F.col("passages")).alias("passages"), "items")


def words_in(passages: Column | str) -> Column:
    """Number of words inside ``passages``."""
    passages = F.col(passages) if isinstance(passages, str) else passages
    return F.aggregate(passages, F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)


def without_passages(text: Column | str, passages: Column | str) -> Column:
    """``text`` with every passage cut out."""
    text, passages = (F.col(x) if isinstance(x, str) else x for x in (text, passages))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    done = F.aggregate(passages, start, lambda done, run: F.struct(
        run["end"].alias("at"),
        F.concat(done["text"], F.substring(text, done["at"] + 1, run["start"] - done["at"])).alias("text")))
    return F.when(F.size(passages) == 0, text).otherwise(
        F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW,
                    most: float = 0.5) -> DataFrame:
    """``docs`` with passages of test items cut out of their texts.

    A document goes as a whole if more than ``most`` of its words lie in such
    passages.  Other columns, null texts and texts without a passage stay as
    they are.
    """
    columns, found = docs.columns, docs
    for number, automaton in enumerate(automata(items, window=window)):
        if number:
            found = materialise(found)  # one automaton at a time in a worker
        found = found.withColumn("_found", _passage_finder(automaton)(text_col))
        runs = F.concat("_passages", "_found.passages") if number else F.col("_found.passages")
        found = found.select(*columns, F.col("_found.n_words").alias("_n_words"), runs.alias("_passages"))
    if number:
        found = found.withColumn("_passages", _joined(F.col("_passages")))
    found = found.where(words_in("_passages") <= most * F.col("_n_words"))
    return found.withColumn(text_col, without_passages(text_col, "_passages")).select(*columns)
