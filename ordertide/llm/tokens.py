"""Encoding and decoding with a word-level BPE vocabulary file.

A word starts as one part per byte.  Next to the part boundaries lies an array
with the merge rank of every two neighbours; the smallest rank is looked up,
its boundary deleted and the ranks beside it refreshed, until no two
neighbours merge.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import regex
from pyspark.sql import Column, DataFrame

from ordertide.llm.texts import of_texts, text_function

NONE, MASK = 1 << 60, (1 << 24) - 1
#: Longer words merge from a heap instead: scanning the rank array again for every merge takes quadratic time.
SCANNED_PARTS = 64


def _byte_letters() -> list[str]:
    """The visible character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """The vocabulary, merges and text rules of a tokenizer file with word ends."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # The merged token shares an integer with its rank, which decides the order.
        self.merges = {(self.vocab[a], self.vocab[b]): rank << 24 | self.vocab[a + b]
                       for rank, (a, b) in enumerate(merges)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.names = {i: name for name, i in chain(self.vocab.items(), special.items())}
        letters = _byte_letters()
        self.inside = [self.vocab[x] for x in letters]
        self.last = [self.vocab[x + self.end] for x in letters]
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word."""
        letters = word.encode()
        parts = [*map(self.inside.__getitem__, letters[:-1]), self.last[letters[-1]]]
        return tuple(self._scan(parts) if len(parts) <= SCANNED_PARTS else self._heap(parts))

    def _scan(self, parts: list[int]) -> list[int]:
        rank = self.merges.get
        ranks = [rank(pair, NONE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NONE:
            at = ranks.index(least)
            parts[at] = least & MASK
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NONE)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NONE)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        open_ = [(self.merges.get((a, b), NONE), at, a, b) for at, (a, b) in enumerate(zip(parts, parts[1:]))]
        heapq.heapify(open_)
        while open_:
            rank, at, a, b = heapq.heappop(open_)
            to = after[at]
            if rank == NONE or parts[at] != a or to == -1 or parts[to] != b:
                continue
            parts[at], parts[to], after[at] = rank & MASK, -1, after[to]
            if after[at] != -1:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left != -1 and right != -1:
                    pair = parts[left], parts[right]
                    heapq.heappush(open_, (self.merges.get(pair, NONE), left, *pair))
        return [p for p in parts if p != -1]

    def pieces(self, text: str) -> list[str]:
        """Words of a text without special tokens: composed (NFC), in lower case, without blanks."""
        # A sigma keeps its plain form at word ends, as letters are lowered one at a time.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def decode(self, ids: list[int]) -> str:
        """Token names joined by a space: the file names no decoder, so word ends stay visible."""
        return " ".join(map(self.names.__getitem__, ids))


class WordCache(dict):
    """Token ids by word, remembered for at most ``limit`` words."""

    def __init__(self, bpe: WordBpe, limit: int = 500_000):
        self.bpe, self.limit = bpe, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = self.bpe.word(word)
        return found

    def encode(self, text: str) -> list[int]:
        parts = self.bpe.cuts.split(text) if self.bpe.cuts and "<" in text else [text]
        ids = []
        for part in parts:
            if part in self.bpe.special:
                ids.append(self.bpe.special[part])
            elif part:
                ids += chain.from_iterable(map(self.__getitem__, self.bpe.pieces(part)))
        return ids


def load(path: str) -> dict:
    """Read a tokenizer file; it travels to the workers with the job."""
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def encoder(spec: dict) -> Callable[[object], Column]:
    """Column function ``text -> struct<ids, decoded>``."""
    text = json.dumps(spec)

    def make():
        cache = WordCache(WordBpe(json.loads(text)))

        def of_text(text: bytes | None) -> tuple:
            ids = cache.encode(text.decode()) if text else []
            return np.array(ids, np.int32), cache.bpe.decode(ids)
        return of_text

    return text_function(make, "struct<ids: array<int>, decoded: string>")


def encode(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the text that the ids decode to.

    Returns one row per row of ``docs``: ``doc_id, ids, decoded``.  ``path`` is
    a tokenizer file of the BPE kind with word ends; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Special
    tokens written out in a text become their ids, and none are added.  Null
    and empty texts have no tokens.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return of_texts(docs, encoder(load(path)), id_col, text_col)
