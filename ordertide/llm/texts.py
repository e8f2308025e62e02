"""Shared text handling: batch mapping, words and 5-word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

SHINGLE_WORDS = 5
# Odd 64-bit multipliers, one for each place of a word in its shingle.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F], dtype=np.uint64)


def text_function(make: Callable[[], Callable], returns: str, together: bool = False) -> Callable[[object], Column]:
    """A column function of one text, computed batch by batch in Python workers.

    ``make()`` runs once in each task and returns the function of a single text
    (UTF-8 bytes or None), so caches live as long as the task.  A ``struct``
    result comes from a tuple.  With ``together`` that function takes a list of
    texts and returns the list of their results.  Other columns of the row do not enter the
    worker, so their names cannot clash.
    """
    kind = to_arrow_type(_parse_datatype_string(returns))
    held = []

    def run(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(make())
        plain = (x.as_py() for x in texts.cast(pa.binary()))
        results = held[0](list(plain)) if together else list(map(held[0], plain))
        if not pa.types.is_struct(kind):
            return pa.array(results, kind)
        columns = zip(*results) if results else [[] for _ in kind]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))

    # Not deterministic for the optimizer: it then neither repeats the call for each field nor for a later filter.
    made = F.arrow_udf(run, returns).asNondeterministic()
    return lambda text: made(F.col(text).cast("string") if isinstance(text, str) else text)


def of_texts(docs: DataFrame, function: Callable[[object], Column], id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and the fields of the struct that ``function`` makes of each text."""
    return docs.select(F.col(id_col).alias("doc_id"), function(text_col).alias("made")).select("doc_id", "made.*")


def words(text: bytes | None) -> list[bytes]:
    """Words between blanks (space, tab to carriage return), with A-Z in lower case."""
    return text.lower().split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered for at most ``limit`` of them."""

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, tokens: Iterable[bytes], n: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, n)


def shingle_set(tokens: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the 5-word shingles; a shorter text is one shingle."""
    if not tokens:
        return np.empty(0, np.uint64)
    h = hashes.of(tokens, len(tokens))
    n = max(1, len(h) - SHINGLE_WORDS + 1)
    x = np.zeros(n, np.uint64)
    for place in range(min(SHINGLE_WORDS, len(h))):
        x += h[place:place + n] * PLACES[place]
    x ^= x >> np.uint64(32)
    x *= PLACES[3]
    x ^= x >> np.uint64(29)
    x *= PLACES[4]
    x ^= x >> np.uint64(32)
    return np.unique(x)
