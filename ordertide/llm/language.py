"""Language identification by cross-parsing.

One suffix automaton per language accepts every piece of that language's
sample.  A text is parsed into phrases, each the longest piece that the sample
holds; the language that needs the fewest phrases, normalised by the length of
its sample, is the one whose text predicts this text best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from ordertide.llm.texts import of_texts, text_function

#: The sample of a language: so many labelled documents, and so many characters of each.
SAMPLE_DOCS, SAMPLE_CHARACTERS = 60, 1_500
#: Codes that the automata tell apart.  If the samples have more letters, the last DIGITS codes write the rarer ones as
#: numbers of several digits, so tables stay narrow and no letter is lost.
ALPHABET, DIGITS = 62, 32
#: Texts are parsed in blocks of this length side by side; a block's end closes the phrase in every language alike.
BLOCK = 512
NEW_PHRASE = 1 << 30
#: Bytes of text parsed side by side.
TOGETHER = 4_000_000


class PieceAutomaton:
    """Transitions of the suffix automaton of one text as a table ``state * width + letter``.

    Where no transition exists the entry starts a new phrase with the letter
    and carries the flag NEW_PHRASE.
    """

    def __init__(self, codes: list[int], width: int):
        following, link, length = [{}], [-1], [0]
        last = 0
        for code in codes:
            now = len(following)
            following.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at != -1 and code not in following[at]:
                following[at][code] = now
                at = link[at]
            if at != -1:
                to = following[at][code]
                if length[to] == length[at] + 1:
                    link[now] = to
                else:
                    copy = len(following)
                    following.append(dict(following[to]))
                    link.append(link[to])
                    length.append(length[at] + 1)
                    while at != -1 and following[at].get(code) == to:
                        following[at][code] = copy
                        at = link[at]
                    link[to] = link[now] = copy
            last = now
        self.size = len(codes)
        fresh = np.zeros(width, np.int32)
        for code, to in following[0].items():
            fresh[code] = to
        self.table = np.tile(fresh | NEW_PHRASE, (len(following), 1))
        self.table[0] = fresh | NEW_PHRASE
        for state, moves in enumerate(following[1:], 1):
            for code, to in moves.items():
                self.table[state, code] = to
        self.table[:, 0] = NEW_PHRASE  # an unknown letter is a phrase of its own


def letters_only(text: str) -> str:
    """Lower case, with one blank for every run of other characters than letters."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def language_samples(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, str]:
    """A bounded sample of every language: SAMPLE_DOCS documents, picked by hash, an excerpt of each."""
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("lang is not null and text is not null").withColumn("at", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    picked = rows.select("lang", "at").distinct().withColumn("place", place).where(F.col("place") <= SAMPLE_DOCS)
    found = rows.join(F.broadcast(picked.drop("place")), ["lang", "at"]).select(
        "lang", "at", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).distinct()
    samples: dict[str, list[str]] = {}
    for row in found.orderBy("lang", "at").collect():
        samples.setdefault(row.lang, []).append(letters_only(row.text))
    return {lang: found for lang, texts in samples.items() if (found := " ".join(filter(None, texts)))}


def _parse(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray, offsets: np.ndarray,
           width: int) -> np.ndarray:
    """Phrases that each language needs for each text ``letters[starts:ends]``."""
    blocks = -(-(ends - starts) // BLOCK)
    text = np.repeat(np.arange(len(starts)), blocks)
    at = starts[text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    size = np.minimum(ends[text] - at, BLOCK)
    order = np.argsort(-size, kind="stable")
    text, at, size = text[order], at[order], size[order]
    open_ = np.searchsorted(-size, -np.arange(BLOCK), side="left")  # blocks longer than each step
    states = np.zeros((len(offsets), len(at)), np.int32)
    phrases = np.zeros((len(offsets), len(at)), np.int32)
    for step in range(int(size[0]) if len(size) else 0):
        n = open_[step]
        moved = table[offsets[:, None] + states[:, :n] * width + letters[at[:n] + step]]
        phrases[:, :n] += moved >= NEW_PHRASE
        states[:, :n] = moved & (NEW_PHRASE - 1)
    return np.array([np.bincount(text, of, len(starts)) for of in phrases])


def letter_codes(samples: dict[str, str]) -> dict[str, list[int]]:
    """One or more codes from 1 to ALPHABET for every letter of the samples, different for each."""
    found = [c for c, _ in sum((Counter(x) for x in samples.values()), Counter()).most_common()]
    found.sort(key=lambda c: c != " ")  # every other character stands for a blank, which needs a code of its own
    plain = len(found) if len(found) <= ALPHABET else ALPHABET - DIGITS
    codes, length = {c: [i] for i, c in enumerate(found[:plain], 1)}, 1
    while DIGITS ** length < len(found) - plain:
        length += 1
    for number, c in enumerate(found[plain:]):
        codes[c] = [plain + 1 + number // DIGITS ** place % DIGITS for place in reversed(range(length))]
    return codes


def language_identifier(samples: dict[str, str]) -> Callable[[object], Column]:
    """Column function ``text -> struct<lang_pred, score>``."""
    names, width = list(samples), ALPHABET + 1
    codes = letter_codes(samples)
    longest = max(map(len, codes.values()), default=1)
    automata = [PieceAutomaton([code for c in text for code in codes[c]], width) for text in samples.values()]
    sizes = np.array([np.log2(a.size + 1) for a in automata])
    offsets = np.cumsum([0, *(a.table.size for a in automata)])[:-1]
    table = np.concatenate([np.empty(0, np.int32), *(a.table.ravel() for a in automata)])

    def make():
        letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)
        known, lengths = np.zeros((len(letter), longest), np.uint8), np.ones(len(letter), np.uint8)
        known[~letter, 0] = codes.get(" ", [0])[0]
        for c, code in codes.items():
            known[ord(c), :len(code)] = code
            lengths[ord(c)] = len(code)

        def some(texts: list[bytes]) -> list[tuple]:
            points = [np.frombuffer(t.decode().lower().encode("utf-32-le"), np.uint32) for t in texts]
            ends = np.cumsum([len(x) for x in points])
            points = np.concatenate(points)
            spoken = np.diff(np.r_[0, np.r_[0, np.cumsum(letter[points])][ends]])
            blank = ~letter[points]
            kept = ~(blank & np.r_[False, blank[:-1]])
            ends = np.r_[0, np.cumsum(kept)][ends]
            points = points[kept]
            written = known[points][np.arange(longest) < lengths[points][:, None]]
            ends = np.r_[0, np.cumsum(lengths[points], dtype=np.int64)][ends]
            phrases = _parse(written, np.r_[0, ends[:-1]], ends, table, offsets, width) * sizes[:, None]
            best = phrases.argmin(axis=0)
            first, second = np.partition(phrases, 1, axis=0)[:2] if len(names) > 1 else (phrases[0], np.inf)
            score = 1 - first / np.maximum(second, 1)
            return [(names[i], float(x)) if n else ("und", 0.0) for i, x, n in zip(best, score, spoken)]

        def of_texts(texts: list[bytes | None]) -> list[tuple]:
            if not names:
                return [("und", 0.0)] * len(texts)
            found, open_, size = [], [], 0
            for i, text in enumerate(texts, 1):
                open_.append(text or b"")
                size += len(open_[-1])
                if size > TOGETHER or i == len(texts):
                    found += some(open_)
                    open_, size = [], 0
            return found
        return of_texts

    return text_function(make, "struct<lang_pred: string, score: double>", together=True)


def identify_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """Predict the language of every text of ``docs`` from samples of ``labelled``.

    Returns one row per row of ``docs``: ``doc_id, lang_pred, score``.
    ``lang_pred`` is a value of ``lang_col``, or ``und`` (score 0) where the
    text is null or has no letter, or where no row is labelled.  ``score`` is
    the share of phrases saved against the second-best language, from 0 to 1.
    Only the text enters a prediction.
    """
    return of_texts(docs, language_identifier(language_samples(labelled, lang_col, text_col)), id_col, text_col)
