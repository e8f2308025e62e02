"""Quality rules: repetition, length and distance from the language's usual distributions.

A document's histograms of character classes and of common words are compared
with those of each language in the corpus.  A text that lies far from every
language by its Jensen-Shannon distance is rejected.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ordertide.llm.texts import WordHashes, of_texts, text_function

MIN_WORDS, MAX_REPEATED = 10, 0.2
#: Histograms of shorter texts say too little, so only the base rules judge them.
COMPARED_WORDS = 40
#: Largest distances from the nearest language (0: the same distribution, 1: nothing in common).
CLASS_DISTANCE, WORD_DISTANCE = 0.28, 0.48
COMMON_WORDS = 50
#: Languages with fewer words in all have no histogram worth comparing with.
REFERENCE_WORDS = 2_000
#: Different words that a task counts before it passes their counts on.
COUNTED_WORDS = 200_000

#: Character classes by Unicode category; blanks and sentence marks have classes of their own.
CATEGORIES = {"Ll": 0, "Lu": 1, "Lt": 1, "Lo": 2, "Lm": 2, "Mn": 2, "Mc": 2, "Me": 2, "Nd": 3, "Nl": 3, "No": 3}
BLANK, SENTENCE, SYMBOL, CLASSES = 4, 5, 6, 7
SYMBOLS = b"#*$%&|<>"
#: Lower-cases A-Z and takes sentence marks as blanks.
PLAIN = bytes(32 if c in b".,;:!?()\"'-" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def character_classes() -> np.ndarray:
    """The class of every code point."""
    found = np.fromiter((CATEGORIES.get(unicodedata.category(chr(c)), SYMBOL) for c in range(0x110000)), np.uint8)
    found[[9, 10, 11, 12, 13, 32, 0xA0]] = BLANK
    found[list(map(ord, ".,;:!?()\"'-¿¡«»“”‘’…–—"))] = SENTENCE
    return found


def _class_counts(text: bytes, classes: np.ndarray) -> np.ndarray:
    points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    return np.bincount(classes[points], minlength=CLASSES)


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What this task's texts add to the histograms of their languages, in parts of bounded size."""
    kinds, counts = character_classes(), defaultdict(Counter)

    def passed_on() -> pa.RecordBatch:
        rows = [(*of, name, n) for of, found in counts.items() for name, n in found.items()]
        counts.clear()
        columns = list(zip(*rows)) or [[], [], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.string(), pa.binary(), pa.int64()))], names=["lang", "kind", "name", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = text.as_py()
            tokens = text.translate(PLAIN).split()
            counts[lang, "class"].update({b"%d" % i: int(n) for i, n in enumerate(_class_counts(text, kinds)) if n})
            counts[lang, "word"].update(tokens)
            counts[lang, "all"][b""] += len(tokens)
        if sum(map(len, counts.values())) >= COUNTED_WORDS:
            yield passed_on()
    yield passed_on()


def language_references(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> list[dict]:
    """Histograms of character classes and common words for each language with ``REFERENCE_WORDS`` words or more.

    All words of all texts are counted.  What reaches Spark's driver is at most 58 rows for a language.
    """
    rows = docs.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).toDF("lang", "text")
    counts = rows.where("lang is not null and text is not null").mapInArrow(
        _language_counts, "lang string, kind string, name binary, n long").groupBy("lang", "kind", "name").agg(
        F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "name"))
    found: dict[str, dict] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).collect():
        found.setdefault(row.lang, {}).setdefault(row.kind, {})[bytes(row.name)] = row.n
    return [{"lang": lang, "classes": [of["class"].get(b"%d" % i, 0) for i in range(CLASSES)],
             "words": dict(sorted(of["word"].items())), "all": of["all"][b""]}
            for lang, of in sorted(found.items()) if of["all"][b""] >= REFERENCE_WORDS]


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distances of histograms, row by row, from 0 to 1."""
    p, q = (x / np.maximum(x.sum(-1, keepdims=True), 1) for x in (p, q))
    m = np.maximum((p + q) / 2, np.finfo(float).tiny)
    parts = p * np.log2(np.where(p > 0, p / m, 1)) + q * np.log2(np.where(q > 0, q / m, 1))
    return np.sqrt(np.maximum(parts.sum(-1) / 2, 0))


def repeated_words(tokens: list[bytes], hashes: WordHashes, window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    if len(tokens) <= window:
        return 0
    h, n = hashes.of(tokens, len(tokens)), len(tokens) - window + 1
    keys = np.zeros(n, np.uint64)
    for place in range(window):
        keys = (keys ^ h[place:place + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(tokens) + 1, np.int64)
    starts = np.unique(np.r_[order[1:][same], order[:-1][same]])
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


FIELDS = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
          "base_failed: boolean, class_distance: double, word_distance: double, kept: boolean>")


def quality_judge(references: list[dict]) -> Callable[[object, object], Column]:
    """Column function of a text and its language, with the text's counts, distances and verdict."""
    def make():
        kinds, hashes = character_classes(), WordHashes()
        codes = {w: i for i, w in enumerate(sorted({w for of in references for w in of["words"]}), 1)}
        usual_classes = np.array([of["classes"] for of in references], float)
        # A language's row: its common words, unused places (code 0 after the last word) and all its other words.
        own, usual = np.zeros((len(references), COMMON_WORDS), np.int64), np.zeros((len(references), COMMON_WORDS + 1))
        for i, of in enumerate(references):
            own[i, :len(of["words"])] = [codes[w] for w in of["words"]]
            usual[i, :len(of["words"])] = [*of["words"].values()]
            usual[i, -1] = of["all"] - usual[i].sum()

        def of_text(text: bytes | None) -> tuple:
            text = text or b""
            tokens, classes = text.split(), _class_counts(text, kinds)
            n, repeated = len(tokens), repeated_words(tokens, hashes)
            blanks = len(text) - len(text.translate(None, b" \t\n\x0b\x0c\r"))
            failed = n < MIN_WORDS or repeated > MAX_REPEATED * n
            of_class = of_words = None
            plain = text.translate(PLAIN).split()
            if references and len(plain) >= COMPARED_WORDS:
                seen = np.bincount(np.fromiter(map(codes.get, plain, repeat(0)), np.int64, len(plain)),
                                   minlength=len(codes) + 1)
                seen[0] = 0
                common = seen[own]
                of_class = float(divergence(classes[None].astype(float), usual_classes).min())
                of_words = float(divergence(np.c_[common, len(plain) - common.sum(1)].astype(float), usual).min())
            far = of_class is not None and (of_class > CLASS_DISTANCE or of_words > WORD_DISTANCE)
            return (n, int(classes.sum()) - blanks, len(text) - len(text.translate(None, SYMBOLS)),
                    repeated_lines(text), repeated, failed, of_class, of_words, not failed and not far)
        return of_text

    judged, known = text_function(make, FIELDS), [of["lang"] for of in references]

    def judge(text: object, lang: object) -> Column:
        lang = F.col(lang) if isinstance(lang, str) else lang
        alone = lang.isNotNull() & ~lang.cast("string").isin(known)
        # One call gives the struct; a lambda lets the verdict refer to it without a second one.
        return F.transform(F.array(judged(text)), lambda made: made.withField(
            "kept", F.when(alone, ~made["base_failed"]).otherwise(made["kept"])))[0]
    return judge


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, distances and a verdict for every document.

    Returns one row per row of ``docs``: ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, class_distance,
    word_distance, kept``.  The base rules reject texts of fewer than 10 words
    and those with over 20 % of their words in repeated 5-word windows, so null
    and empty texts go.  Texts of fewer than 40 words, and all texts where no
    language has 2,000 words, are not compared and have null distances.  A text
    whose own language has fewer words than that is judged by the base rules
    alone; one without a language is compared with all of them.
    """
    judge = quality_judge(language_references(docs, lang_col, text_col))
    return of_texts(docs, lambda text: judge(text, lang_col), id_col, text_col)
