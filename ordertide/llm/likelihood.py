"""Likelihood of texts under a subword lattice.

The pieces and scores of an existing vocabulary say how words may be cut.
Corpus counts weight the pieces, and a forward recursion in log space adds up
every way to cut a word, so a text's score is its marginal probability and does
not depend on one segmentation.  A word of the training texts is one more way,
with the weight of its own count.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from ordertide.llm.components import materialise
from ordertide.llm.texts import text_function, words

#: Words that a task counts before it hands on what it has.
COUNTED_WORDS = 400_000
#: So many of the most frequent words travel to every task; the others are joined.
FREQUENT_WORDS = 200_000
#: Weight of the vocabulary's own scores, in pieces, next to the corpus counts.
PRIOR_PIECES = 1_000
START = "▁"


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n, trained`` over all ``texts(text, training)``: occurrences, and those in training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, trained = Counter(), Counter()

        def counts() -> pa.RecordBatch:
            found = list(seen | trained)
            return pa.RecordBatch.from_arrays([
                pa.array(found, pa.binary()), pa.array([seen[w] + trained[w] for w in found], pa.int64()),
                pa.array([trained[w] for w in found], pa.int64())], names=["word", "n", "trained"])

        for batch in batches:
            for text, training in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
                (trained if training else seen).update(words(text.as_py()))
                if len(seen) + len(trained) > COUNTED_WORDS:
                    yield counts()
                    seen.clear()
                    trained.clear()
        yield counts()

    parts = texts.select("text", "training").mapInArrow(run, "word binary, n long, trained long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))


def piece_weights(counts: DataFrame, ends: int, vocabulary: bytes) -> tuple[dict[str, float], float]:
    """Natural log probability of every piece, and of a text's end.

    The words of the training texts are cut by the vocabulary, and each piece
    counts as often as its words.  Pieces never seen keep a small weight that
    falls with their rank in the vocabulary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        total = np.zeros(cutter.vocab_size(), np.int64)
        for batch in batches:
            cut = cutter.encode([w.decode() for w in batch.column(0).to_pylist()], num_threads=1)
            pieces = np.fromiter((i for word in cut for i in word), np.int64)
            times = np.repeat(batch.column(1).to_numpy(), [len(word) for word in cut])
            np.add.at(total, pieces, times)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["piece", "n"])

    rows = counts.where("trained > 0").select("word", "trained").mapInArrow(run, "piece long, n long")
    found = {r.piece: r.n for r in rows.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    cutter = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    usable = [i for i in range(cutter.vocab_size()) if not cutter.is_control(i) and not cutter.is_unknown(i)]
    rank = {i: 1 / (2 - max(cutter.get_score(i), -1e6)) for i in usable}
    every = sum(found.get(i, 0) for i in usable) + ends + PRIOR_PIECES + 1
    share = PRIOR_PIECES / sum(rank.values())
    logs = {cutter.id_to_piece(i): math.log((found.get(i, 0) + share * rank[i]) / every) for i in usable}
    return logs, math.log((ends + 1) / every)


def lattice_score(weights: dict[str, float]):
    """Function of a word: natural log of its probability, summed over all segmentations."""
    longest = max(map(len, weights))
    single = [weights[f"<0x{b:02X}>"] for b in range(256)]
    get = weights.get

    def score(word: bytes | None) -> float | None:
        if word is None:
            return None
        text = START + word.decode()
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [forward[at] + w for at in range(max(0, end - longest), end)
                    if (w := get(text[at:end])) is not None]
            if text[end - 1] not in weights:
                ways.append(forward[end - 1] + sum(single[b] for b in text[end - 1].encode()))
            most = max(ways)
            forward.append(most if len(ways) == 1 else most + math.log(sum(math.exp(w - most) for w in ways)))
        return forward[-1]

    return score


def _with_own_count(lattice: Column, trained: Column, total: int, distinct: int) -> Column:
    """Add a word's own count to its lattice probability, which weighs as much as there are distinct words."""
    unseen = lattice + math.log(max(distinct, 1) / max(total + distinct, 1))
    return F.when(trained > 0, F.log((trained + distinct * F.exp(lattice)) / (total + distinct))).otherwise(unseen)


def _frequent(counts: DataFrame) -> Column:
    """Which words are among the FREQUENT_WORDS most frequent, by a bound on their count."""
    step = F.floor(F.log2("n") * 8)
    left, least = FREQUENT_WORDS, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row.step
    return step >= least if least is not None else F.lit(False)


def _text_sums(known: list) -> object:
    """Column function: what the frequent words add to a text's scores, and its other words."""
    names = [bytes(r.word) for r in known]
    values = np.array([(math.log10(r.trained + 1), r.score, r.trained > 0) for r in known] or [(0, 0, 0)], float)

    def make():
        at = {w: i for i, w in enumerate(names)}

        def of_text(text: bytes | None) -> tuple:
            tokens = words(text)
            found = np.fromiter(map(at.get, tokens, repeat(-1)), np.int64, len(tokens))
            counted, scored, seen = values[found[found >= 0]].sum(axis=0)
            return len(tokens) + 1, int(seen), float(counted), float(scored), [tokens[i] for i in
                                                                               np.flatnonzero(found < 0)]
        return of_text

    return text_function(make, "struct<n_tokens: long, n_known: long, counted: double, scored: double, "
                               "others: array<binary>>")


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a subword lattice and under plain word counts.

    ``held_out`` marks the rows that the models do not learn from (null: they
    do).  ``vocabulary`` is a scored subword vocabulary file, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Returns one row per row of ``docs``: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``.  Tokens are the words between blanks,
    with A-Z in lower case, and one end; ``n_known`` of them occur in training
    texts.  ``base_score`` adds one to every word count.  Null and empty texts
    consist of their end.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        file = f.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    ends = rows.where("not held_out").count()
    counts = materialise(word_counts(rows.withColumn("training", ~F.col("held_out"))))
    sums = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("n"), F.count_if(F.col("trained") > 0).alias("v")).first()
    total, distinct = sums.n + ends, sums.v + (ends > 0)
    weights, end = piece_weights(counts, ends, file)
    lattice = text_function(lambda: lattice_score(weights), "double")(F.col("word"))
    scored = materialise(counts.withColumn("lattice", lattice).select(
        "word", "n", "trained", _with_own_count(F.col("lattice"), F.col("trained"), total, distinct).alias("score")))
    end = math.log((ends + distinct * math.exp(end)) / (total + distinct)) if total else end
    frequent = _frequent(counts)
    first = _text_sums(scored.where(frequent).collect())
    texts = materialise(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out",
                                    first("text").alias("sums")).select("row", "doc_id", "held_out", "sums.*"))
    others = texts.select("row", F.explode("others").alias("word")).join(scored.where(~frequent), "word")
    rest = others.groupBy("row").agg(
        F.count_if(F.col("trained") > 0).alias("more_known"), F.sum(F.log10(F.col("trained") + 1)).alias("more_counted"),
        F.sum("score").alias("more_scored"))
    added = lambda name: F.col(name) + F.coalesce(f"more_{name.removeprefix('n_')}", F.lit(0))
    base = added("counted") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(total + distinct + 1)
    return texts.drop("others").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (added("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        ((added("scored") + end) / math.log(10)).alias("score"))
