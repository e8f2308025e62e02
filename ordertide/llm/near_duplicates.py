"""Near-duplicate documents by bottom-k sketches of their 5-word shingles.

One hash function orders all shingles.  A document keeps its 64 smallest
hashes.  Inverted lists of the retained values bring documents together,
sketches estimate the similarity of what met, and full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from ordertide.llm.components import connected, materialise
from ordertide.llm.texts import WordHashes, of_texts, shingle_set, text_function, words

SKETCH = 64
#: Of the 64 smallest hashes of a union, two texts with a similarity of 0.75 share 48 on average (deviation 3.5) and
#: fewer than 32 about once in 500,000 pairs.
SHARED = 32
#: Pairs estimated below this are not compared in full; it lies 4.6 deviations under 0.75.
ESTIMATE = 0.5
#: Shingles that a task compares at a time; a larger family of texts is compared block by block.
BLOCK_SHINGLES = 4_000_000


def _sketcher():
    hashes = WordHashes()

    def sketch(text: bytes | None) -> tuple:
        found = shingle_set(words(text), hashes)
        key = xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None
        return key, len(found), found[:SKETCH].view(np.int64).tolist()

    return sketch


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, set_key, n_shingles, sketch``: equal sets have equal keys; a text without words has none."""
    sketch = text_function(_sketcher, "struct<set_key: binary, n_shingles: long, sketch: array<long>>")
    return of_texts(docs, sketch, id_col, text_col)


def _families(sets: DataFrame) -> DataFrame:
    """``(node, component)`` of texts that may be linked, from inverted lists of retained values.

    Two linked texts share at least SHARED retained values, so they also share
    one among the rarest SKETCH - SHARED + 1 of either text.  Only those enter
    the lists, which keeps passages that many texts quote out of them.  A text
    of up to 0.75 * SKETCH shingles is linked only with texts whose sketches
    are complete as well, so a quarter of its values and one more are enough.
    All members of a list point at its smallest member.
    """
    values = sets.select("node", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    met = values.join(common, "value")
    # Values of one text alone are its rarest and come first; they only push the others back.
    rank = F.row_number().over(Window.partitionBy("node").orderBy("df", "value"))
    alone = F.col("k") - F.count("*").over(Window.partitionBy("node"))
    allowed = F.when(F.col("k") <= 0.75 * SKETCH, F.floor(F.col("k") * 0.25) + 1).otherwise(SKETCH - SHARED + 1)
    listed = materialise(met.withColumn("place", rank + alone).where(F.col("place") <= allowed).select("node", "value"))
    heads = listed.groupBy("value").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    return connected(listed.join(heads, "value").select(F.col("node").alias("a"), F.col("head").alias("b")))


def _compare(sets: list[np.ndarray], ids: np.ndarray, block: np.ndarray, across: bool) -> list[tuple[int, int]]:
    """Links that connect every two texts joined by chains of similar texts.

    Texts already joined are not compared again.  ``across`` compares only
    texts of different blocks.
    """
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    flat, starts = np.concatenate(sets), np.r_[0, np.cumsum(sizes)[:-1]]
    distinct, code = np.unique(flat, return_inverse=True)
    kept = [x[:SKETCH] for x in sets]
    kept_sizes = np.minimum(sizes, SKETCH)
    kept_starts = np.r_[0, np.cumsum(kept_sizes)[:-1]]
    kept_flat = np.concatenate(kept)
    kept_code = np.searchsorted(distinct, kept_flat)
    limit = np.array([x[-1] if len(x) == SKETCH else np.iinfo(np.uint64).max for x in kept], np.uint64)
    group, links = np.arange(n), []
    marked = np.zeros(len(distinct), bool)
    for i in range(n - 1):
        open_ = group != group[i]
        open_[:i] = False
        if across:
            open_ &= block != block[i]
        if not open_.any():
            continue
        # Both sketches are complete up to the smaller of their largest values: estimate from what lies below it.
        mine = kept_code[kept_starts[i]:kept_starts[i] + kept_sizes[i]]
        marked[mine] = True
        shared = np.add.reduceat(marked[kept_code], kept_starts, dtype=np.int64)
        marked[mine] = False
        bound = np.minimum(limit, limit[i])
        of_mine = np.searchsorted(kept[i], bound, side="right")
        of_other = np.add.reduceat(kept_flat <= np.repeat(bound, kept_sizes), kept_starts, dtype=np.int64)
        open_ &= shared >= ESTIMATE * (of_mine + of_other - shared)
        near = np.flatnonzero(open_)
        if not len(near):
            continue
        full = code[starts[i]:starts[i] + sizes[i]]
        marked[full] = True
        for j in near:
            if group[j] == group[i]:
                continue
            both = int(np.count_nonzero(marked[code[starts[j]:starts[j] + sizes[j]]]))
            if 100 * both >= 75 * (int(sizes[i] + sizes[j]) - both):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
        marked[full] = False
    return links


def _family_links(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, sets, ids, blocks = WordHashes(), [], [], []
    for batch in batches:
        ids += batch.column("node").to_pylist()
        blocks += batch.column("block").to_pylist()
        sets += [shingle_set(words(x.as_py()), hashes) for x in batch.column("text").cast(pa.binary())]
    have = [i for i, x in enumerate(sets) if len(x)]
    links = []
    if len(have) > 1:
        across = key[1].as_py() != key[2].as_py()
        links = _compare([sets[i] for i in have], np.array(ids)[have], np.array(blocks)[have], across)
    yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()),
                                      "b": pa.array([x for _, x in links], pa.int64())})


def _verified(docs: DataFrame, sets: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between different texts, confirmed on full shingle sets.

    A family above BLOCK_SHINGLES is dealt into blocks, and every two blocks
    meet in a task of their own.
    """
    members = families.join(sets.select("node", "n_shingles"), "node")
    volume = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(volume, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    texts = docs.join(members.select("node", "component", "block", "blocks"), docs.doc_id == members.node)
    met = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "node", "text")
    return met.groupBy("component", "low", "high").applyInArrow(_family_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id,
    kept``.  ``component_id`` is the smallest id reachable over links and
    ``kept`` marks it.  Words are split at blanks after lower-casing A-Z; a
    text of fewer than five words is one shingle.  Null, empty and blank texts
    have no shingles and are linked with nothing.  Rows that repeat an id are
    one document with the links of all of them; a row with a null id keeps a
    null component and is kept.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialise(sketches(docs))
    named = signed.where("doc_id is not null and set_key is not null")
    sets = materialise(named.groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")))
    copies = (named.select("doc_id", "set_key").join(sets.select("set_key", "node"), "set_key")
              .where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    links = _verified(docs, sets, _families(sets))
    found = connected(copies.union(links))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
