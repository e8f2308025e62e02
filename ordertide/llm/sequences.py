"""Token sequences in files of length-delimited binary records, with an index beside them.

A record is its payload's length (8 bytes), a masked CRC-32C of the length, the
payload and a masked CRC-32C of the payload, all little-endian: the framing that
common training loaders read.  An empty record follows every sequence, so files
consist of whole records although Spark's text writer puts a separator there.

The payload starts with 32-bit words: whether the document has an id, the low
and high half of that id, the number of token ids and the bytes of each.  The
ids follow, in two bytes each where the vocabulary has no larger ones, and
zeros up to a full word.
"""

from __future__ import annotations

import functools
import json
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from ordertide.llm.tokens import WordBpe, _byte_letters

#: Bytes of text that make one file, about.
FILE_BYTES = 8 << 20
#: Records that are made or checked together, and the size (bytes of text or words) after which a block of them ends.
BLOCK_RECORDS, BLOCK_SIZE = 1000, 1 << 20
#: Words that one checksum step takes from every record at once.
CHUNK = 32
HEAD_WORDS = 5
RECORDS, INDEX = "records", "index"


@functools.cache
def _skip(power: int) -> tuple[np.ndarray, np.ndarray]:
    """How a CRC-32C register moves over 2**power words of zeros, by its low and high half."""
    if power:
        images = _move(_move(np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32)), power - 1), power - 1)
    else:
        images = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
        for _ in range(32):
            images = (images >> 1) ^ np.where(images & 1, np.uint32(0x82F63B78), np.uint32(0))
    halves = []
    for half in (images[:16], images[16:]):
        table = np.zeros(1, np.uint32)
        for image in half:
            table = np.concatenate([table, table ^ image])
        halves.append(table)
    return halves[0], halves[1]


def _move(register: np.ndarray, power: int) -> np.ndarray:
    low, high = _skip(power)
    return low[register & 0xFFFF] ^ high[register >> 16]


def _move_by(register: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each register moved over its own number of zero words."""
    for power in range(int(words.max(initial=0)).bit_length()):
        there = np.flatnonzero(words >> power & 1)
        register[there] = _move(register[there], power)
    return register


def masked_checksums(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each run of 32-bit words; ``lengths``, all above zero, cut ``words`` into runs.

    Checksums are linear, so every run is cut into chunks that advance side by
    side; each chunk's register then moves to the end of its run.
    """
    if not len(lengths):
        return np.empty(0, np.uint32)
    chunks = -(-lengths // CHUNK)
    ends = np.cumsum(chunks)
    table = np.zeros(int(ends[-1]) * CHUNK, np.uint32)
    table[np.arange(len(words)) + np.repeat(ends * CHUNK - np.cumsum(lengths), lengths)] = words
    table = table.reshape(-1, CHUNK)
    register = np.zeros(len(table), np.uint32)
    for column in range(CHUNK):
        register = _move(register ^ table[:, column], 0)
    register = _move_by(register, (np.repeat(ends, chunks) - np.arange(len(table)) - 1) * CHUNK)
    crc = np.bitwise_xor.reduceat(register, ends - chunks)
    crc ^= ~_move_by(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def blocks(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Neighbouring records that are handled together, so that memory doesn't grow with their number."""
    sums, first = np.cumsum(lengths), 0
    while first < len(lengths):
        before = sums[first - 1] if first else 0
        last = max(first + 1, min(first + BLOCK_RECORDS, int(np.searchsorted(sums, before + BLOCK_SIZE, "right"))))
        yield first, last
        first = last


def frame(payloads: list[bytes]) -> list[bytes]:
    """The record of each payload, whose length is a multiple of four above zero."""
    sizes = np.array([len(p) for p in payloads], np.int64)
    of_sizes = masked_checksums(sizes.astype("<u8").view("<u4"), np.full(len(sizes), 2))
    of_payloads = masked_checksums(np.frombuffer(b"".join(payloads), "<u4"), sizes // 4)
    return [struct.pack("<QI", len(p), a) + p + struct.pack("<I", b)
            for p, a, b in zip(payloads, of_sizes.tolist(), of_payloads.tolist())]


def empty_record() -> bytes:
    of_size = int(masked_checksums(np.zeros(2, np.uint32), np.array([2]))[0])
    return struct.pack("<QII", 0, of_size, 0xA282EAD8)


def payloads(file: bytes | pa.Buffer, name: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a file, and where each payload that is not empty starts and how many words it has.

    Raises ``ValueError`` where a length or a checksum is wrong.
    """
    if len(file) % 4:
        raise ValueError(f"{name} ends within a record")
    words, at, places = np.frombuffer(file, "<u4"), 0, []
    while at < len(words):
        size = struct.unpack_from("<Q", file, at * 4)[0] if at + 4 <= len(words) else len(file)
        if size % 4 or at + 4 + size // 4 > len(words):
            raise ValueError(f"{name} ends within a record, or a length in it is damaged")
        places.append((at, size // 4))
        at += 4 + size // 4
    starts, lengths = np.array(places, np.int64).reshape(-1, 2).T
    heads = words[np.add.outer(starts, np.arange(2)).ravel()]
    if not np.array_equal(masked_checksums(heads, np.full(len(starts), 2)), words[starts + 2]):
        raise ValueError(f"a length in {name} is damaged")
    starts, lengths = starts[lengths > 0] + 3, lengths[lengths > 0]
    for first, last in blocks(lengths):
        a, n = starts[first:last], lengths[first:last]
        held = np.concatenate([words[x:y] for x, y in zip(a.tolist(), (a + n).tolist())])
        if not np.array_equal(masked_checksums(held, n), words[a + n]):
            raise ValueError(f"a record in {name} is damaged")
    return words, starts, lengths


class _Remembered(dict):
    """Results of ``make`` by key; at most ``limit`` of them, of short keys, are kept."""

    def __init__(self, make: Callable[[str], bytes], limit: int = 400_000):
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        found = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = found
        return found


@functools.lru_cache(maxsize=1)
def text_ids(spec: str, size: int = 4) -> Callable[[str], bytes]:
    """Function from a text to its token ids, in ``size`` bytes each.

    Texts are cut into pieces as a whole, and only the ids of pieces are
    remembered.  A worker keeps the function, so small files don't cost a new
    start each.
    """
    model, rules, letters = Tokenizer.from_str(spec).model, WordBpe(json.loads(spec)), _byte_letters()
    code = "H" if size == 2 else "I"

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{code}", *ids)

    def of_piece(piece: str) -> bytes:
        # Visible ASCII stands for itself.
        plain = piece.isascii() and piece.isprintable()
        return packed([t.id for t in model.tokenize(piece if plain else "".join(map(letters.__getitem__, piece.encode())))])

    pieces = _Remembered(of_piece)

    def of_text(text: str) -> bytes:
        parts = rules.cuts.split(text) if rules.cuts and "<" in text else [text]
        return b"".join([packed([rules.special[part]]) if part in rules.special else
                         b"".join(map(pieces.__getitem__, rules.pieces(part))) for part in parts])

    return of_text


def write_sequences(docs: DataFrame, folder: str, path: str | None = None, end_id: int = 1, id_col: str = "doc_id",
                    text_col: str = "text", file_bytes: int = FILE_BYTES) -> None:
    """Encode every text and write the sequences to ``folder`` in ascending order of their ids.

    ``path`` is a tokenizer file whose words end at blanks, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; no special
    tokens are added but ``end_id`` after each text.  Null and empty texts are
    that token alone.  Rows without an id come first, rows that share one lie
    side by side.  ``docs`` without rows gives files without records.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    size = 2 if max(end_id, Tokenizer.from_str(spec).get_vocab_size() - 1) < 1 << 16 else 4
    last = end_id.to_bytes(size, "little")

    def payload(doc_id: int | None, ids: bytes) -> bytes:
        return struct.pack("<IqII", doc_id is not None, doc_id or 0, len(ids) // size, size) + ids + bytes(-len(ids) % 4)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = text_ids(spec, size)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for first, end in blocks(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)):
                names = batch.column(0).slice(first, end - first).to_pylist()
                made = frame([payload(i, ids((t or b"").decode()) + last)
                              for i, t in zip(names, texts.slice(first, end - first).to_pylist())])
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = "doc_id", F.xxhash64("text")
    rows = rows.repartitionByRange(total // file_bytes + 1, *order).sortWithinPartitions(*order)
    rows.mapInArrow(records, "value binary").select(F.col("value").cast("string")).write.options(
        encoding="ISO-8859-1", lineSep=empty_record().decode("latin-1"), maxRecordsPerFile=0).text(f"{folder}/{RECORDS}")


def _ids(payload: np.ndarray) -> np.ndarray:
    count, size = payload[3:HEAD_WORDS].tolist()
    return payload[HEAD_WORDS:].view(f"<u{size}")[:count].astype("<u4")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every sequence of a folder: ``file, offset, length`` (of its record, in bytes), ``doc_id, ids``.

    ``ids`` are little-endian 32-bit numbers.  A damaged file fails the query.
    """
    names = ["file", "offset", "length", "doc_id", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, starts, lengths = payloads(content.as_buffer(), name)
                for first, last in blocks(lengths):
                    a, n = starts[first:last], lengths[first:last]
                    ids = (words[a + 2].astype(np.int64) << 32) | words[a + 1]
                    ends = (a + n).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name] * len(a)), pa.array((a - 3) * 4), pa.array((n + 4) * 4),
                        pa.array(ids, mask=words[a] == 0),
                        pa.array([_ids(words[x:y]).tobytes() for x, y in zip(a.tolist(), ends)], pa.binary())], names)

    files = spark.read.format("binaryFile").load(f"{folder}/{RECORDS}")
    return files.select(F.element_at(F.split("path", "/"), -1), "content").mapInArrow(
        run, "file string, offset long, length long, doc_id long, ids binary")


def write_index(spark: SparkSession, folder: str) -> None:
    """Write where each sequence lies, for reads in any order.

    The index holds ``file, offset, length, doc_id, start, n_tokens``; ``start``
    counts the ids of all sequences before it.  Totals are added up within each
    file, then over the files.
    """
    found = read_sequences(spark, folder).select("file", "offset", "length", "doc_id",
                                                 (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
    found.write.parquet(f"{folder}/{INDEX}-places")
    places = spark.read.parquet(f"{folder}/{INDEX}-places")
    before = Window.orderBy(F.regexp_extract("file", "part-([0-9]+)", 1).cast("long")).rowsBetween(
        Window.unboundedPreceding, -1)
    # One row for each file: the only window over all rows.
    files = places.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file").orderBy("offset")
    places.join(files, "file").select(
        "file", "offset", "length", "doc_id", (F.col("base") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("start"),
        "n_tokens").write.parquet(f"{folder}/{INDEX}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that ``write_index`` wrote."""
    return spark.read.parquet(f"{folder}/{INDEX}")


def read_record(file, offset: int, length: int) -> np.ndarray:
    """The token ids of one record of an open file, by its place in the index."""
    file.seek(offset)
    words, starts, lengths = payloads(file.read(length), getattr(file, "name", ""))
    return _ids(words[starts[0]:starts[0] + lengths[0]])
