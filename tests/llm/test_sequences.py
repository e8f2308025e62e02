"""Token sequences written to record files and read back.  All texts are made up for the tests."""

import glob
import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordertide.llm import sequences


def crc32c(data: bytes) -> int:
    """Bit by bit, as the checksum is defined."""
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> int:
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums():
    assert crc32c(b"123456789") == 0xE3069283  # the published check value
    rng = random.Random(3)
    runs = [rng.randbytes(4 * n) for n in (1, 2, 31, 32, 33, 64, 65, 700, 1)]
    found = sequences.masked_checksums(np.frombuffer(b"".join(runs), "<u4"), np.array([len(r) // 4 for r in runs]))
    assert found.tolist() == [masked(r) for r in runs]


def test_frames():
    record = sequences.frame([b"abcd" * 3])[0]
    size = struct.pack("<Q", 12)
    assert record == size + struct.pack("<I", masked(size)) + b"abcd" * 3 + struct.pack("<I", masked(b"abcd" * 3))
    assert sequences.empty_record() == bytes(8) + struct.pack("<II", masked(bytes(8)), masked(b""))
    for at in (0, 5, 9, 14, 25):  # damage in the length, its checksum, the payload and its checksum
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            sequences.payloads(bytes(broken))
    with pytest.raises(ValueError):
        sequences.payloads(record[:-4])
    assert [len(x) for x in sequences.payloads(b"")] == [0, 0, 0]


def test_sequences_come_back_in_order(spark, tmp_path):
    rng = random.Random(5)
    words = ["order", "Été", "naïve", "éte", "ΣΑΣ", "it's", "<|endoftext|>", "a<|endoftext|>b", "漢字", "x1y22", "--", " ", "🙂", "a\x00b\x7f"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(60)]
    texts += [None, "", " \t\n", "tab\tand wide\x0bblank", "long " * 30_000, "x" * 5000, "漢" * 3000]
    rows = [(i * 7 % 101 - 20, t, "clash", 0) for i, t in enumerate(texts)] + [(None, "no id", "clash", 0), (5, "again", "", 0), (5, "again", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, offset long")
    folder = str(tmp_path / "made")
    sequences.write_sequences(docs, folder, file_bytes=20_000)
    sequences.write_index(spark, folder)
    index = sorted(sequences.read_index(spark, folder).collect(), key=lambda r: r.start)
    assert len({r.file for r in index}) > 3
    assert [r.doc_id for r in index] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x or 0))

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted((str(i), tuple(library.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, *_ in rows)
    held = {(r.file, r.offset): r for r in sequences.read_sequences(spark, folder).collect()}
    assert len(held) == len(rows)
    found, start = [], 0
    for r in index:
        ids = struct.unpack(f"<{r.n_tokens}I", held[r.file, r.offset].ids)
        assert r.start == start and held[r.file, r.offset].doc_id == r.doc_id
        found.append((str(r.doc_id), ids))
        start += r.n_tokens
    assert sorted(found) == expected

    for r in rng.sample(index, 10):  # single records, in any order
        with open(glob.glob(f"{folder}/records/{r.file}")[0], "rb") as f:
            assert zlib.crc32(sequences.read_record(f, r.offset, r.length).tobytes()) == zlib.crc32(held[r.file, r.offset].ids)


def test_files_stay_small(spark, tmp_path):
    """A reader holds a whole file, so by default even 20 MB of text is dealt over several."""
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('a ', 250000) || id AS text")
    sequences.write_sequences(docs, str(tmp_path / "made"))
    sizes = [os.path.getsize(f) for f in glob.glob(f"{tmp_path}/made/records/part-*")]
    assert sum(sizes) > 20_000_000 and max(sizes) < 10_000_000


def test_large_ids_take_four_bytes(spark, tmp_path):
    folder = str(tmp_path / "made")
    sequences.write_sequences(spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string"), folder, end_id=70_000)
    assert {bytes(r.ids) for r in sequences.read_sequences(spark, folder).collect()} == {struct.pack("<I", 70_000)}


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "made")
    sequences.write_sequences(spark.createDataFrame([], "doc_id long, text string"), folder)
    sequences.write_index(spark, folder)
    assert sequences.read_index(spark, folder).count() == 0
    assert sequences.read_sequences(spark, folder).count() == 0
