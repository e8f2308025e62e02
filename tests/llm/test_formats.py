"""Operators that write and read a format back.  All texts are made up for the tests."""

import gzip
import hashlib
import json
import os
import random
import re
import subprocess
import sys
import time

import pytest

from ordertide.llm import chat, pseudonyms, tokens, warc

KEY = b"a key for tests"


def test_permutation_is_reversible():
    for size in (1, 2, 10, 1000):
        moved = [pseudonyms.permute(i, size, KEY, "x") for i in range(size)]
        assert sorted(moved) == list(range(size))
        assert [pseudonyms.permute(i, size, KEY, "x", back=True) for i in moved] == list(range(size))


def test_many_values_in_one_text_are_replaced_in_order():
    # Made-up addresses and dates, some inside secrets.
    text = " ".join(f"u{i}@example.com 2020-01-{i % 28 + 1:02} password=ab2020-01-02" for i in range(6000))
    start = time.process_time()
    new, kinds = pseudonyms.pseudonyms(text, KEY)
    assert kinds == ["email", "date", "secret"] * 6000 and len(new) == len(text)
    assert time.process_time() - start < 10


LOGGED_RUN = """
import sys
from pyspark.sql import SparkSession
from ordertide.llm import pseudonyms
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.compress", "false")
         .config("spark.eventLog.dir", sys.argv[1]))
spark = (spark.config("spark.pseudonym.secret", sys.argv[2]) if sys.argv[2] else spark).getOrCreate()
docs = spark.createDataFrame([(1, "a@example.com")], "doc_id long, text string")
pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark)).collect()
print("key:" + pseudonyms.session_key(spark).decode())
spark.stop()
"""


@pytest.mark.parametrize("given", ["", "a made-up key"])
def test_the_key_is_not_in_the_event_log(tmp_path, given):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    run = subprocess.run([sys.executable, "-c", LOGGED_RUN, str(tmp_path), given], cwd=root, capture_output=True, text=True, check=True)
    key = run.stdout.split("key:")[1].strip()
    logged = "".join(p.read_text() for p in tmp_path.rglob("*") if p.is_file() and p.suffix != ".crc")
    assert "SparkListenerJobStart" in logged and key not in logged and (key == given if given else len(key) == 64)


def test_pseudonyms_keep_their_format_and_link(spark):
    # Invented values; the card, account and social security numbers are well-known examples.
    text = ("joe.doe42@mail.example +1 (988) 555-2485 card 4111 1111 1111 1111 at 42.144.35.254. on 1984-02-29, "
            "29.02.1984; GB82 WEST 1234 5698 7654 32 password=b7db7aa4a5fcc78305 078-05-1120")
    docs = spark.createDataFrame([(1, text), (2, "again 4111-1111-1111-1111"), (3, None), (4, "plain 1234 text"), (5, "")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, KEY).collect()}
    assert found[1].kinds == ["email", "phone", "card", "ip address", "date", "date", "iban", "secret", "social security"]
    new = found[1].text
    assert not set(text.split()) & set(new.split()) - {"card", "at", "on", "+1"}
    assert pseudonyms.pseudonyms(new, KEY)[1] == found[1].kinds  # every pseudonym is valid again
    card = new.split("card ")[1][:19]
    assert found[2].text == "again " + card.replace(" ", "-")
    assert (found[3].text, found[4].text, found[5].text) == (None, "plain 1234 text", "")


def test_names_and_secrets_in_any_script_are_replaced():
    # Invented addresses and passwords.
    for text, kind in (("josé@example.com", "email"), ("用户@example.com", "email"), ("password=contraseña1", "secret"),
                       ("password=пароль٣٤", "secret")):
        new, kinds = pseudonyms.pseudonyms(text, KEY)
        value, made = (re.sub("@.*|.*=", "", x) for x in (text, new))
        assert kinds == [kind] and made != value and len(made) == len(value)
        assert [c.isascii() for c in made] == [c.isascii() for c in value]
        assert pseudonyms.pseudonyms(new, KEY)[1] == kinds
    linked = pseudonyms.pseudonyms("john@example.com", KEY)[0]
    assert pseudonyms.pseudonyms("请联系john@example.com谢谢", KEY) == (f"请联系{linked}谢谢", ["email"])


def test_values_alone_in_a_text_are_replaced_as_a_whole():
    # Invented credentials and numbers; the card number is a well-known example.
    rng = random.Random(9)
    long = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFG0123456789") for _ in range(5000))
    for text, kind in (("api_key=sk-abc123def456", "secret"), ("secret: ab+/cd12EF34", "secret"),
                       ("token:  abcdefgh12", "secret"), (f"token={long}", "secret"), ("+45 12 34 56 78", "phone"),
                       ("41 11 11 11 11 11 11 11", "card")):
        new, kinds = pseudonyms.pseudonyms(text, KEY)
        assert kinds == [kind] and new != text and len(new) == len(text)
    same = sum(a == b for a, b in zip(pseudonyms.pseudonyms(f"token={long}", KEY)[0][-4000:], long[-4000:]))
    assert same < 1000


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(3)
    letters = "aA 'sSt\n\t ΣσİẞéÉ1٣²½!?_<|>中文字é \x1c\x85🙂ﬁ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += ["x<|endoftext|>y <|StartOfText|>", "中" * 300 + "a" * 700 + "thingand" * 40, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in tokens.encode(docs).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids and found[i].decoded == library.decode(ids, skip_special_tokens=False)


def made_conversations():
    rng = random.Random(5)
    marks = ["</s>", "[INST]", "[/INST]", "<|end|>", "<|start|>user<|message|>", "<\\|", "[\\INST]", "<", "|", "\\", "a b", "\n", "é🙂"]
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", None, "tool"]) if turn else rng.choice(["system", "user"]),
             rng.choice([None, "", *["".join(rng.choice(marks) for _ in range(rng.randint(1, 40))) for _ in range(6)]]))
            for conv in range(30) for turn in range(rng.randint(1, 12))]
    return rows + [(None, 0, "user", "x"), (None, None, None, None)]


@pytest.mark.parametrize("budget", [60, 1024])
def test_conversations_read_back(spark, budget):
    rows = made_conversations()
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                budget, budget // 4)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        expected.append((conv, len(turns), digest(said), len(loss), digest(loss)))
    found = chat.conversation_digests(windows).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    if budget == 60:
        assert windows.where("window > 0 and new_at > 0").count()


def test_archives_hold_every_page(spark, tmp_path):
    pages = [(5, "http://a.example/x y", "<p>é</p>" * 40), (2, None, "<p>é</p>" * 40), (9, "u", "short"), (8, "u", "short"),
             (7, "u", None), (7, "u", None), (None, "u", "<p>é</p>" * 40), (11, "u", "WARC/1.1\r\n\r\n" * 50)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.archive_pages(table, str(tmp_path)).collect()
    full = lambda html: (len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest())
    expected = [(i, *full(html), *(("revisit", 2) if i == 5 else ("response", None))) for i, _, html in pages]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    # Any record opens alone, at the place that the index names.
    for folder in (tmp_path / "records").glob("archive=*"):
        files = {p.parent.name: p.read_bytes() for p in folder.glob("part=*/part-*")}
        for line in gzip.decompress(files["part=index"]).splitlines():
            place = json.loads(line)
            record = gzip.decompress(files["part=warc"][place["offset"]:place["offset"] + place["length"]])
            assert record.startswith(b"WARC/1.1\r\n") and place["id"].encode() in record


def test_large_records_and_damaged_streams():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: %d\r\n\r\n"
    body = random.Random(0).randbytes(1000) * 17_000
    whole = record % len(body) + body + b"\r\n\r\n"
    stream = gzip.compress(whole, 1) + gzip.compress(record % 0 + b"\r\n\r\n")
    archive, index = warc.normalise(stream)
    assert [x["offset"] for x in index] == [0, index[0]["length"]] and gzip.decompress(archive[:index[0]["length"]]) == whole
    only = archive[:index[0]["length"]]
    assert gzip.decompress(warc._without_last_zero(only) + b"\0") == whole
    with pytest.raises(ValueError):
        warc.normalise(stream[:2000])
