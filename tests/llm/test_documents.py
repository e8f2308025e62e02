"""Document operators against brute-force versions.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from ordertide.llm import components, contamination, language, licenses, likelihood, near_duplicates, quality

DOCS = "doc_id long, text string, kept string, component_id string"


def frame(spark, texts, schema=DOCS):
    """Documents with further columns whose names the operators use as well."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], schema)


def made_texts(seed, n=60, words=40):
    """Random texts with exact copies, near copies, odd ones and repeated rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, words))) for _ in range(n)]
    for _ in range(2 * n):
        copy = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n", "\t "]).join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts += [None, "", " \n", "one", "One", "one two three four", "ONE two three FOUR", "a\xa0b c d e f"]
    rows = [(i + 5, t) for i, t in enumerate(texts)]
    return rows + rows[3:5]


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(tokens[i:i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()


def brute_groups(rows):
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return sets, group


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 60])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(components, "LINKS_PER_TASK", block)
    rows = made_texts(block)
    sets, group = brute_groups(rows)
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), group[i], group[i] == i) for i, _ in rows)


def test_short_texts_meet_longer_near_copies(spark):
    """Texts of 49 to 68 shingles inside texts of up to a third more, around the length of a sketch."""
    rng, rows = random.Random(7), []
    for short in range(49, 69):
        for _ in range(8):
            long = short * 4 // 3 - rng.randint(0, 1)
            said = [f"{len(rows)}w{i}" for i in range(long + 4)]
            rows += [(len(rows), " ".join(said[:short + 4])), (len(rows) + 1, " ".join(said))]
    sets, group = brute_groups(rows)
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), group[i], group[i] == i) for i, _ in rows)


def test_near_duplicates_of_nothing_and_without_id(spark):
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0
    found = near_duplicates.near_duplicates(frame(spark, [(None, "a b c d e f"), (3, "a b c d e f")])).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 2, 3, True), (None, 2, None, True)]


def brute_hits(text, items, window):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = find(text), set(), set()
    for item, said in items:
        said = find(said)
        size = min(window, len(said))
        windows = {tuple(said[i:i + size]) for i in range(len(said) - size + 1)} if said else set()
        for i in range(len(words) - size + 1 if said else 0):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(map(str, found))


@pytest.mark.parametrize("automaton_words", [contamination.AUTOMATON_WORDS, 40])
def test_passages_equal_brute_force(spark, monkeypatch, automaton_words):
    monkeypatch.setattr(contamination, "AUTOMATON_WORDS", automaton_words)
    rng = random.Random(4)
    words = ["aa", "b1", "Ccc", "dé", "e"]
    say = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(words) for _ in range(n))
    items = [(i, say(rng.randint(4, 14))) for i in range(12)] + [(70, None), (71, "?!"), (72, "zz zz zz")]
    rows = [(i, say(rng.randint(0, 60))) for i in range(40)] + [(90, None), (91, ""), (92, "!zz ZZ, zz zz"), (92, "q")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(frame(spark, rows), table, window=6).select(
        "doc_id", "n_words", contamination.words_in("passages"), "items").collect()
    assert sorted(map(tuple, found)) == sorted((i, *brute_hits(t, items, 6)) for i, t in rows)


def test_removed_passages_leave_the_rest(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before é this, {item.upper()}! And many more words follow after it, enough of them to stay here."),
            (2, f"{item} end"), (3, "clean text"), (4, None)]
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = {r.doc_id: r.text for r in contamination.remove_passages(frame(spark, rows), table).collect()}
    assert left == {1: "Before é this, ! And many more words follow after it, enough of them to stay here.",
                    3: "clean text", 4: None}


def test_removal_does_not_depend_on_the_number_of_automata(spark, monkeypatch):
    rng = random.Random(6)
    say = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    items = [say(14) for _ in range(30)]
    rows = []
    for i in range(60):
        a, b = rng.sample(items, 2)
        items.append(a[5:] + b[:5])  # overlaps both where they adjoin
        rows.append((i, " ".join(say(rng.randint(5, 40)) + a + say(rng.choice([0, 0, 9])) + b) + ", the end"))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = []
    for size in (contamination.AUTOMATON_WORDS, 250):
        monkeypatch.setattr(contamination, "AUTOMATON_WORDS", size)
        left = contamination.remove_passages(frame(spark, rows), table).collect()
        found.append(sorted((r.doc_id, r.text) for r in left))
    assert 0 < len(found[0]) < len(rows) and found[0] == found[1]


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_quality_counts_equal_brute_force(spark):
    rows = made_texts(8, 20) + [(900, "a b c d e f\na b c d e f\n\n \n \n#$ x"), (901, "x " * 40), (902, "é 🙂 <|>" * 20)]
    docs = frame(spark, rows).withColumnRenamed("kept", "lang")
    found = quality.judge_quality(docs).collect()
    assert sorted((r.doc_id, *r[1:7]) for r in found) == sorted((i, *brute_counts(t)) for i, t in rows)
    assert quality.judge_quality(docs.limit(0)).count() == 0


def speech(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.choice([1, 1, 2, 3]))) for _ in range(n))


LANGUAGES = {"north": ["the", "an", "ing", "er", "ou"], "south": ["os", "la", "ción", "que", "er"]}


def test_unusual_texts_are_rejected_and_clean_ones_kept(spark):
    rng = random.Random(1)
    clean = [(i, speech(rng, s, 120), lang) for i, (lang, s) in enumerate(LANGUAGES.items()) for i in range(i, 80, 2)]
    odd = [(100, " ".join(w + "$%#" for w in speech(rng, LANGUAGES["north"], 120).split()), "north"),
           (101, " ".join(str(rng.random()) for _ in range(100)), "south")]
    found = quality.judge_quality(spark.createDataFrame(clean + odd, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {100, 101}



def test_small_languages_are_kept_and_verdicts_do_not_depend_on_partitions(spark):
    rng = random.Random(4)
    arabic = ["ال", "ية", "من", "في", "ون"]
    rows = [(i, speech(rng, LANGUAGES["north"], 60), "north") for i in range(600)]
    rows += [(1000 + i, speech(rng, arabic, 60), "few texts") for i in range(8)]
    rows += [(2000 + i, speech(rng, LANGUAGES["south"], 60), "more texts") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [sorted(map(tuple, quality.judge_quality(docs.repartition(n)).collect())) for n in (1, 50)]
    assert found[0] == found[1] and all(row[-1] for row in found[0])


def brute_distance(p, q):
    p, q = ({k: n / sum(x.values()) for k, n in x.items() if n} for x in (p, q))
    half = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in {*p, *q}}
    return sum(n * math.log2(n / half[k]) for x in (p, q) for k, n in x.items()) ** 0.5 / 2 ** 0.5


def test_word_distances_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(quality, "COUNTED_WORDS", 30)
    rng = random.Random(5)
    rows = [(i, speech(rng, LANGUAGES[lang], 80), lang) for i in range(40) for lang in LANGUAGES]
    counts = {lang: Counter(w for _, text, of in rows if of == lang for w in text.encode().translate(quality.PLAIN).split())
              for lang in LANGUAGES}

    def histogram(words, common):
        return Counter(w if w in common else None for w in words.elements())

    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for (_, text, _), row in zip(rows, quality.judge_quality(docs).collect()):
        own, far = Counter(text.encode().translate(quality.PLAIN).split()), []
        for usual in counts.values():
            common = sorted(usual, key=lambda w: (-usual[w], w))[:quality.COMMON_WORDS]
            far.append(brute_distance(histogram(own, common), histogram(usual, common)))
        assert row.word_distance == pytest.approx(min(far))


def test_held_out_languages_are_recognised(spark):
    rng = random.Random(2)
    rows = [(i, speech(rng, LANGUAGES[lang], 30), lang) for i in range(100) for lang in LANGUAGES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(500, None, "x"), (501, "12 .", "x"), (502, "中文", "x")], docs.schema)
    found = language.identify_language(docs.where("doc_id >= 50").union(odd), docs.where("doc_id < 50")).collect()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (500, 501)} == {500: "und", 501: "und"}
    truth = [lang for i, _, lang in rows if i >= 50]
    assert [r.lang_pred for r in found][:100] == truth and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_languages_in_many_scripts_are_recognised(spark):
    rng = random.Random(3)
    letters = {"latin": (0x61, 26), "greek": (0x3B1, 25), "cyrillic": (0x430, 32), "han": (0x4E00, 900), "other han": (0x5200, 900)}
    rows = [(i, speech(rng, [chr(first + k) for k in range(n)], 8 if lang == "latin" and i < 20 else 60), lang)
            for i in range(40) for lang, (first, n) in letters.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(docs.where("doc_id >= 20"), docs.where("doc_id < 20")).collect()
    assert [r.lang_pred for r in found] == [lang for i, _, lang in rows if i >= 20]


def test_lattice_adds_up_all_segmentations():
    import math
    weights = {f"<0x{b:02X}>": math.log(1e-4) for b in range(256)}
    pieces = {"▁": .1, "a": .2, "b": .1, "ab": .05, "▁a": .03, "▁ab": .02, "ba": .04}
    weights |= {p: math.log(x) for p, x in pieces.items()}

    def ways(text):
        if not text:
            return 1.0
        total = sum(x * ways(text[len(p):]) for p, x in pieces.items() if text.startswith(p))
        return total if text[0] in pieces else total + 1e-4 ** len(text[0].encode()) * ways(text[1:])

    for word in ("a", "ab", "abab", "baé", "é"):
        assert math.isclose(likelihood.lattice_score(weights)(word.encode()), math.log(ways("▁" + word)), rel_tol=1e-9)


@pytest.mark.parametrize("frequent", [likelihood.FREQUENT_WORDS, 5])
def test_word_model_equals_brute_force(spark, monkeypatch, frequent):
    import math
    from collections import Counter
    from pyspark.sql import functions as F
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent)
    rows = made_texts(3, 20)
    split = lambda t: [w for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    counts = Counter(w for i, t in rows if i % 3 for w in [*split(t), None])
    n, v = sum(counts.values()), len(counts)
    expected = [(i, len(split(t)) + 1, sum(w in counts for w in [*split(t), None]), n,
                 round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*split(t), None]), 6)) for i, t in rows]
    found = likelihood.score_texts(frame(spark, rows), F.col("doc_id") % 3 == 0).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == sorted(expected)
    assert all(r.score < 0 for r in found)


def test_license_notices(spark):
    filler = "some words about nothing " * 30
    rows = [(i, f"{filler}\n{notice}.\n{filler}") for i, (_, notice) in enumerate(licenses.NOTICES)]
    rows += [(100, filler), (101, None), (102, ""), (103, "a driving license was lost with the software")]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(frame(spark, rows)).collect()}
    assert {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)} <= found
    assert not {i for i, _ in found} & {100, 101, 102, 103}


def test_reserved_rights_and_copyright_lines(spark):
    around = [("", ""), ("one two three four five ", " six seven eight nine ten"), ("a b ", ""), ("", " a b c")]
    rows = [(i, f"{a}All rights reserved.{b}") for i, (a, b) in enumerate(around)]
    rows += [(10 + i, f"{a}{line}{b}") for i, (a, b) in enumerate(around) for line in ("Copyright (c) 1999", "© Copyright 2021")]
    rows += [(20, "Copyright © 2019-2023 Example Ltd. All Rights Reserved"), (21, "all rights were reserved by copyright law")]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(frame(spark, rows)).collect()}
    assert found == {(i, "All-rights-reserved") for i in (0, 1, 2, 3, 20)} | {(i, "Copyright") for i in (10, 11, 12, 13, 20)}


def test_every_matching_window_has_a_sign():
    for _, notice in licenses.NOTICES:
        words = re.findall(r"\w+", notice.lower())
        runs = [words[i:i + licenses.SHINGLE] for i in range(len(words) - licenses.SHINGLE + 1)]
        signed = sum(any(w.startswith(licenses.SIGNS) for w in run) for run in runs)
        assert signed > (1 - licenses.CONTAINED) * len(runs), notice
