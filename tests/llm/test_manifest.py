"""Hash trees over rows against trees built one node at a time.  All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordertide.llm import manifest


def h(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest_of(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and the siblings of each leaf on the way to it, level by level."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, at in enumerate(place):
            siblings[leaf] += [x for slot, x in enumerate(runs[at // 16]) if slot != at % 16]
        place, nodes = [at // 16 for at in place], [h(*run) for run in runs]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    """``{leaf: (subroot, root, digest of the siblings)}`` of ``(source, id, leaf)`` rows."""
    by_source = {}
    for source, i, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        by_source.setdefault(source, []).append(leaf)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb(by_source[s]) for s in sources}
    root, above = climb([trees[s][0] for s in sources])
    return {leaf: (trees[s][0], root, h(*below, *above[k])) for k, s in enumerate(sources)
            for leaf, below in zip(by_source[s], trees[s][1])}


def found(df) -> dict:
    rows = df.select("leaf", "subroot", "root", manifest.siblings_digest("path").alias("proof"),
                     manifest.folded(F.col("leaf"), "path").alias("back"),
                     manifest.folded(F.sha2("leaf", 256), "path").alias("damaged")).collect()
    assert all(r.back == r.root != r.damaged for r in rows)
    return {r.leaf: (r.subroot, r.root, r.proof) for r in rows}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 1}, {"a": 300, "é": 17, "z": 1, None: 16, "": 257},
                                   {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_trees_equal_those_built_node_by_node(spark, sizes):
    ids = random.Random(1).sample(range(-5000, 5000), sum(sizes.values()))
    rows = [(s, ids.pop(), "x" * (i % 7)) for s, n in sizes.items() for i in range(n)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([r + (1, 2, "clash") for r in rows],
                                 "source string, doc_id long, text string, at long, n long, path string")
    docs = docs.withColumn("leaf", manifest.row_digest("doc_id", "source", "text"))
    made = manifest.prove(docs)
    assert made.columns == ["source", "doc_id", "text", "at", "n", "leaf", "subroot", "root", "path"]
    assert found(made) == expected([(s, i, digest_of(i, s, t)) for s, i, t in rows])


def test_null_and_repeated_rows_have_places_of_their_own(spark):
    rows = [(None, None, "a"), (None, None, "b"), ("s", None, "c"), ("s", 1, "d"), ("s", 1, "e"), ("s", 0, "漢" * 50_000)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    made = manifest.prove(docs.withColumn("leaf", manifest.row_digest("text")))
    assert found(made) == expected([(s, i, digest_of(t)) for s, i, t in rows])
    same = manifest.prove(docs.where("false").union(spark.createDataFrame([("s", 1, "x")] * 20, docs.schema)).withColumn(
        "leaf", manifest.row_digest("text")))
    assert same.count() == 20 and same.select("root").distinct().count() == 1


def test_digests_tell_rows_apart(spark):
    a, b = [r[0] for r in spark.createDataFrame([("1", None), (None, "1")], "x string, y string").select(
        manifest.row_digest("x", "y")).collect()]
    assert (a, b) == (digest_of("1", None), digest_of(None, "1")) and a != b


def test_empty_dataset(spark):
    rows = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert manifest.prove(rows).count() == 0
