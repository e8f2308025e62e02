"""Hash trees over datasets, to prove single rows and to find changed ones.

The rows of each part of a dataset are the leaves of a tree, in the order of
their ids; every run of ``FAN_OUT`` neighbours becomes one node above.  What
remains of each part is a leaf of a last tree, whose top stands for the whole
dataset.  Every level is a join of the nodes with themselves, written to the
shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordertide.session import checkpoint_root

FAN_OUT = 16


def row_digest(*values: str | Column) -> Column:
    """Digest of a row: each value's byte count, a colon and the value, or ``-`` for a null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class _Store:
    """Tables of one build, each written once and read from then on."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.folder, self.count = f"{checkpoint_root(self.spark)}/manifest-{uuid.uuid4().hex}", 0

    def keep(self, rows: DataFrame) -> DataFrame:
        path, self.count = f"{self.folder}/{self.count}", self.count + 1
        rows.write.parquet(path)
        return self.spark.read.parquet(path)


def numbered(store: _Store, rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place in their tree from 0, and ``n``, the tree's number of rows.

    ``tree`` is never null: callers wrap nullable values into a struct.
    Rows are sorted by range, so a tree with most of the rows is spread over
    many tasks; only counts by task and tree are added up in windows.
    """
    rows = store.keep(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                      .withColumn("_row", F.monotonically_increasing_id()))
    task = F.shiftright("_row", 33)
    parts = rows.groupBy(tree, task.alias("_task")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    of_tree = Window.partitionBy(tree)
    parts = parts.select(tree, "_task", "_first", F.sum("_n").over(of_tree).alias("n"),
                         (F.sum("_n").over(of_tree.orderBy("_task")) - F.col("_n")).alias("_before"))
    return rows.withColumn("_task", task).join(parts, [tree, "_task"]).withColumn(
        "at", F.col("_before") + F.col("_row") - F.col("_first")).drop("_task", "_row", "_first", "_before")


def _grow(store: _Store, nodes: DataFrame) -> list[DataFrame]:
    """Levels of trees from their leaves ``tree, at, n, digest`` to the level where each has one node.

    Inner nodes also hold ``run``, the digests that they were made from.
    """
    levels = [nodes]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level = levels[-1].where("n > 1")
        # A node's slot is its distance from the first sibling of its run.
        siblings = level.select("tree", (F.col("at") - F.col("at") % FAN_OUT).alias("at"),
                                F.struct((F.col("at") % FAN_OUT).alias("slot"), "digest").alias("sibling"))
        runs = level.where(F.col("at") % FAN_OUT == 0).select("tree", "at", "n").join(siblings, ["tree", "at"])
        parents = runs.groupBy("tree", "at").agg(
            F.first("n").alias("n"), F.sort_array(F.collect_list("sibling")).getField("digest").alias("run"))
        levels.append(store.keep(parents.select(
            "tree", (F.col("at") / FAN_OUT).cast("long").alias("at"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
            F.sha2(F.array_join("run", ""), 256).alias("digest"), "run")))
        most = -(-most // FAN_OUT)
    return levels


def _step(run: str, at: Column) -> Column:
    """The siblings to the left and right of a node in its run."""
    slot = (at % FAN_OUT).cast("int")
    return F.struct(F.array_join(F.slice(run, F.lit(1), slot), "").alias("left"),
                    F.array_join(F.slice(run, slot + 2, F.lit(FAN_OUT)), "").alias("right"))


def _under(nodes: DataFrame, parents: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with the ``path`` from them to the root, and with what else ``tops`` says of their tree.

    ``parents`` are nodes of the level above with their paths.  A node that is
    alone in its tree takes its path from ``tops``, which has a row for each tree.
    """
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    above = parents.select("tree", F.col("at").alias("_above"), F.col("run").alias("_run"), "path", *carried)
    below = nodes.where("n > 1").withColumn("_above", F.floor(F.col("at") / FAN_OUT)).join(above, ["tree", "_above"])
    below = below.withColumn("path", F.concat(F.array(_step("_run", F.col("at"))), "path"))
    return below.drop("_above", "_run").unionByName(nodes.where("n = 1").join(tops, "tree"))


def _paths(store: _Store, levels: list[DataFrame], leaves: DataFrame, tops: DataFrame) -> DataFrame:
    """``leaves`` with their paths, found from the top level down."""
    parents = None
    for level in levels[:0:-1]:
        parents = store.keep(_under(level, parents, tops) if parents is not None else level.join(tops, "tree"))
    return _under(leaves, parents, tops) if parents is not None else leaves.join(tops, "tree")


def prove(rows: DataFrame, tree: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Build the hash tree of a dataset and prove every row.

    ``rows`` has a digest for each row in ``leaf``.  Rows with the same value
    of ``tree``, null included, form a part; within it they stand in the order
    of ``order``, nulls first and ties by digest.  Returns the rows with their
    other columns and ``subroot``, the digest of their part, ``root``, that of the
    dataset, and ``path``, the siblings to the left and right of each node from
    the leaf to the root (``array<struct<left, right>>``; empty where there is
    just one row).  An empty dataset has no rows to prove.
    """
    store = _Store(rows)
    names = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    held = store.keep(numbered(store, store.keep(rows.select(
        F.struct(tree).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*names).alias("row"))),
        "tree", "order", "digest"))
    levels = _grow(store, held.select("tree", "at", "n", "digest"))

    tops = [level.where("n = 1").select("tree", "digest") for level in levels]
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.unionByName(top)
    parts = store.keep(numbered(store, subroots.withColumn("all", F.lit(0)), "all", "tree"))
    upper = _grow(store, parts.select(F.col("all").alias("tree"), "at", "n", "digest"))
    whole = upper[-1].select("tree", F.array().cast("array<struct<left: string, right: string>>").alias("path"),
                             F.col("digest").alias("root"))
    parts = parts.select(F.col("tree").alias("part"), F.col("all").alias("tree"), "at", "n", F.col("digest").alias("subroot"))
    parts = store.keep(_paths(store, upper, parts, whole).select(F.col("part").alias("tree"), "subroot", "root", "path"))

    found = _paths(store, levels, held.select("tree", "at", "n", "row"), parts)
    return found.select(*[F.col("row")[c].alias(c) for c in names], "subroot", "root", "path")


def siblings_digest(path: str) -> Column:
    """Digest of all siblings on the way from a leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


def folded(leaf: Column, path: str) -> Column:
    """The root that follows from a leaf and its siblings; that of the dataset only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))
