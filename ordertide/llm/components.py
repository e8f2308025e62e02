"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordertide.session import checkpoint_root

#: Links that one task joins in memory.
LINKS_PER_TASK = 1_000_000


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point every neighbour of a node at the node's smallest neighbour.

    With ``larger_only`` each node hands on its larger neighbours (links are
    seen from both ends), otherwise its smaller ones and itself.  The minimum
    is combined before the shuffle and joined back, so a hub is never gathered.
    """
    if larger_only:
        seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links
    least = seen.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    least = least.withColumn("m", F.least("node", "m"))
    handed = seen.join(least, seen.a == least.node)
    if larger_only:
        return handed.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = least.where("m < node").select(F.col("node").alias("a"), F.col("m").alias("b"))
    return handed.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(own).distinct()


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one task, re-pointed at the smallest node that they reach within it."""
    up: dict[int, int] = {}

    def head(node: int) -> int:
        top = node
        while up.setdefault(top, top) != top:
            top = up[top]
        while up[node] != top:
            up[node], node = top, up[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = head(a), head(b)
            up[max(a, b)] = min(a, b)
    links = [(node, head(node)) for node in list(up) if up[node] != node]
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, of type long; a component is named by its smallest node.

    Each task first joins what its share of LINKS_PER_TASK links connects.
    What is left of several tasks is joined by two alternating steps that
    re-point links at smaller nodes until every component is a star around its
    smallest node.  Each pass is checkpointed, so a lost executor costs one
    pass.  Links of a node to itself, repeated links and null ends are allowed
    and add nothing; an empty table gives an empty result.
    """
    now = materialise(links.where("a <> b").select("a", "b"))
    tasks = -(-now.count() // LINKS_PER_TASK)
    now = materialise(now.coalesce(max(tasks, 1)).mapInArrow(_local_stars, "a long, b long"))
    state = None
    while tasks > 1:
        sign = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if sign == state:
            break
        state = sign
        now = materialise(_to_smallest(_to_smallest(now, True), False))
    heads = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(heads)
