"""Order-aware lookups per key that stay parallel under hot keys.

``neighbors`` finds, for every row, the last earlier row and the first later
row (within the same key) that satisfies a condition: the building block of
as-of joins, pairing joins and event patterns.

Rows are cut into blocks of the ordering (``block`` must never decrease as
the order increases, e.g. a time bucket of an arrival timestamp).  Each
(key, block) is summarised by a hash aggregate; a window over the few block
summaries of a key gives each block its carry-in from earlier (or later)
blocks; a final window over (key, block) resolves the rest.  A key holding a
large share of all rows is therefore spread over as many tasks as it has
blocks, and no window spans a whole key.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on equal columns in which null equals null."""
    right = right.select(*[F.col(c).alias("_on_" + c) if c in on else F.col(c) for c in right.columns])
    same = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right["_on_" + c]) for c in on])
    return left.join(right, same).drop(*["_on_" + c for c in on])


def time_block(ts: str | Column, seconds: int) -> Column:
    """Block number of a timestamp: whole ``seconds``-long buckets since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def neighbors(df: DataFrame, key: list[str], order: list[str], block: Column,
              prev: dict[str, tuple[Column, Column]] | None = None,
              nxt: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """Add, per spec ``name -> (condition, value)``, a column ``name`` holding
    ``value`` of the last earlier (``prev``) or first later (``nxt``) row of
    the same key for which ``condition`` holds; null when there is none.

    ``order`` must be unique within a key.
    """
    prev, nxt = prev or {}, nxt or {}
    ordkey = F.struct(*[F.col(o) for o in order])
    specs = [(n, c, v, True) for n, (c, v) in prev.items()] + [(n, c, v, False) for n, (c, v) in nxt.items()]
    tagged = df.withColumn("_blk", block)
    for name, cond, value, _ in specs:
        tagged = tagged.withColumn("_v_" + name, F.when(cond, F.struct(ordkey.alias("o"), value.alias("v"))))
    # Summaries per (key, block): last (for prev) / first (for next) matching
    # row; the struct leads with the position so max/min pick by order.
    aggs = []
    for name, _, _, is_prev in specs:
        col = F.col("_v_" + name)
        aggs.append((F.max(col) if is_prev else F.min(col)).alias("_s_" + name))
    summary = tagged.groupBy(*key, "_blk").agg(*aggs)
    before = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*key).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary
    for name, _, _, is_prev in specs:
        carry = carry.withColumn("_c_" + name, F.last("_s_" + name, ignorenulls=True).over(before if is_prev else after))
    carry = carry.select(*key, "_blk", *["_c_" + n for n, *_ in specs])
    joined = join_null_safe(tagged, carry, [*key, "_blk"])
    w_prev = (Window.partitionBy(*key, "_blk").orderBy(*[F.col(o) for o in order])
              .rowsBetween(Window.unboundedPreceding, -1))
    w_next = (Window.partitionBy(*key, "_blk").orderBy(*[F.col(o).desc() for o in order])
              .rowsBetween(Window.unboundedPreceding, -1))
    out = joined
    for name, _, _, is_prev in specs:
        local = F.last("_v_" + name, ignorenulls=True).over(w_prev if is_prev else w_next)
        out = out.withColumn(name, F.coalesce(local, F.col("_c_" + name))["v"])
    drop = ["_blk"] + [p + n for n, *_ in specs for p in ("_v_", "_c_")]
    return out.drop(*drop)


def prefix_max_before(df: DataFrame, order: list[str], block: Column, value: str, out: str) -> DataFrame:
    """Largest ``value`` over all earlier rows in ``order`` (no key), null for
    the first row.  Per-block maxima give each block a carry-in, so only the
    small table of block maxima is ever ordered in one task."""
    b = df.withColumn("_blk", block)
    per_blk = b.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    w_blk = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_blk.withColumn("_carry", F.max("_bmax").over(w_blk)).drop("_bmax")
    w = Window.partitionBy("_blk").orderBy(*[F.col(o) for o in order]).rowsBetween(Window.unboundedPreceding, -1)
    j = b.join(carry, "_blk")
    return (j.withColumn(out, F.greatest(F.max(value).over(w), F.col("_carry")))
            .drop("_blk", "_carry"))


def scan_by_key(df: DataFrame, key: str, order: list[str], make: Callable, schema: str,
                flush_rows: int = 50_000) -> DataFrame:
    """Read every key's rows in ``order`` with a scan made for that key.

    ``make()`` returns a function that takes the key's next rows as a pandas
    frame, or None after the last one, and yields output rows as tuples in the
    order of ``schema``.  Rows are hash-partitioned by key, sorted within
    partitions and read one Arrow batch at a time.  Only what the scan itself
    remembers outlives a batch, and output leaves in pieces of ``flush_rows``,
    so neither a key's rows nor its results are gathered in memory.
    """
    import pandas as pd

    names = DataType.fromDDL(schema).names

    def results(batches):
        scan, current = None, None
        for batch in batches:
            for k, rows in batch.groupby(key, sort=False, dropna=False):
                if scan is None or not (k == current or (pd.isna(k) and pd.isna(current))):
                    if scan is not None:
                        yield from scan(None)
                    scan, current = make(), k
                yield from scan(rows)
        if scan is not None:
            yield from scan(None)

    def run(batches):
        rows = results(batches)
        while piece := list(islice(rows, flush_rows)):
            yield pd.DataFrame(piece, columns=names)

    return df.repartition(key).sortWithinPartitions(key, *order).mapInPandas(run, schema)
