"""Per-key operators: newest row, top-n, and running aggregates.

Running aggregates are split into blocks of the ordering column so that a
key holding a large share of all rows is still spread over many tasks: each
(key, block) is aggregated on its own, a small prefix over the per-block
totals gives each block its carry-in, and a window over (key, block) finishes
the running value.  No window ever spans a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.sequence import join_null_safe


def latest_per_key(df: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """The newest row per key by ``order`` (later wins ties listed last).

    A hash aggregate with ``max_by`` keeps one candidate per key per task
    before the shuffle, so a hot key costs one row per task.
    """
    cols = [c for c in df.columns]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (df.groupBy(*key).agg(F.max_by(F.struct(*cols), ordering).alias("_r")).select("_r.*"))


def top_n_per_group(df: DataFrame, by: list[str], order: list[Column], n: int,
                    rank_col: str = "rank_no") -> DataFrame:
    """Rows ranked 1..n per group; planned as a window group limit, which
    keeps only ``n`` rows per group on each task before the shuffle."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def blocked(df: DataFrame, block: Column) -> DataFrame:
    return df.withColumn("_blk", block)


def running_sum(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                block: Column) -> DataFrame:
    """Sum of ``value`` over the key's rows up to and including each row.

    ``block`` must be non-decreasing in ``order`` (for example a time bucket
    of the ordering timestamp).
    """
    return running_sums(df, key, order, {out: value}, block)


def running_sums(df: DataFrame, key: list[str], order: list[str], sums: dict[str, str], block: Column) -> DataFrame:
    """Running sums of several columns in one pass; ``sums`` maps each result column to the one that it adds up."""
    b = blocked(df, block)
    totals = b.groupBy(*key, "_blk").agg(*[F.sum(value).alias(f"_sum_{out}") for out, value in sums.items()])
    wb = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*key, "_blk", *[F.coalesce(F.sum(f"_sum_{out}").over(wb), F.lit(0)).alias(f"_carry_{out}")
                                          for out in sums])
    w = Window.partitionBy(*key, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (join_null_safe(b, carry, [*key, "_blk"])
            .withColumns({out: F.col(f"_carry_{out}") + F.sum(value).over(w) for out, value in sums.items()})
            .drop("_blk", *[f"_carry_{out}" for out in sums]))


def running_extremes(df: DataFrame, key: list[str], order: list[str], value: str, row_id: str,
                     max_out: str, argmin_out: str, block: Column) -> DataFrame:
    """Running maximum of ``value`` and the ``row_id`` of the running minimum
    (earliest row on ties), per key, up to and including each row."""
    b = blocked(df, block)
    # Minimum ordered by (value, position): ties go to the earliest row.
    pos = F.struct(*[F.col(o) for o in order])
    cand = F.struct(F.col(value).alias("v"), pos.alias("p"), F.col(row_id).alias("id"))
    totals = b.groupBy(*key, "_blk").agg(F.max(value).alias("_bmax"), F.min(cand).alias("_bmin"))
    wb = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (totals.withColumn("_cmax", F.max("_bmax").over(wb))
             .withColumn("_cmin", F.min("_bmin").over(wb)).drop("_bmax", "_bmin"))
    w = Window.partitionBy(*key, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    j = join_null_safe(b, carry, [*key, "_blk"])
    run_max = F.greatest(F.max(value).over(w), F.col("_cmax"))
    run_min = F.least(F.min(cand).over(w), F.col("_cmin"))
    return (j.withColumn(max_out, run_max).withColumn(argmin_out, run_min["id"])
            .drop("_blk", "_cmax", "_cmin"))


def expire_keys(latest: DataFrame, ts: str, ttl: str, as_of: Column) -> DataFrame:
    """Keep keys whose last write is within ``ttl`` before ``as_of`` (strict)."""
    return latest.where(F.col(ts) > as_of - F.expr(f"interval {ttl}"))
