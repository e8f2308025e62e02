"""Changing tables: changelogs from keyed logs, current rows, and
incremental maintenance of grouped reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.keyed import running_sums
from ordertide.operators.sequence import neighbors


def upsert_changelog(records: DataFrame, key: str, order: list[str], block: Column, columns: list[str]) -> DataFrame:
    """Changelog of a keyed upsert log.

    ``records`` has the key, ``row`` (struct, null for a delete), and the
    ordering columns.  Each record's previous live row is the row of the
    key's previous record (null after a delete), found with a blocked lookup.
    A new row gives ``+I`` without a live row, ``-U``/``+U`` when it differs,
    nothing when equal; a delete gives ``-D`` with the previous row when one
    was live.
    """
    n = neighbors(records, [key], order, block, prev={"_prev": (F.lit(True), F.col("row"))})
    prev, row = F.col("_prev"), F.col("row")
    same = F.lit(True)
    for c in columns:
        same = same & prev[c].eqNullSafe(row[c])
    ops = (F.when(row.isNull() & prev.isNotNull(), F.array(F.struct(F.lit("-D").alias("op"), prev.alias("r"))))
           .when(row.isNotNull() & prev.isNull(), F.array(F.struct(F.lit("+I").alias("op"), row.alias("r"))))
           .when(row.isNotNull() & ~same, F.array(F.struct(F.lit("-U").alias("op"), prev.alias("r")),
                                                  F.struct(F.lit("+U").alias("op"), row.alias("r")))))
    out = n.select(*order, F.explode(ops).alias("c"))
    return out.select(*[F.col("c.r." + c).alias(c) for c in columns], F.col("c.op").alias("op"), *order)


def current_from_log(records: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Present rows of a keyed log: the key's last record decides, a delete
    (null row) removes it.  ``max_by`` reduces each key map-side."""
    last = records.groupBy(key).agg(F.max_by(F.struct(*records.columns), F.struct(*order)).alias("_l"))
    return last.where(F.col("_l.row").isNotNull()).select("_l.*")


def group_sum_changes(changes: DataFrame, group: list[str], amount: str, order: list[str], block: Column) -> DataFrame:
    """Changelog of a grouped sum, made from the changelog of its rows.

    Each change that alters a group gives one row with the group's new sum:
    ``+I`` for its first row, ``+U`` after that, and ``-D`` with a null sum when
    its last row goes.  A sum over nulls alone is null.  The previous and the new
    version of a row share their place in ``order``, so a row that stays in its
    group changes the sum once.  ``block`` must be non-decreasing in ``order``;
    it spreads a busy group over many tasks.
    """
    sign = F.when(F.col("op").isin("+I", "+U"), 1).otherwise(-1)
    known = F.col(amount).isNotNull()
    moves = changes.groupBy(*group, *order).agg(
        F.sum(sign).alias("_rows"), F.sum(F.when(known, sign).otherwise(0)).alias("_known"),
        F.coalesce(F.sum(sign * F.col(amount)), F.lit(0)).alias("_amount"))
    after = running_sums(moves.where("_rows <> 0 OR _known <> 0 OR _amount <> 0"), group, order,
                         {"_n": "_rows", "_n_known": "_known", "_total": "_amount"}, block)
    op = F.when(F.col("_n") == 0, "-D").when(F.col("_n") == F.col("_rows"), "+I").otherwise("+U")
    total = F.when(F.col("_n_known") > 0, F.col("_total")).cast("decimal(38,2)")
    return after.select(*group, total.alias(amount), op.alias("op"), *order)
