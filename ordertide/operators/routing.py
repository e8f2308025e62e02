"""Routing rows to named outputs (side outputs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules, default: str | None, column: str = "platform") -> DataFrame:
    """Tag each row with the first matching rule's route.

    ``rules`` is a list of ``(condition, route, rewrite)``; ``rewrite`` (a
    Column or None) replaces ``column`` for rows of that route.  Unmatched
    rows take ``default``, or are dropped when it is None.  Write each output
    with ``partitionBy("route")`` or filter per route.
    """
    r = None
    val = None
    for cond, name, rewrite in rules:
        r = F.when(cond, F.lit(name)) if r is None else r.when(cond, F.lit(name))
        if rewrite is not None:
            val = F.when(cond, rewrite) if val is None else val.when(cond, rewrite)
    r = r.otherwise(F.lit(default)) if default is not None else r
    out = df.withColumn("route", r)
    if val is not None and column in df.columns:
        out = out.withColumn(column, val.otherwise(F.col(column)))
    return out.where(F.col("route").isNotNull())


def split_routes(df: DataFrame, routes: list[str]) -> dict[str, DataFrame]:
    """One DataFrame per route name."""
    return {r: df.where(F.col("route") == r).drop("route") for r in routes}
