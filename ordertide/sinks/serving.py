"""Keyed serving tables kept as Parquet folders.

A serving table maps a row key to its latest row.  Plain Parquet has no
in-place update, so every write produces a new version folder (named by the
caller's batch id where there is one) and a retried batch rewrites the same
folder: writes are idempotent.  Table formats with ``MERGE`` support can
replace this with ``mergeInto``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.session import job_folder


def write_serving_table(spark: SparkSession, rows: DataFrame, name: str, path: str | None = None) -> str:
    """Write ``rows`` (with a ``rowkey`` column) as a serving table; returns its path.

    A keyed store holds one value per key, so rows that share a key are
    reduced to one (the largest row, a deterministic choice) before writing.
    """
    target = path or job_folder(spark, name)
    value_cols = [c for c in rows.columns if c != "rowkey"]
    one = (rows.groupBy("rowkey").agg(F.max(F.struct(*value_cols)).alias("_v"))
           .select("rowkey", *[F.col("_v." + c).alias(c) for c in value_cols]))
    one.write.mode("overwrite").parquet(target)
    return target


def refresh_table(spark: SparkSession, rows: DataFrame, name: str, key: list[str],
                  split_by: list[str] | None = None) -> DataFrame:
    """Make ``rows`` the contents of serving table ``name`` and return them as stored.

    Every refresh writes a new folder, sorted by ``key`` within its files so
    that lookups skip most of them, and then points the table at it.  Readers
    see the old rows or the new ones, never a mixture, and a key that lost all
    its rows is gone.  Repeating a refresh changes nothing.  ``split_by`` names
    columns to lay the files out by, one folder for each of their values.
    """
    path = f"{job_folder(spark, name)}/rows"
    rows.sortWithinPartitions(*(split_by or []), *key).write.partitionBy(*(split_by or [])).parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def scan_keyed_table(spark: SparkSession, path: str, family: str) -> DataFrame:
    """Read a row-key table and flatten one column family into plain columns."""
    return spark.read.parquet(path).select("rowkey", f"{family}.*")


def apply_upserts(current: DataFrame, changes: DataFrame, key: list[str], deleted: str = "_deleted") -> DataFrame:
    """New contents of a keyed table after applying one batch of changes.

    ``changes`` holds at most one row per key: the key's new row, or a row
    with ``deleted`` true to remove it.  Untouched keys pass through an anti
    join, so only the changed keys are rewritten.
    """
    keep = current.join(changes.select(*key), key, "left_anti")
    fresh = changes.where(~F.coalesce(F.col(deleted), F.lit(False))).drop(deleted)
    return keep.unionByName(fresh.select(*current.columns))
