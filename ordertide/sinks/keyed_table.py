"""Tables that change by key, stored so that a batch writes only what it changes.

Each batch adds one run: the changed rows and the keys that went, in a folder
for every key bucket.  Runs are merged four at a time into larger ones, so a
table of ``n`` batches is read from about ``3 * log4(n)`` runs, and each row is
rewritten ``log4(n)`` times in all.  Run names follow from batch ids: a replayed
batch writes the same folders again, and what the table held before any batch
stays readable.  Earlier runs are kept; clear them by age when no job reads them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.sinks.topics import upsert_records

FAN_IN = 4


def matching(df: DataFrame, keys: DataFrame, cols: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``cols`` occur in ``keys`` (or don't, with ``left_anti``); nulls are equal."""
    k = keys.select(*[F.col(c).alias("_k_" + c) for c in cols])
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k["_k_" + c]) for c in cols])
    return df.join(k, cond, how)


def matching_join(df: DataFrame, other: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on columns whose nulls are equal; each of them appears once."""
    k = other.withColumnsRenamed({c: "_k_" + c for c in cols})
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k["_k_" + c]) for c in cols])
    return df.join(k, cond, how).drop(*["_k_" + c for c in cols])


class KeyedTable:
    """One row per key, where a later batch's row replaces an earlier one's.

    ``schema`` lists all columns, ``key`` names those that tell rows apart, and
    ``bucket_by`` (the key by default) those that readers look rows up by.
    ``combine`` replaces the rule that the newest row wins: it takes rows of
    several batches and returns one row per key, and may be applied repeatedly.
    Choose ``buckets`` so that one of them is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, key: list[str], bucket_by: list[str] | None = None,
                 buckets: int = 8, combine: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.path, self.key, self.buckets = spark, f"{path.rstrip('/')}/runs", key, buckets
        self.bucket_by, self.combine = bucket_by or key, combine
        self.empty = spark.createDataFrame([], schema)
        self.columns = self.empty.columns
        self.stored = StructType(list(self.empty.schema)).add("_gone", "boolean").add("run", "string").add("bucket", "integer")

    def runs(self) -> list[tuple[int, int]]:
        """First and last batch of every complete run, by first batch, the widest first."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/run=*/_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        names = [f.getPath().getParent().getName().removeprefix("run=") for f in files]
        return sorted((tuple(map(int, n.split("-"))) for n in names), key=lambda r: (r[0], -r[1]))

    def _cover(self, first: int, last: float, width: float = float("inf")) -> list[tuple[int, int]]:
        """The fewest runs, each over fewer than ``width`` batches, that hold the batches from first to last."""
        chosen = []
        for a, b in self.runs():
            if a >= first and b <= last and b - a + 1 < width:
                chosen.append((a, b))
                first = b + 1
        return chosen

    def _rows(self, runs: list[tuple[int, int]]) -> DataFrame:
        reader = self.spark.read.schema(self.stored).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/run={a}-{b}" for a, b in runs])

    def _newest(self, rows: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(rows.select(*self.columns)).select(*self.columns, F.lit(False).alias("_gone"))
        values = [c for c in self.columns if c not in self.key]
        batch = F.split("run", "-")[0].cast("long")
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values, "_gone"), batch).alias("_row"))
        return newest.select(*[F.col(c) if c in self.key else F.col(f"_row.{c}").alias(c) for c in self.columns], "_row._gone")

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")
        rows.select(*self.columns, "_gone", bucket.alias("bucket")).repartition("bucket").write.mode(
            "overwrite").partitionBy("bucket").parquet(f"{self.path}/run={first}-{last}")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Put the rows of one batch, at most one per key; where ``rows`` has a true ``_gone``, the key is removed."""
        gone = F.coalesce("_gone", F.lit(False)) if "_gone" in rows.columns else F.lit(False)
        self._write(rows.select(*self.columns, gone.alias("_gone")), batch_id, batch_id)
        width = FAN_IN
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            merged = self._newest(self._rows(self._cover(first, batch_id, width)))
            # Nothing older is left for a removed key to hide.
            self._write(merged if first else merged.where("NOT _gone"), first, batch_id)
            width *= FAN_IN

    def refresh(self, rows: DataFrame) -> int:
        """Make ``rows`` the table's contents and return the number of the batch that did so.

        Only rows that differ are stored, and keys that ``rows`` lacks are
        removed, so a refresh costs what has changed.  One writer at a time may
        refresh a table; a failed refresh is repeated under the same number.
        """
        batch_id = max((b for _, b in self.runs()), default=-1) + 1
        held = F.struct(*[c for c in self.columns if c not in self.key], F.lit(True).alias("_held"))
        none = F.lit(None)
        both = rows.select(*self.key, held.alias("_new"), none.alias("_old")).unionByName(
            self.read().select(*self.key, none.alias("_new"), held.alias("_old")))
        both = both.groupBy(*self.key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("_new", "_old")])
        row = F.coalesce("_new", "_old")
        self.merge(both.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
            *[F.col(c) if c in self.key else row[c].alias(c) for c in self.columns], F.col("_new").isNull().alias("_gone")), batch_id)
        return batch_id

    def read(self, before: float = float("inf"), keys: DataFrame | None = None) -> DataFrame:
        """The table, or its state before a batch; with ``keys``, only rows that match them on their columns.

        Keys that have all of ``bucket_by`` are looked up in their buckets alone.
        """
        runs = self._cover(0, before - 1)
        if not runs:
            return self.empty
        rows = self._rows(runs)
        if keys is not None:
            if set(self.bucket_by) <= set(keys.columns):
                bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")
                rows = rows.where(F.col("bucket").isin([r[0] for r in keys.select(bucket).distinct().collect()]))
            rows = matching(rows, keys, keys.columns)
        return self._newest(rows).where("NOT _gone").drop("_gone")

    def written(self, batch_id: int | None = None) -> DataFrame:
        """What single batches put and removed, or one of them: their rows with ``_gone`` and ``batch_id``."""
        runs = [(a, b) for a, b in self.runs() if a == b and batch_id in (None, a)]
        return self._rows(runs).select(F.split("run", "-")[0].cast("long").alias("batch_id"), *self.columns, "_gone")


def publish_rows(spark: SparkSession, rows: DataFrame, root: str, key: list[str]) -> DataFrame:
    """Bring a keyed log up to date with ``rows``, and return them as the log's readers see them.

    A run appends records to ``<root>/log`` only for keys whose row is new,
    different or gone; the last has a null value.  Replaying all records in
    order of ``batch`` gives ``rows``.
    """
    table = KeyedTable(spark, f"{root}/table", rows.schema, key)
    batch = table.refresh(rows)
    changes = table.written(batch).withColumn("op", F.when(F.col("_gone"), "-D").otherwise("+U"))
    upsert_records(changes, key, rows.columns).select("key", "value").write.mode("overwrite").parquet(
        f"{root}/log/batch={batch}")
    return table.read()


def side_by_side(*tables: DataFrame, key: list[str]) -> DataFrame:
    """One row per key with the columns of several tables, each kept by a writer of its own.

    Writers run in any order or at the same time, as none writes another's
    files.  A row is there while any table has its key; columns of tables
    without the key are null.  Null keys are equal.
    """
    values = [[c for c in t.columns if c not in key] for t in tables]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        t.select(*key, F.struct(*cols).alias(f"_{i}")) for i, (t, cols) in enumerate(zip(tables, values))])
    held = stacked.groupBy(*key).agg(*[F.first(f"_{i}", ignorenulls=True).alias(f"_{i}") for i in range(len(tables))])
    return held.select(*key, *[F.col(f"_{i}.{c}").alias(c) for i, cols in enumerate(values) for c in cols])
