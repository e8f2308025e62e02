"""Replicating a database table: its snapshot at a cutover, then the binlog
changes after the snapshot's position, as one ordered changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_then_changes(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str],
                          snapshot_pos: str = "snapshot_pos", pos: str = "binlog_pos") -> DataFrame:
    """Ordered changelog ``op, pos, key, columns...``.

    Snapshot rows give ``r`` at the snapshot position.  Each distinct change
    (repeats at one position count once) after the snapshot position gives
    its ``c``/``u``/``d`` with the after image (the before image for deletes);
    changes at or before the cutover are already in the snapshot.  The
    cutover is the snapshot's largest position, a single scalar.
    """
    cutover = snapshot.agg(F.max(snapshot_pos)).first()[0]
    snap = snapshot.select(F.lit("r").alias("op"), F.col(snapshot_pos).alias("pos"), *columns)
    later = changes.where(F.col(pos) > F.lit(cutover)) if cutover is not None else changes
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    ch = (later.dropDuplicates([pos])
          .select("op", F.col(pos).alias("pos"), image.alias("_img"), F.col(key).alias("_key")))
    ch = ch.select("op", "pos", *[(F.col("_key") if c == key else F.col("_img." + c)).alias(c) for c in columns])
    return snap.unionByName(ch)
