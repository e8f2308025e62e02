"""Topic-shaped outputs: rows with ``key`` and ``value`` text columns, ready
for ``df.write.format("kafka")`` or any file sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nulls are written as JSON null, and timestamps keep their microseconds so
# that parsing a record gives back exactly the row it was made from.
_KEEP_NULLS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_json_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Add ``value`` (and ``key``) as JSON text; null fields are written as null."""
    out = df.withColumn("value", F.to_json(value, _KEEP_NULLS))
    if key is not None:
        out = out.withColumn("key", F.to_json(key, _KEEP_NULLS))
    return out


def upsert_records(changes: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """A changelog written as a keyed log: ``+I``/``+U`` carry the row as the
    value, ``-D`` a null value (a tombstone); ``-U`` rows are dropped because
    the following ``+U`` replaces the key's value."""
    kept = changes.where(F.col("op") != "-U")
    value = F.when(F.col("op") == "-D", F.lit(None).cast("string")).otherwise(
        F.to_json(F.struct(*value_cols), _KEEP_NULLS))
    return kept.select(F.to_json(F.struct(*key_cols), _KEEP_NULLS).alias("key"), value.alias("value"),
                       *[c for c in changes.columns if c not in ("op",)], "op")


def debezium_records(before: Column, after: Column, op: Column) -> Column:
    """JSON ``{"before": ..., "after": ..., "op": ...}`` with nulls kept."""
    return F.to_json(F.struct(before.alias("before"), after.alias("after"), op.alias("op")), _KEEP_NULLS)
