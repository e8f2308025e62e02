"""Reading the raw input tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.session import apply_job_settings


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Timestamp columns written without a zone read back as ``TIMESTAMP_NTZ``,
    which event-time operators reject, so they are cast to session-zone
    ``timestamp`` (the session is UTC).
    """
    apply_job_settings(spark)
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    casts = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            casts.append(F.col(f.name).cast("timestamp").alias(f.name))
            changed = True
        else:
            casts.append(F.col(f.name))
    return df.select(*casts) if changed else df


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Headerless delimited files read with a declared schema (no
    inference); a malformed field becomes null rather than failing the job."""
    return spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
