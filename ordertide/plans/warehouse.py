"""The day-partitioned warehouse order table: partition reads, overwrite
loads and a streaming tail that appends new partitions to a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.session import job_folder
from ordertide.sources.tables import read_table

SCHEMA = "logistics_order_code string, order_pay double, shop_name string, dt string"


def warehouse_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warehouse_orders")


def read_partition(df: DataFrame, day: str | None) -> DataFrame:
    """Rows of one ``dt`` partition (all rows when ``day`` is None); the
    filter reaches the scan as a pushed filter or a partition filter."""
    return df if day is None else df.where(F.col("dt") == day)


def warehouse_partition_read(spark: SparkSession, base_dir: str, day: str | None = "2026-03-10") -> DataFrame:
    """One day partition of the warehouse table, repeated rows kept."""
    return read_partition(warehouse_orders(spark, base_dir), day)


def overwrite_table(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` with ``source`` (partitioned by day).
    Running it again gives the same table."""
    source.write.mode("overwrite").partitionBy("dt").parquet(target)
    return spark.read.schema(SCHEMA).parquet(target).select(*[c.split()[0] for c in SCHEMA.split(", ")])


def warehouse_table_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target table replaced with the warehouse table's rows."""
    target = job_folder(spark, "warehouse_copy")
    return overwrite_table(spark, warehouse_orders(spark, base_dir), target)
