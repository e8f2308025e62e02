"""Pricing orders in the exchange rate in force at their order time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.joins import asof_join
from ordertide.sources.tables import read_csv, read_table

RATE_SCHEMA = "line_no bigint, currency string, conversion_rate decimal(32,2), update_time timestamp"
ORDER_SCHEMA = "order_id string, price decimal(32,2), currency string, order_time timestamp"


def typed(rows: DataFrame, schema: str) -> DataFrame:
    """The schema's columns of ``rows``, cast to its types."""
    return rows.select([F.col(name).cast(kind).alias(name) for name, kind in map(str.split, schema.split(", "))])


def converted_from(orders: DataFrame, rates: DataFrame) -> DataFrame:
    j = asof_join(orders, rates, ["currency"], "order_time", "update_time", ["line_no"], ["conversion_rate"])
    return j.select("order_id", "price", "currency", "conversion_rate", "order_time",
                    (F.col("price") * F.col("conversion_rate")).cast("decimal(38,4)").alias("converted_price"))


def rate_conversion_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each priced order with the rate in force at its order time (inclusive;
    the later file line wins a tie on update time)."""
    return converted_from(typed(read_table(spark, base_dir, "rate_orders"), ORDER_SCHEMA),
                          typed(read_table(spark, base_dir, "currency_rates"), RATE_SCHEMA))


def converted_with_rate_files(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """The same for a rate history in CSV files without headers, with the columns of ``RATE_SCHEMA``."""
    return converted_from(typed(orders, ORDER_SCHEMA), read_csv(spark, path, RATE_SCHEMA))
