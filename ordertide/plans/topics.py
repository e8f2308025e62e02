"""Jobs over the JSON topics: the application order log, the keyed order
upsert log, and the amount and status-code topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators import changes, keyed
from ordertide.session import job_folder
from ordertide.sinks.keyed_table import publish_rows
from ordertide.sinks.serving import refresh_table
from ordertide.sinks.topics import upsert_records
from ordertide.sources import json_topics as J
from ordertide.sources.tables import read_table

OFFSET_BLOCK = 100_000
UPSERT_COLUMNS = ["order_code", "shop_name", "order_status", "pay_amt"]


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "json_records")


def _offset_block():
    return F.struct("kafka_partition", F.floor(F.col("kafka_offset") / OFFSET_BLOCK).cast("bigint"))


# ------------------------------------------------------------ order log
def order_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application order log as a typed append table with event time."""
    return J.ingest_order_log(records(spark, base_dir))[0]


def order_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-log records that are not JSON objects or lack a readable time."""
    return J.ingest_order_log(records(spark, base_dir))[1]


def daily_spend(log: DataFrame) -> DataFrame:
    """Orders and amount per user and day, with the month's amount so far."""
    days = (log.where("log_ts is not null and user_id is not null")
            .groupBy("user_id", F.to_date("log_ts").alias("day"))
            .agg(F.count("*").alias("order_cnt"), F.sum("order_amount").alias("amount")))
    month = Window.partitionBy("user_id", F.trunc("day", "month")).orderBy("day")
    return days.withColumn("month_amount", F.sum("amount").over(month))


def user_spend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend per user from the order log, written to table ``user_spend_daily`` by day.

    The producer sometimes writes a record twice under a new offset, so a
    partition's records with equal text count once.
    """
    log = records(spark, base_dir).where("topic = 'app.order_log'").dropDuplicates(["kafka_partition", "record_value"])
    return refresh_table(spark, daily_spend(J.parse_order_log(log)[0]), "user_spend_daily", ["user_id"], ["day"])


def order_log_json_from(log: DataFrame) -> DataFrame:
    from ordertide.sinks.topics import to_json_records
    value = F.struct("user_id", "order_amount",
                     F.date_format("log_ts", "yyyy-MM-dd HH:mm:ss.SSS").alias("log_ts"))
    return to_json_records(log, value).select("kafka_partition", "kafka_offset", "value")


def order_log_json_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order log republished as JSON records (nulls written as null)."""
    return order_log_json_from(order_log_ingest(spark, base_dir))


# ----------------------------------------------------------- upsert log
def _upserts(spark, base_dir):
    return J.upsert_records(records(spark, base_dir))[0]


def upsert_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed upsert topic as a changelog with previous rows recovered."""
    return changes.upsert_changelog(_upserts(spark, base_dir), "order_code",
                                    ["kafka_partition", "kafka_offset"], _offset_block(), UPSERT_COLUMNS)


def upsert_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert records whose key is not JSON or lacks ``order_code``."""
    return J.upsert_records(records(spark, base_dir))[1]


def _upsert_last(spark, base_dir):
    return changes.current_from_log(_upserts(spark, base_dir), "order_code", ["kafka_partition", "kafka_offset"])


def upsert_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present contents of the keyed order upsert topic."""
    return _upsert_last(spark, base_dir).select("row.*")


def upsert_key_retention(spark: SparkSession, base_dir: str, as_of: str = "2026-03-31 00:00:00",
                         ttl: str = "1 day") -> DataFrame:
    """Keys written within the retention period before ``as_of``."""
    last = _upsert_last(spark, base_dir)
    kept = keyed.expire_keys(last, "kafka_ts", ttl, F.to_timestamp(F.lit(as_of)))
    return kept.select("row.*", F.col("kafka_ts").alias("last_write_ts"))


def upsert_orders_filtered(spark: SparkSession, base_dir: str, status: int = 3) -> DataFrame:
    """Current orders at one status; orders updated away drop out."""
    return upsert_current_rows(spark, base_dir).where(F.col("order_status") == status)


def shop_status_sum_from(current: DataFrame, status: int = 3) -> DataFrame:
    return (current.where(F.col("order_status") == status)
            .groupBy("shop_name").agg(F.sum("pay_amt").cast("decimal(38,2)").alias("pay_amt")))


def upsert_shop_status_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid amount per shop over current orders at status 3, published as a keyed log.

    Shops whose last such order has gone since the last run get a null value there.
    """
    sums = shop_status_sum_from(upsert_current_rows(spark, base_dir))
    return publish_rows(spark, sums, job_folder(spark, "shop_status_sum", base_dir), ["shop_name"])


def shop_status_sum_log(spark: SparkSession, base_dir: str, status: int = 3) -> DataFrame:
    """Every change of a shop's paid amount over orders at one status, as a keyed log.

    The key is ``{"shop_name"}`` and the value the shop's new sum, or null when
    its last such order has gone.  Replaying the log gives the present sums.
    """
    rows = upsert_log_ingest(spark, base_dir).where(F.col("order_status") == status)
    changed = changes.group_sum_changes(rows, ["shop_name"], "pay_amt", ["kafka_partition", "kafka_offset"], _offset_block())
    return upsert_records(changed, ["shop_name"], ["shop_name", "pay_amt"]).select(
        "key", "value", "kafka_partition", "kafka_offset")


# -------------------------------------------------- amount x status codes
AMOUNT_FIELDS = [("pay_amt", "decimal(12,2)")]
STATUS_CODE_FIELDS = [("order_type", "bigint"), ("order_status", "bigint"), ("handle_type", "bigint")]


def latest_amount_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's newest amount joined to its newest status codes."""
    r = records(spark, base_dir)
    amt = J.latest_json_per_key(r, "oms.order_amount", AMOUNT_FIELDS)
    codes = J.latest_json_per_key(r, "oms.status_codes", STATUS_CODE_FIELDS)
    return codes.join(amt, "order_code").select("order_code", "order_type", "order_status", "handle_type", "pay_amt")


def latest_amount_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest amounts and status codes, published as a keyed log under ``order_code``."""
    rows = latest_amount_status(spark, base_dir)
    return publish_rows(spark, rows, job_folder(spark, "amount_status", base_dir), ["order_code"])


def order_type_amount_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest paid amount summed per order type, written to serving table
    ``order_type_serving``."""
    j = latest_amount_status(spark, base_dir)
    g = j.groupBy("order_type").agg(F.sum("pay_amt").cast("decimal(38,2)").alias("pay_amt"))
    rows = g.select(F.coalesce(F.col("order_type").cast("string"), F.lit("")).alias("rowkey"), "order_type", "pay_amt")
    return refresh_table(spark, rows, "order_type_serving", ["rowkey"])


def latest_amount_status_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined amount and status codes published as a keyed log: key
    ``{"order_code"}``, value the row as JSON; a newer version of a key
    replaces its value."""
    rows = latest_amount_status(spark, base_dir).withColumn("op", F.lit("+U"))
    return upsert_records(rows, ["order_code"], ["order_code", "order_type", "order_status", "handle_type",
                                                 "pay_amt"]).select("key", "value")


def upsert_changelog_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upsert topic's changelog republished as a keyed log: updates carry
    the new row, deletes a null value (a tombstone)."""
    ch = upsert_log_ingest(spark, base_dir)
    return upsert_records(ch, ["order_code"], UPSERT_COLUMNS).select("key", "value", "kafka_partition",
                                                                       "kafka_offset", "op")
