"""Reports on shipping, on campaigns and on how well the replicated tables agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.calendar import in_daily_range
from ordertide.plans.lines import dispatch_lines_ingest
from ordertide.plans.orders import MONEY, current_pair, messages, order_current_rows
from ordertide.plans.warehouse import warehouse_orders
from ordertide.sources import canal


# ------------------------------------------------------- reconciliation
def disagreements(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per order and issue on which the two current tables disagree.

    Both tables meet in one aggregation by order code, which keeps only the
    distinct (status, type) pairs of an order's status rows.
    """
    empty = F.lit(None).cast("struct<order_status: int, order_type: int>")
    pair = F.struct("order_status", "order_type")
    both = orders.select("order_code", pair.alias("own"), empty.alias("listed")).unionByName(
        statuses.select("order_code", empty.alias("own"), pair.alias("listed")))
    found = both.groupBy("order_code").agg(F.max("own").alias("own"), F.count("listed").alias("status_rows"),
                                           F.collect_set("listed").alias("listed"))
    own, listed, some = F.col("own"), F.col("listed"), F.col("status_rows") > 0
    issues = F.array(
        F.when(own.isNotNull() & ~some, "no_status"),
        F.when(own.isNull(), "orphan_status"),
        F.when(own.isNotNull() & some & ~F.exists(
            listed, lambda p: p["order_status"].eqNullSafe(own["order_status"])), "status_missing"),
        F.when(own.isNotNull() & F.exists(
            listed, lambda p: ~p["order_type"].eqNullSafe(own["order_type"])), "type_differs"))
    return found.select("order_code", F.explode(F.array_compact(issues)).alias("issue"),
                        own["order_status"].alias("order_status"), "status_rows")


def order_status_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order on which the order table and the status table disagree."""
    return disagreements(*current_pair(messages(spark, base_dir)))


# ------------------------------------------------------------- shipping
def ship_times(orders: DataFrame, statuses: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Seconds from payment to shipping per warehouse: median, 90th percentile and largest.

    Percentiles are times that occur.  Orders are counted per distinct time
    first, so a busy warehouse is ranked over its distinct times only.
    """
    paid = statuses.groupBy("order_code").agg(F.min("pay_time").alias("pay_ts"))
    shipped = status_changes.where("order_status = 5 and op in ('+I', '+U')").groupBy("order_code").agg(
        F.min("commit_ts").alias("ship_ts"))
    took = F.expr("(unix_micros(ship_ts) - unix_micros(pay_ts)) div 1000000")
    times = (orders.select("order_code", "storehouse_name").join(paid, "order_code").join(shipped, "order_code")
             .select("storehouse_name", took.alias("sec")).where("sec is not null")
             .groupBy("storehouse_name", "sec").agg(F.count("*").alias("n")))
    upto = Window.partitionBy("storehouse_name").orderBy("sec")
    ranked = times.withColumn("upto", F.sum("n").over(upto)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("storehouse_name")))

    def smallest(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("sec")))

    return ranked.groupBy("storehouse_name").agg(
        F.sum("n").alias("shipped_cnt"), smallest(50).alias("median_sec"), smallest(90).alias("p90_sec"),
        F.max("sec").alias("max_sec"))


def warehouse_ship_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each warehouse takes from payment to shipping."""
    msgs = messages(spark, base_dir)
    changes = canal.change_rows(msgs, canal.STATUS_TABLE, canal.STATUS_COLUMNS)
    return ship_times(*current_pair(msgs), changes)


def open_codes(dispatches: DataFrame) -> DataFrame:
    """Logistics codes with dispatch events of which none says shipped, and how long they have waited."""
    return (dispatches.groupBy("logistics_order_code")
            .agg(F.max(F.col("send_time") == 2).alias("shipped"), F.min("arrival_ts").alias("waiting_since"))
            .where("not shipped").drop("shipped"))


def unshipped_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value of the orders still waiting to ship, per shop."""
    rows = warehouse_orders(spark, base_dir).distinct()
    waiting = rows.join(open_codes(dispatch_lines_ingest(spark, base_dir)), "logistics_order_code")
    per_code = waiting.groupBy("shop_name", "logistics_order_code").agg(
        F.sum("order_pay").alias("pay"), F.min("waiting_since").alias("waiting_since"))
    return per_code.groupBy("shop_name").agg(F.count("*").alias("open_cnt"), F.sum("pay").alias("open_pay"),
                                             F.min("waiting_since").alias("waiting_since"))


def unshipped_without_shop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes still waiting to ship that the warehouse order table does not know."""
    known = warehouse_orders(spark, base_dir).select("logistics_order_code")
    return open_codes(dispatch_lines_ingest(spark, base_dir)).join(known, "logistics_order_code", "left_anti")


# ------------------------------------------------------------ campaigns
def campaign_night_sales(spark: SparkSession, base_dir: str, start: str = "2026-03-10 00:00:00",
                         end: str = "2026-03-20 00:00:00", night: tuple[str, str] = ("22:00:00", "06:00:00")
                         ) -> DataFrame:
    """Sales per shop between two times, and the part of them made at night.  No range includes its bounds."""
    created = F.col("create_time")
    within = order_current_rows(spark, base_dir).where(
        (created > F.lit(start).cast("timestamp")) & (created < F.lit(end).cast("timestamp")))
    by_night = in_daily_range(created, *night)
    return within.groupBy("shop_code").agg(
        F.count("*").alias("order_cnt"), F.sum("order_pay_amt").cast(MONEY).alias("order_pay_amt"),
        F.count_if(by_night).alias("night_cnt"),
        F.sum(F.when(by_night, F.col("order_pay_amt"))).cast(MONEY).alias("night_pay_amt"))
