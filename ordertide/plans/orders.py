"""Reports over the replicated order and order-status tables.

Inputs are the two change topics in ``canal_messages``.  Current tables are
rebuilt from the changelog (last change per key wins), then joined on
``order_code``.  A joined row is one current status row with its order.

* placed: status ``order_type`` in (1, 3) and ``order_status`` not in (1, 2, 3)
* refunded: ``order_type`` in (1, 3) and ``order_status`` = 4
* effective: a placed row whose order has no refunded row

Null type or status makes a row neither placed nor refunded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.shaping import row_key
from ordertide.session import job_folder
from ordertide.sinks.keyed_table import KeyedTable, side_by_side
from ordertide.sinks.serving import refresh_table
from ordertide.sources import canal
from ordertide.sources.tables import read_table

MONEY = "decimal(38,2)"


# ---------------------------------------------------------------- inputs
def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "canal_messages")


def order_current(msgs: DataFrame) -> DataFrame:
    """Current order rows from the change messages."""
    return canal.current_rows(msgs, canal.ORDER_TABLE, canal.ORDER_COLUMNS, "order_code")


def status_current(msgs: DataFrame) -> DataFrame:
    """Current order-status rows from the change messages."""
    return canal.current_rows(msgs, canal.STATUS_TABLE, canal.STATUS_COLUMNS, "status_id")


def joined_rows(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Inner join of current status rows to their current order, with flags."""
    o = orders.select("order_code", "buyer_nick", "province", "city",
                      "order_pay_amt", "order_received_amt")
    s = statuses.select("status_id", "order_code", "order_type", "order_status", "pay_time")
    typed = F.col("order_type").isin(1, 3)
    return (s.join(o, "order_code")
            .withColumn("placed", F.coalesce(typed & ~F.col("order_status").isin(1, 2, 3), F.lit(False)))
            .withColumn("refunded", F.coalesce(typed & (F.col("order_status") == 4), F.lit(False))))


JOIN_COLUMNS = ["status_id", "order_code", "buyer_nick", "province", "city", "order_pay_amt",
                "order_received_amt", "order_type", "order_status", "pay_time"]


def with_refund_flag(joined: DataFrame) -> DataFrame:
    """Add ``has_refund``: any joined row of the same order is refunded.

    The window is keyed by ``order_code``, the join key, so it reuses the
    join's partitioning instead of shuffling again.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("order_code")
    return joined.withColumn("has_refund", F.max("refunded").over(w))


def per_order(joined: DataFrame) -> DataFrame:
    """One row per order that has a placed row: its placed sums and refund flag.

    Grouping by ``order_code`` (plus the order's own area and buyer, which are
    functionally dependent) needs no shuffle after the join.
    """
    placed = F.col("placed")
    return (joined.groupBy("order_code", "province", "city", "buyer_nick")
            .agg(F.sum(F.when(placed, F.col("order_pay_amt"))).alias("pay"),
                 F.sum(F.when(placed, F.col("order_received_amt"))).alias("received"),
                 F.count_if(placed).alias("placed_rows"),
                 F.bool_or("refunded").alias("has_refund"))
            .where(F.col("placed_rows") > 0))


def area_sales_from(po: DataFrame) -> DataFrame:
    """Gross and refund-free sales and distinct order counts per area, from one row per order."""
    eff = ~F.col("has_refund")
    return (po.groupBy("province", "city")
            .agg(F.sum("pay").cast(MONEY).alias("order_pay_amt"),
                 F.sum("received").cast(MONEY).alias("order_received_amt"),
                 F.count("*").alias("order_cnt"),
                 F.sum(F.when(eff, F.col("pay"))).cast(MONEY).alias("eff_pay_amt"),
                 F.sum(F.when(eff, F.col("received"))).cast(MONEY).alias("eff_actual_amt"),
                 F.count_if(eff).alias("eff_order_cnt")))


def area_customers_from(po: DataFrame) -> DataFrame:
    """Distinct buyers per area: all, with a refunded order, and without one, from one row per order.

    Buyers are first reduced per (area, buyer), which spreads a busy area over
    many shuffle keys, then counted per area.
    """
    per_buyer = (po.groupBy("province", "city", "buyer_nick")
                 .agg(F.bool_or("has_refund").alias("any_refund"),
                      F.bool_or(~F.col("has_refund")).alias("any_clean")))
    known = F.col("buyer_nick").isNotNull()
    return (per_buyer.groupBy("province", "city")
            .agg(F.count_if(known).alias("cntn_cus_qty"),
                 F.count_if(known & F.col("any_refund")).alias("rfnd_cus_qty"),
                 F.count_if(known & F.col("any_clean")).alias("cus_qty")))


def approx_area_buyers_from(orders: DataFrame, statuses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buyers over placed rows per area.

    Sketches merge map-side, so a busy area costs one small sketch per task.
    """
    j = joined_rows(orders, statuses).where("placed")
    return (j.groupBy("province", "city")
            .agg(F.approx_count_distinct("buyer_nick", rsd).cast("double").alias("buyers_est")))


def refund_flags_from(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    j = with_refund_flag(joined_rows(orders, statuses))
    return j.where("placed").select("status_id", "order_code", "buyer_nick", "has_refund")


def effective_rows_from(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Placed rows of orders without a refund: a NOT EXISTS anti join."""
    j = joined_rows(orders, statuses)
    refunded = j.where("refunded").select("order_code")
    return j.where("placed").join(refunded, "order_code", "left_anti").select(*JOIN_COLUMNS)


REPORT_COLUMNS = ["rowkey", "province", "city", "order_pay_amt", "order_received_amt", "order_cnt", "eff_pay_amt",
                  "eff_actual_amt", "eff_order_cnt", "cntn_cus_qty", "rfnd_cus_qty", "cus_qty"]
AREA = ["province", "city"]


def with_row_keys(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The area report from its sales columns and its customer columns.

    Rows are matched on the area itself (nulls equal), because ``rowkey``
    (province and city joined by '_', null parts left out) can coincide for
    different areas.
    """
    rows = side_by_side(sales, customers, key=AREA)
    return rows.withColumn("rowkey", row_key(*AREA)).select(*REPORT_COLUMNS)


class AreaReportTables:
    """The area report as a serving table that two writers fill.

    Sales and customers each have files of their own and may be refreshed in
    any order or at the same time.  Readers see both in one row per area.  A
    refresh stores the areas that changed and removes those without orders.
    """

    def __init__(self, spark: SparkSession, root: str):
        def table(name: str, columns: str) -> KeyedTable:
            return KeyedTable(spark, f"{root}/{name}", f"province string, city string, {columns}", AREA)
        self.sales = table("sales", f"order_pay_amt {MONEY}, order_received_amt {MONEY}, order_cnt bigint, "
                                    f"eff_pay_amt {MONEY}, eff_actual_amt {MONEY}, eff_order_cnt bigint")
        self.customers = table("customers", "cntn_cus_qty bigint, rfnd_cus_qty bigint, cus_qty bigint")

    def write_sales(self, po: DataFrame) -> None:
        self.sales.refresh(area_sales_from(po))

    def write_customers(self, po: DataFrame) -> None:
        self.customers.refresh(area_customers_from(po))

    def report(self) -> DataFrame:
        return with_row_keys(self.sales.read(), self.customers.read())


# -------------------------------------------------------- named jobs
def order_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present contents of the order table, rebuilt from its change messages."""
    return order_current(messages(spark, base_dir))


def status_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present contents of the order-status table, rebuilt from its change messages."""
    return status_current(messages(spark, base_dir))


def current_pair(msgs: DataFrame):
    """Current order and status rows from one parse of the change messages."""
    t = canal.current_tables(msgs, {canal.ORDER_TABLE: (canal.ORDER_COLUMNS, "order_code"),
                                    canal.STATUS_TABLE: (canal.STATUS_COLUMNS, "status_id")})
    return t[canal.ORDER_TABLE], t[canal.STATUS_TABLE]


def _current_pair(spark, base_dir):
    return current_pair(messages(spark, base_dir))


def orders_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per current order with a placed row."""
    return per_order(joined_rows(*_current_pair(spark, base_dir)))


def area_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross and refund-free sales and distinct order counts per province and city."""
    return area_sales_from(orders_once(spark, base_dir))


def area_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers per area: all, with a refunded order, and without one."""
    return area_customers_from(orders_once(spark, base_dir))


def approx_area_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buyers per area over placed orders."""
    return approx_area_buyers_from(*_current_pair(spark, base_dir))


def current_order_status_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner join of the current order and status tables."""
    return joined_rows(*_current_pair(spark, base_dir)).select(*JOIN_COLUMNS)


def orders_refund_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each placed order-status row marked by whether its order has a refund."""
    return refund_flags_from(*_current_pair(spark, base_dir))


def effective_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placed order-status rows whose order has no refund."""
    return effective_rows_from(*_current_pair(spark, base_dir))


def area_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and customers per area with row keys."""
    po = orders_once(spark, base_dir)
    return with_row_keys(area_sales_from(po), area_customers_from(po))


def area_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The area report as served: both writers bring their columns up to date from one pass over the orders."""
    path = f"{job_folder(spark, 'area_orders')}/rows"
    orders_once(spark, base_dir).write.parquet(path)
    po, tables = spark.read.parquet(path), AreaReportTables(spark, job_folder(spark, "area_serving", base_dir))
    tables.write_sales(po)
    tables.write_customers(po)
    return tables.report()


# ----------------------------------------------------- changelog views
def canal_order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed changelog of the order table (+I, -U/+U, -D) with ordering columns."""
    return canal.decode_changes(messages(spark, base_dir), canal.ORDER_TABLE, canal.ORDER_COLUMNS)


def canal_status_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed changelog of the order-status table with ordering columns."""
    return canal.decode_changes(messages(spark, base_dir), canal.STATUS_TABLE, canal.STATUS_COLUMNS)


def canal_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages whose payload is not valid JSON."""
    return canal.quarantine(messages(spark, base_dir))


def canal_redelivery_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages without redeliveries, each once."""
    return canal.redelivery_free(messages(spark, base_dir))


def diff_reports(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Retractions ('-', old values) and additions ('+', new values) that turn
    ``before`` into ``after``; values compare with nulls equal."""
    values = [c for c in before.columns if c not in key]
    b = before.withColumn("_present", F.lit(True)).select(
        *[F.col(c).alias("b_" + c) for c in before.columns + ["_present"]])
    a = after.withColumn("_present", F.lit(True)).select(
        *[F.col(c).alias("a_" + c) for c in after.columns + ["_present"]])
    on = None
    for k in key:
        cond = F.col("b_" + k).eqNullSafe(F.col("a_" + k))
        on = cond if on is None else on & cond
    j = b.join(a, on, "full_outer")
    in_b = F.col("b__present").isNotNull()
    in_a = F.col("a__present").isNotNull()
    same = F.lit(True)
    for v in values:
        same = same & F.col("b_" + v).eqNullSafe(F.col("a_" + v))
    changed = ~(in_b & in_a & same)
    # One pass over the join: each side contributes at most one tagged row.
    tagged = F.array(
        F.when(in_b & changed, F.struct(F.lit("-").alias("op"),
                                        *[F.col("b_" + c).alias(c) for c in before.columns])),
        F.when(in_a & changed, F.struct(F.lit("+").alias("op"),
                                        *[F.col("a_" + c).alias(c) for c in after.columns])))
    return (j.select(F.explode(tagged).alias("r")).where(F.col("r").isNotNull()).select("r.*"))


def daily_area_report_diff(spark: SparkSession, base_dir: str,
                           t1: str = "2026-03-15 00:00:00", t2: str = "2026-03-16 00:00:00") -> DataFrame:
    """How the area report changed between two cut times."""
    m = messages(spark, base_dir)
    def at(t):
        cut = m.where(F.col("kafka_ts") < F.to_timestamp(F.lit(t)))
        return area_sales_from(per_order(joined_rows(*current_pair(cut))))
    return diff_reports(at(t1), at(t2), ["province", "city"])


def keyed_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer columns as a row-key serving table, read it back flat."""
    from ordertide.sinks import serving
    report = area_report(spark, base_dir).where(
        F.col("province").isNotNull() & F.col("city").isNotNull())
    rows = report.select("rowkey", F.struct(F.col("cus_qty").cast("string").alias("cus_qty"),
                                            "province", "city").alias("info"))
    path = serving.write_serving_table(spark, rows, "area_customers_serving")
    return serving.scan_keyed_table(spark, path, "info")


# ------------------------------------------------------ per-order jobs
def province_name_clean(spark: SparkSession, base_dir: str, suffix: str = "省") -> DataFrame:
    """Province names with the literal province suffix removed."""
    from ordertide.functions.shaping import strip_chars
    o = order_current_rows(spark, base_dir)
    return o.select("order_code", "province", strip_chars(F.col("province"), suffix).alias("province_clean"))


def unnest_pay_amount_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid amount text split on '.' into map keys, one row per distinct key."""
    o = order_current_rows(spark, base_dir).where(F.col("order_pay_amt").isNotNull())
    parts = F.array_distinct(F.split(F.col("order_pay_amt").cast("string"), r"\.", -1))
    return o.select("order_code", "order_pay_amt", F.explode(parts).alias("k"))


def order_calendar_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting-period attributes of each order's creation date."""
    from ordertide.functions.calendar import month_attributes
    o = order_current_rows(spark, base_dir).where(F.col("create_time").isNotNull())
    attrs = month_attributes(F.col("create_time"))
    return o.select("order_code", *[c.alias(n) for n, c in attrs.items()])


def order_due_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation time shifted by calendar periods."""
    from ordertide.functions.calendar import shift
    o = order_current_rows(spark, base_dir).where(F.col("create_time").isNotNull())
    ct = F.col("create_time")
    return o.select("order_code", "create_time", shift(ct, "day", 5).alias("plus_5_days"),
                    shift(ct, "month", 1).alias("due_ts"), shift(ct, "year", -1).alias("prev_year_ts"))


def order_payment_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lead time from order creation to first payment."""
    from ordertide.functions.calendar import elapsed
    o, s = _current_pair(spark, base_dir)
    first_pay = s.groupBy("order_code").agg(F.min("pay_time").alias("end_ts"))
    j = (o.select("order_code", "create_time").where(F.col("create_time").isNotNull())
         .join(first_pay.where(F.col("end_ts").isNotNull()), "order_code"))
    e = elapsed(F.col("create_time"), F.col("end_ts"))
    return j.select("order_code", *[c.alias(n) for n, c in e.items()])


def order_deadline_flags(spark: SparkSession, base_dir: str, as_of: str = "2026-03-31 00:00:00",
                         limit_days: int = 7) -> DataFrame:
    """Flags of each order's creation time against a reference time."""
    from ordertide.functions.calendar import deadline_flags
    o = order_current_rows(spark, base_dir).where(F.col("create_time").isNotNull())
    flags = deadline_flags(F.col("create_time"), F.col("update_time"),
                           F.to_timestamp(F.lit(as_of)), limit_days)
    return o.select("order_code", *[c.alias(n) for n, c in flags.items()])


# ------------------------------------------------------ grouped reports
def shop_paid_sum_from(orders_df: DataFrame) -> DataFrame:
    return (orders_df.where(F.col("order_status") >= 3)
            .groupBy("shop_code").agg(F.sum("order_pay_amt").cast(MONEY).alias("order_pay_amt")))


def shop_paid_sum_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid amount per shop over current orders at status 3 or higher, written
    to serving table ``shop_paid_serving``."""
    return refresh_table(spark, shop_paid_sum_from(order_current_rows(spark, base_dir)), "shop_paid_serving",
                         ["shop_code"])


def warehouse_revenue_from(orders_df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Paid amount per warehouse over order-status join rows.

    Each order's amount counts once per status row, so the status side is
    reduced to a row count per order before the join.
    """
    per_order_rows = statuses.groupBy("order_code").agg(F.count("*").alias("n"))
    o = orders_df.where(F.col("storehouse_name").isNotNull()).select(
        "order_code", "storehouse_name", "order_pay_amt")
    j = o.join(per_order_rows, "order_code")
    return (j.groupBy(F.col("storehouse_name").alias("warehouse_name"))
            .agg(F.sum(F.col("order_pay_amt") * F.col("n")).cast(MONEY).alias("order_pay_amt")))


def warehouse_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid amount per warehouse from orders joined to their status rows."""
    return warehouse_revenue_from(*_current_pair(spark, base_dir))


def warehouse_revenue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse revenue, written to serving table ``warehouse_revenue_serving``."""
    return refresh_table(spark, warehouse_revenue(spark, base_dir), "warehouse_revenue_serving", ["warehouse_name"])


def paid_orders_from(orders_df: DataFrame, statuses: DataFrame, day: str) -> DataFrame:
    """Orders with an amount above zero that were paid on ``day``."""
    start = F.to_timestamp(F.lit(day))
    paid_that_day = statuses.where((F.col("pay_time") >= start)
                                   & (F.col("pay_time") < start + F.expr("interval 1 day")))
    return (orders_df.where(F.col("order_pay_amt") > 0)
            .select("shop_code", "order_code", "order_pay_amt")
            .join(paid_that_day.select("order_code"), "order_code", "left_semi"))


def top_paid_from(orders_df: DataFrame, statuses: DataFrame, day: str, n: int) -> DataFrame:
    """The ``n`` largest paid orders per shop among orders paid on ``day``."""
    from ordertide.operators.keyed import top_n_per_group
    ranked = top_n_per_group(paid_orders_from(orders_df, statuses, day), ["shop_code"],
                             [F.col("order_pay_amt").desc(), F.col("order_code").asc()], n)
    return ranked.select("shop_code", "rank_no", "order_code", "order_pay_amt")


def shop_top_paid(spark: SparkSession, base_dir: str, day: str = "2026-03-15", n: int = 2) -> DataFrame:
    """The ``n`` largest paid orders per shop on one day."""
    return top_paid_from(*_current_pair(spark, base_dir), day, n)


def shop_top_two_daily(spark: SparkSession, base_dir: str, day: str = "2026-03-15", n: int = 2) -> DataFrame:
    """The largest paid orders per shop on one day, written to serving table
    ``shop_top_serving`` under shop and rank."""
    return refresh_table(spark, shop_top_paid(spark, base_dir, day, n), "shop_top_serving", ["shop_code", "rank_no"])
