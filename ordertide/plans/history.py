"""Jobs over the sequence of changes that each order went through.

An order sees a handful of changes in its life, so windows over one order's
changes stay small however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.plans.orders import MONEY, messages
from ordertide.sinks.serving import refresh_table
from ordertide.sinks.topics import upsert_records
from ordertide.sources import canal

POSITION = ["kafka_partition", "kafka_offset", "elem_pos"]


def order_changes(msgs: DataFrame) -> DataFrame:
    """Every distinct change of every order with its position and commit time.

    ``row`` is the order after the change and ``before`` the order just before
    it; both are null where the order does not exist.
    """
    firsts = canal.change_firsts(msgs, canal.ORDER_TABLE, canal.ORDER_COLUMNS, "order_code", also=["commit_ts"])
    row = F.struct(*[F.col("img." + c) for c, _ in canal.ORDER_COLUMNS])
    changes = firsts.select(
        F.col("_key").alias("order_code"), F.when(F.col("img.op") != "-D", row).alias("row"),
        F.col("img.commit_ts").alias("commit_ts"), "kafka_partition", F.col("first_offset").alias("kafka_offset"),
        F.col("elem_pos").cast("int").alias("elem_pos"))
    return changes.withColumn("before", F.lag("row").over(Window.partitionBy("order_code").orderBy(*POSITION)))


# -------------------------------------------------------------- history
def order_versions(changes: DataFrame) -> DataFrame:
    """Every version of every order with the time it was in force.

    A change that leaves the row as it was makes no new version.  An order
    created again after a delete goes on counting its versions.
    """
    ordered = Window.partitionBy("order_code").orderBy(*POSITION)
    turns = changes.where(~F.col("row").eqNullSafe(F.col("before")))
    dated = turns.select(
        "row", F.count("row").over(ordered).alias("version_no"), F.col("commit_ts").alias("valid_from"),
        F.lead("commit_ts").over(ordered).alias("valid_to"),
        F.lead(F.lit(True)).over(ordered).isNull().alias("is_current"))
    first, *rest = [F.col("row." + c) for c, _ in canal.ORDER_COLUMNS]
    return dated.where("row is not null").select(first, "version_no", *rest, "valid_from", "valid_to", "is_current")


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every order, written to table ``order_history``.

    Messages that are not valid JSON go to table ``order_history_rejects``.
    """
    msgs = messages(spark, base_dir)
    refresh_table(spark, canal.quarantine(msgs), "order_history_rejects", ["kafka_partition", "kafka_offset"])
    return refresh_table(spark, order_versions(order_changes(msgs)), "order_history", ["order_code", "version_no"])


# -------------------------------------------------------------- backlog
def daily_backlog(changes: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Orders and their value per warehouse and status at the end of each day.

    A change holds from its commit day until the first day of any change that
    comes after it.  Only the two edges of that span are shuffled; the days
    between them are filled in after the sums.
    """
    start, end = F.lit(first_day).cast("date"), F.date_add(F.lit(last_day).cast("date"), 1)
    after = (Window.partitionBy("order_code").orderBy(*[F.desc(c) for c in POSITION])
             .rowsBetween(Window.unboundedPreceding, -1))
    spans = (changes.where("commit_ts is not null")
             .withColumn("since", F.greatest(F.to_date("commit_ts"), start))
             .withColumn("until", F.least(F.min("since").over(after), end))
             .where("row is not null and since < until"))
    place = ["storehouse_name", "order_status"]
    edges = spans.select(
        *[F.col("row." + c) for c in place], F.col("row.order_pay_amt").alias("amount"),
        F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("step")),
                          F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))).alias("edge"))
    moves = edges.groupBy(*place, "edge.day").agg(
        F.sum("edge.step").alias("orders"), F.sum(F.col("amount") * F.col("edge.step")).alias("amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("edge.step"))).alias("priced"))
    so_far = Window.partitionBy(*place).orderBy("day")
    levels = moves.select(*place, "day", F.lead("day").over(so_far).alias("until"),
                          *[F.sum(c).over(so_far).alias(c) for c in ("orders", "amount", "priced")])
    return levels.where("orders > 0").select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), *place, F.col("orders").alias("order_cnt"),
        F.when(F.col("priced") > 0, F.col("amount")).cast(MONEY).alias("order_pay_amt"))


def warehouse_backlog_daily(spark: SparkSession, base_dir: str, first_day: str = "2026-03-01",
                            last_day: str = "2026-03-30") -> DataFrame:
    """How many orders, worth how much, stood at each status in each warehouse at the end of each day."""
    return daily_backlog(order_changes(messages(spark, base_dir)), first_day, last_day)


# ------------------------------------------------------------- worklist
WORK = ["shop_code", "order_pay_amt", "update_time"]
WORK_TYPE = "struct<shop_code: string, order_pay_amt: decimal(20,2), update_time: timestamp>"


def worklist_records(changes: DataFrame) -> DataFrame:
    """Log records that keep every order filed under its present status.

    The key is (status, order code).  A change of status deletes the old key
    (``seq`` 0) before it writes the new one (``seq`` 1).
    """
    row, before = F.col("row"), F.col("before")
    new, old = [F.struct(*[r[c].alias(c) for c in WORK]) for r in (row, before)]
    moved = row.isNull() | before.isNull() | ~row["order_status"].eqNullSafe(before["order_status"])
    removed = F.when(before.isNotNull() & moved, F.struct(
        F.lit(0).alias("seq"), before["order_status"].alias("order_status"), F.lit(True).alias("is_delete"),
        F.lit(None).cast(WORK_TYPE).alias("work")))
    filed = F.when(row.isNotNull() & (moved | ~new.eqNullSafe(old)), F.struct(
        F.lit(1).alias("seq"), row["order_status"].alias("order_status"), F.lit(False).alias("is_delete"),
        new.alias("work")))
    records = changes.select(*POSITION, "order_code", F.explode(F.array_compact(F.array(removed, filed))).alias("r"))
    return records.select(*POSITION, "r.seq", "r.order_status", "order_code", "r.is_delete", "r.work.*")


def order_worklist_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders published as a keyed log filed under their status, in table ``order_worklist_log``.

    The table holds each record's ``key`` and ``value`` as JSON, with a null
    value for a delete.  All records of an order lie in one file, in order.
    """
    records = worklist_records(order_changes(messages(spark, base_dir)))
    op = F.when(F.col("is_delete"), "-D").otherwise("+U")
    log = upsert_records(records.withColumn("op", op), ["order_status", "order_code"], WORK).drop("op")
    return refresh_table(spark, log, "order_worklist_log", [*POSITION, "seq"]).select(*records.columns)


# --------------------------------------------------------------- delays
def change_delays(msgs: DataFrame, late_ms: int = 5000) -> DataFrame:
    """Delay between commit and arrival of change messages per topic and hour.

    The two percentiles are approximate, within 0.01 % of the ranks.
    """
    envelope = F.from_json("payload", "es bigint, isDdl boolean, _corrupt string",
                           {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    once = msgs.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", envelope.alias("msg")).dropDuplicates(
        ["topic", "kafka_partition", "kafka_offset"])
    data = once.where("msg._corrupt is null and msg.es is not null and not coalesce(msg.isDdl, false)")
    delay = F.unix_millis("kafka_ts") - F.col("msg.es")
    found = data.select("topic", F.date_trunc("hour", "kafka_ts").alias("hour_start"), delay.alias("delay")).groupBy(
        "topic", "hour_start").agg(
        F.count("*").alias("message_cnt"), F.count_if(F.col("delay") > late_ms).alias("late_cnt"),
        F.max("delay").alias("max_delay_ms"), F.percentile_approx("delay", [0.5, 0.99], 10_000).alias("p"))
    return found.select("topic", "hour_start", "message_cnt", "late_cnt", "max_delay_ms",
                        F.col("p")[0].cast("double").alias("p50_delay_ms"),
                        F.col("p")[1].cast("double").alias("p99_delay_ms"))


def change_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long change messages take to arrive, for choosing how long streaming jobs must wait."""
    return change_delays(messages(spark, base_dir))
