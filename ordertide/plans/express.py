"""Replication of the courier table (snapshot plus binlog changes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.calendar import day_range, month_range
from ordertide.operators import keyed
from ordertide.operators.sequence import neighbors
from ordertide.sinks.topics import debezium_records
from ordertide.sources.replication import snapshot_then_changes
from ordertide.sources.tables import read_table

COLUMNS = ["pk_express_id", "data_id", "express_code", "express_name", "start_time", "end_time", "etl_datetime"]
KEY = "pk_express_id"
POS_BLOCK = 10_000_000_000_000


def changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = read_table(spark, base_dir, "express_snapshot")
    ch = read_table(spark, base_dir, "express_changes")
    return snapshot_then_changes(snap, ch, KEY, COLUMNS)


def express_snapshot_then_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows, then later distinct changes, as one ordered changelog."""
    return changelog(spark, base_dir).select("op", "pos", *COLUMNS)


def current_from(log: DataFrame) -> DataFrame:
    last = keyed.latest_per_key(log, [KEY], ["pos"])
    return last.where(F.col("op") != "d").select(*COLUMNS)


def express_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present contents of the replicated courier table."""
    return current_from(changelog(spark, base_dir))


def contract_ranges(contracts: DataFrame) -> DataFrame:
    """Courier contracts with readable first and last times."""
    fmt = F.lit("yyyy-MM-dd HH:mm:ss")
    return contracts.select(KEY, "express_code", F.try_to_timestamp("start_time", fmt).alias("start"),
                            F.try_to_timestamp("end_time", fmt).alias("end")).dropna(subset=["start", "end"])


def express_active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per courier contract and calendar day of its validity range."""
    ranges = contract_ranges(express_current_rows(spark, base_dir))
    return ranges.select(KEY, F.explode(day_range(F.col("start"), F.col("end"))).alias("day"))


def month_coverage(ranges: DataFrame) -> DataFrame:
    """Contracts and covered days per courier and calendar month.

    Overlapping contracts of a courier are merged into separate stretches
    first, so each day counts once and no range is expanded into its days.
    """
    days = ranges.select("express_code", F.to_date("start").alias("start"), F.to_date("end").alias("end")).where(
        "start <= end")
    by_start = Window.partitionBy("express_code").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    stretches = (days.withColumn("opens", opens)
                 .withColumn("stretch", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("express_code", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")))

    def by_month(of: DataFrame) -> DataFrame:
        return of.select("express_code", "start", "end",
                         F.explode(month_range(F.col("start"), F.col("end"))).alias("month"))

    covered = F.datediff(F.least("end", F.last_day("month")), F.greatest("start", "month")) + 1
    parts = by_month(days).select("express_code", "month", F.lit(1).alias("contracts"), F.lit(0).alias("days"))
    parts = parts.unionByName(by_month(stretches).select(
        "express_code", "month", F.lit(0).alias("contracts"), covered.alias("days")))
    return parts.groupBy("express_code", "month").agg(F.sum("contracts").alias("contract_cnt"),
                                                      F.sum("days").cast("int").alias("covered_days"))


def express_month_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days of each month every courier is under contract."""
    return month_coverage(contract_ranges(express_current_rows(spark, base_dir)))


def replication_records(log: DataFrame) -> DataFrame:
    """Before/after change records from the ordered changelog.

    The replica's row just before a change is the previous change of the same
    key (null when that was a delete or there is none), found with a blocked
    lookup ordered by position.
    """
    img = F.struct(*COLUMNS)
    live = F.when(F.col("op") != "d", img)
    n = neighbors(log.withColumn("_img", img).withColumn("_live", live), [KEY], ["pos"],
                  F.floor(F.col("pos") / POS_BLOCK).cast("bigint"),
                  prev={"_before": (F.lit(True), F.col("_live"))})
    recs = (F.when(F.col("op").isin("r", "c"),
                   F.array(F.struct(F.lit(0).alias("seq"), F.lit("c").alias("rop"),
                                    F.lit(None).cast(n.schema["_img"].dataType).alias("b"), F.col("_img").alias("a"))))
            .when(F.col("op") == "u",
                  F.array(F.struct(F.lit(0).alias("seq"), F.lit("d").alias("rop"), F.col("_before").alias("b"),
                                   F.lit(None).cast(n.schema["_img"].dataType).alias("a")),
                          F.struct(F.lit(1).alias("seq"), F.lit("c").alias("rop"),
                                   F.lit(None).cast(n.schema["_img"].dataType).alias("b"), F.col("_img").alias("a"))))
            .otherwise(F.array(F.struct(F.lit(0).alias("seq"), F.lit("d").alias("rop"), F.col("_before").alias("b"),
                                        F.lit(None).cast(n.schema["_img"].dataType).alias("a")))))
    # Rows tagged 's' are the replica's state before this log: they provide
    # before-images but publish nothing themselves.
    x = n.where(F.col("op") != "s").select("pos", KEY, F.explode(recs).alias("r"))
    return x.select("pos", F.col("r.seq").alias("seq"), F.col("r.rop").alias("op"), KEY,
                    debezium_records(F.col("r.b"), F.col("r.a"), F.col("r.rop")).alias("value"))


def express_replication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courier table snapshot and changes as before/after topic records."""
    return replication_records(changelog(spark, base_dir))
