"""Revenue per platform, kept current while order and status lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.keyed import latest_per_key
from ordertide.plans.lines import latest_kept_pairs
from ordertide.session import job_folder
from ordertide.sources import lines as L
from ordertide.streaming.common import BatchLog, VersionedTable, run_to_end, table_stream


class PlatformRevenueJob:
    """Moves payments between platforms as orders get newer pairs.

    Each micro-batch pairs the lines of the orders it touches anew and writes
    only those orders' latest pairs.  The result table changes by the
    difference, and a platform that no order names any more is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines = BatchLog(spark, f"{root}/lines")
        self.pairs = BatchLog(spark, f"{root}/pairs")
        self.revenue = VersionedTable(spark, f"{root}/revenue")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.write(batch.where(F.col("channel").isin("order", "order_status")), batch_id)
        fresh = self.spark.read.parquet(f"{self.lines.path}/data/batch={batch_id}")
        touched = L.parse_orders(fresh)[0].select("order_code").unionByName(
            L.parse_statuses(fresh)[0].select("order_code")).distinct()
        lines = self.lines.read(upto=batch_id)
        orders, statuses = [parse(lines)[0].join(touched, "order_code", "left_semi")
                            for parse in (L.parse_orders, L.parse_statuses)]
        latest = latest_kept_pairs(orders, statuses).select("order_code", "platform", "payment")
        self.pairs.write(latest.withColumn("batch_id", F.lit(batch_id)), batch_id)

        now = self.spark.read.parquet(f"{self.pairs.path}/data/batch={batch_id}")
        moves = _amounts(now, 1)
        before = self.pairs.read(upto=batch_id - 1)
        if before is not None:
            replaced = before.join(now.select("order_code"), "order_code", "left_semi")
            moves = moves.unionByName(_amounts(latest_per_key(replaced, ["order_code"], ["batch_id"]), -1))
        old = self.revenue.read(before=batch_id)
        if old is not None:
            moves = moves.unionByName(old)
        self.revenue.write(moves.groupBy("platform").agg(
            F.sum("payment").alias("payment"), F.sum("orders").alias("orders")).where("orders > 0"), batch_id)


def _amounts(pairs: DataFrame, sign: int) -> DataFrame:
    return pairs.select("platform", (F.col("payment").cast("double") * sign).alias("payment"),
                        F.lit(sign).cast("long").alias("orders"))


def keep_revenue(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                 timeout_s: int | None = None) -> DataFrame:
    """Run (or resume) the job over the socket lines in ``base_dir``."""
    job = PlatformRevenueJob(spark, root)
    stream = table_stream(spark, base_dir, "socket_lines", max_files)
    run_to_end(stream.writeStream.foreachBatch(job).option("checkpointLocation", f"{root}/checkpoint"), timeout_s)
    return job.revenue.read().select("platform", "payment")


def platform_revenue_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment per platform over each order's latest kept pair, kept current by a stream."""
    return keep_revenue(spark, base_dir, job_folder(spark, "platform_revenue", base_dir))
