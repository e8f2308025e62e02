"""Streaming jobs over the JSON topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.plans import topics as T
from ordertide.sinks.keyed_table import matching
from ordertide.sinks.topics import to_json_records
from ordertide.sources import json_topics as J
from ordertide.streaming.common import BatchLog, VersionedTable, run_to_end, table_stream

ROW_DDL = "order_code string, shop_name string, order_status bigint, pay_amt decimal(12,2)"


class ShopSumJob:
    """Per-shop paid sum over orders currently at a status, from the keyed
    upsert topic.  Each batch keeps every key's last record in a log (the
    previous row of a key is always recoverable from it), refreshes the shops
    of touched keys (old and new shop), drops shops left empty, and publishes
    the changed shops as a keyed log with tombstones."""

    def __init__(self, spark: SparkSession, root: str, status: int = 3):
        self.spark, self.status = spark, status
        self.log = BatchLog(spark, f"{root}/last_records")
        self.current = VersionedTable(spark, f"{root}/current")
        self.serving = VersionedTable(spark, f"{root}/shop_serving")
        self.published = BatchLog(spark, f"{root}/published")

    def _current(self, before=None) -> DataFrame:
        t = self.current.read(before=before)
        return t if t is not None else self.spark.createDataFrame([], ROW_DDL)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        recs = J.upsert_records(batch)[0]
        last = recs.groupBy("order_code").agg(
            F.max_by(F.struct("is_delete", "row", "kafka_partition", "kafka_offset"),
                     F.struct("kafka_partition", "kafka_offset")).alias("l"))
        self.log.write(last, batch_id)
        keys = self.spark.read.parquet(f"{self.log.path}/data/batch={batch_id}").select("order_code").distinct()
        log = self.log.read(upto=batch_id).join(keys, "order_code", "left_semi")
        merged = log.groupBy("order_code").agg(
            F.max_by("l", F.struct("l.kafka_partition", "l.kafka_offset")).alias("l"))
        after_rows = merged.where(F.col("l.row").isNotNull()).select("l.row.*")
        before_all = self._current(before=batch_id)
        self.current.write(before_all.join(keys, "order_code", "left_anti").unionByName(after_rows), batch_id)
        now = self._current()
        shops = (before_all.join(keys, "order_code", "left_semi").select("shop_name")
                 .unionByName(now.join(keys, "order_code", "left_semi").select("shop_name")).distinct())
        fresh = T.shop_status_sum_from(matching(now, shops, ["shop_name"]), self.status)
        old = self.serving.read(before=batch_id)
        new = fresh if old is None else matching(old, shops, ["shop_name"], "left_anti").unionByName(fresh)
        self.serving.write(new, batch_id)
        # Keyed log of changed shops: the new sum, or a tombstone for an emptied shop.
        gone = matching(shops, fresh, ["shop_name"], "left_anti")
        recs_out = (to_json_records(fresh, F.struct("shop_name", "pay_amt"), F.struct("shop_name"))
                    .select("key", "value")
                    .unionByName(gone.select(F.to_json(F.struct("shop_name"), {"ignoreNullFields": "false"}).alias("key"),
                                             F.lit(None).cast("string").alias("value"))))
        self.published.write(recs_out, batch_id)


def upsert_shop_sum_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                           timeout_s: int | None = None) -> DataFrame:
    job = ShopSumJob(spark, root)
    stream = table_stream(spark, base_dir, "json_records", max_files)
    run_to_end(stream.writeStream.foreachBatch(job).option("checkpointLocation", f"{root}/checkpoint"), timeout_s)
    return job.serving.read()


def upsert_shop_sum_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-shop sums over status-3 orders kept current from the upsert stream."""
    from ordertide.session import job_folder
    return upsert_shop_sum_stream(spark, base_dir, job_folder(spark, "shop_sum", base_dir))
