"""Converting priced orders as they stream in.

Orders and exchange rates arrive as two streams, and either may run ahead.  An
order is held until a rate newer than its order time has arrived, because only
then is the rate of its time settled.  A rate that arrives late all the same
has the orders it concerns converted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.keyed import latest_per_key
from ordertide.plans.rates import ORDER_SCHEMA, RATE_SCHEMA, converted_from, typed
from ordertide.session import job_folder
from ordertide.streaming.common import BatchLog, VersionedTable, run_to_end, table_stream


def _fields(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class RateConversionJob:
    """Converts each micro-batch's settled orders and holds the others."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rates = BatchLog(spark, f"{root}/rates")
        self.held = VersionedTable(spark, f"{root}/held")
        self.converted = BatchLog(spark, f"{root}/converted")

    def _read(self, log: BatchLog | VersionedTable, schema: str, **upto: int) -> DataFrame:
        found = log.read(**upto)
        return self.spark.createDataFrame([], schema) if found is None else found

    def _known_until(self, batch_id: int) -> int | None:
        """Newest update time in microseconds among the rates up to a batch."""
        rates = self._read(self.rates, RATE_SCHEMA, upto=batch_id)
        return rates.agg(F.max(F.unix_micros("update_time"))).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        known_before = self._known_until(batch_id - 1)
        new_rates = batch.where("rate is not null").select("rate.*")
        self.rates.write(new_rates, batch_id)
        waiting = batch.where("priced is not null").select("priced.*").unionByName(
            self._read(self.held, ORDER_SCHEMA, before=batch_id))
        settled = _earlier(F.col("order_time"), self._known_until(batch_id))
        self.held.write(waiting.where(~settled), batch_id)
        ready = waiting.where(settled)
        done = self.converted.read(upto=batch_id - 1)
        if done is not None:
            late = new_rates.where(F.unix_micros("update_time") <= F.lit(known_before)).groupBy("currency").agg(
                F.min("update_time").alias("since"))
            again = done.join(late, "currency").where("order_time >= since")
            ready = ready.unionByName(again.select(_fields(ORDER_SCHEMA)).distinct())
        rates = self._read(self.rates, RATE_SCHEMA, upto=batch_id)
        self.converted.write(converted_from(ready, rates).withColumn("batch_id", F.lit(batch_id)), batch_id)

    def result(self) -> DataFrame:
        """All orders so far; those still held take the newest rate known for their time."""
        held = converted_from(self._read(self.held, ORDER_SCHEMA), self._read(self.rates, RATE_SCHEMA))
        done = self.converted.read()
        if done is None:
            return held
        return latest_per_key(done, ["order_id"], ["batch_id"]).select(held.columns).unionByName(held)


def _earlier(ts: Column, micros: int | None) -> Column:
    return F.coalesce(F.unix_micros(ts) < F.lit(micros).cast("long"), F.lit(False))


def convert_orders(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                   timeout_s: int | None = None) -> DataFrame:
    """Run (or resume) the conversion over both tables in ``base_dir``."""
    job = RateConversionJob(spark, root)
    orders = typed(table_stream(spark, base_dir, "rate_orders", max_files), ORDER_SCHEMA)
    rates = typed(table_stream(spark, base_dir, "currency_rates", max_files), RATE_SCHEMA)
    both = orders.select(F.struct(*orders.columns).alias("priced")).unionByName(
        rates.select(F.struct(*rates.columns).alias("rate")), allowMissingColumns=True)
    run_to_end(both.writeStream.foreachBatch(job).option("checkpointLocation", f"{root}/checkpoint"), timeout_s)
    return job.result()


def rate_conversion_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced orders converted as they stream in, at the rate in force at their order time."""
    return convert_orders(spark, base_dir, job_folder(spark, "rate_conversion", base_dir))
