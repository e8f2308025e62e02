"""Streaming payment windows with per-row lateness.

Each micro-batch classifies its payment lines against the largest paytime
of every earlier batch (kept as one row per batch in an idempotent log) and
of earlier lines in the batch, appends the counted rows and the late rows to
their logs, and the final totals are an aggregate over the counted log.  A
replayed batch rewrites its own folders, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.plans.lines import classify_payments
from ordertide.sources import lines as L
from ordertide.streaming.common import BatchLog, run_to_end, table_stream


class PaymentWindowJob:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.maxima = BatchLog(spark, f"{root}/maxima")
        self.counted = BatchLog(spark, f"{root}/counted")
        self.late = BatchLog(spark, f"{root}/late")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pays = L.parse_payments(batch)[0].persist()
        earlier = self.maxima.read(upto=batch_id - 1, schema="max_paytime timestamp")
        carry = earlier.agg(F.max("max_paytime")).first()[0] if earlier is not None else None
        c = classify_payments(pays, carry_max=carry).persist()
        self.counted.write(c.where(F.col("lateness") != "dropped")
                           .select("line_no", "id", "payment", "paytime", "window_start", "window_end", "lateness"),
                           batch_id)
        self.late.write(c.where(F.col("lateness") == "dropped")
                        .select("line_no", "id", "payment", "paytime", "window_start"), batch_id)
        self.maxima.write(pays.agg(F.max("paytime").alias("max_paytime")), batch_id)
        c.unpersist()
        pays.unpersist()

    def totals(self) -> DataFrame:
        rows = self.counted.read()
        return (rows.groupBy("id", "window_start", "window_end")
                .agg(F.sum("payment").alias("payment_total")))


def payment_window_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                          timeout_s: int | None = None) -> DataFrame:
    """Run (or resume) the payment window job over socket lines in ``base_dir``;
    returns the final totals per id and window."""
    job = PaymentWindowJob(spark, root)
    stream = table_stream(spark, base_dir, "socket_lines", max_files)
    run_to_end(stream.writeStream.foreachBatch(job).option("checkpointLocation", f"{root}/checkpoint"), timeout_s)
    return job.totals()


def payment_window_stream_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final payment window totals settled by the restartable stream."""
    from ordertide.session import job_folder
    return payment_window_stream(spark, base_dir, job_folder(spark, "payment_windows", base_dir))
