"""Streaming replication of the courier table: publish the snapshot once,
then every binlog change after the snapshot position as before/after records.

The replica (current rows) is a versioned table; each micro-batch takes the
before-images of its keys from it, publishes its records to a per-batch
topic log and writes the next replica version.  Positions already published
are skipped, so a replayed or re-delivered change is never published twice,
and a restart resumes from the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.plans import express as X
from ordertide.sources.replication import snapshot_then_changes
from ordertide.sources.tables import read_table
from ordertide.streaming.common import BatchLog, VersionedTable, run_to_end, table_stream

ROW_DDL = ("pk_express_id bigint, data_id string, express_code bigint, express_name string, start_time string, "
           "end_time string, etl_datetime timestamp")


class ReplicationJob:
    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        self.spark, self.snapshot = spark, snapshot
        self.published = BatchLog(spark, f"{root}/records")
        self.replica = VersionedTable(spark, f"{root}/replica")

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        first = not [b for b in self.replica.log.committed() if b < batch_id]
        log = snapshot_then_changes(self.snapshot, changes, X.KEY, X.COLUMNS)
        if not first:
            log = log.where(F.col("op") != "r")
            done = self.published.read(upto=batch_id - 1)
            if done is not None:
                log = log.join(done.select(F.col("pos").alias("_p")).distinct(),
                               F.col("pos") == F.col("_p"), "left_anti").drop("_p")
        log = log.persist()
        keys = log.select(X.KEY).distinct()
        state = self.replica.read(before=batch_id)
        prior = (state.join(keys, X.KEY, "left_semi").select(F.lit("s").alias("op"), F.lit(-1).cast("bigint").alias("pos"),
                                                              *X.COLUMNS)
                 if state is not None else None)
        full = log if prior is None else prior.unionByName(log)
        self.published.write(X.replication_records(full), batch_id)
        after = X.current_from(full)
        base = state if state is not None else self.spark.createDataFrame([], ROW_DDL)
        self.replica.write(base.join(keys, X.KEY, "left_anti").unionByName(after), batch_id)
        log.unpersist()


def express_replication_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                               timeout_s: int | None = None) -> DataFrame:
    job = ReplicationJob(spark, root, read_table(spark, base_dir, "express_snapshot"))
    stream = table_stream(spark, base_dir, "express_changes", max_files)
    run_to_end(stream.writeStream.foreachBatch(job).option("checkpointLocation", f"{root}/checkpoint"), timeout_s)
    return job.published.read()


def express_replication_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replication records published by the restartable stream."""
    from ordertide.session import job_folder
    return express_replication_stream(spark, base_dir, job_folder(spark, "express_replication", base_dir))
