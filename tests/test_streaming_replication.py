"""Streaming replication publishes exactly the batch records across a restart."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from ordertide.plans import express
from ordertide.streaming.replication import ReplicationJob, express_replication_stream


def test_replication_stream_restart(spark, odd):
    src = spark.read.parquet(os.path.join(odd, "express_changes.parquet"))
    qs = src.approxQuantile("binlog_pos", [0.5], 0.0)
    stage, live = tempfile.mkdtemp(prefix="bin-stage-"), tempfile.mkdtemp(prefix="bin-live-")
    src.where(F.col("binlog_pos") <= qs[0]).coalesce(1).write.parquet(f"{stage}/p0")
    src.where(F.col("binlog_pos") > qs[0]).coalesce(1).write.parquet(f"{stage}/p1")
    shutil.copy(os.path.join(odd, "express_snapshot.parquet"), f"{live}/express_snapshot.parquet")

    def publish(i):
        f = [n for n in os.listdir(f"{stage}/p{i}") if n.endswith(".parquet")][0]
        os.link(f"{stage}/p{i}/{f}", f"{live}/express_changes-{i}.parquet")
        os.utime(f"{live}/express_changes-{i}.parquet", (1_000_000 + i, 1_000_000 + i))

    root = tempfile.mkdtemp(prefix="repl-")
    publish(0)
    express_replication_stream(spark, live, root, max_files=1)
    publish(1)
    got = express_replication_stream(spark, live, root, max_files=1)
    want = express.express_replication(spark, odd)
    cols = ["pos", "seq", "op", "pk_express_id", "value"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_replayed_first_batch_changes_nothing(spark, odd, tmp_path):
    changes = spark.read.parquet(os.path.join(odd, "express_changes.parquet"))
    job = ReplicationJob(spark, str(tmp_path), spark.read.parquet(os.path.join(odd, "express_snapshot.parquet")))
    job(changes, 0)
    before = job.published.read().count(), job.replica.read().count()
    job(changes, 0)
    assert (job.published.read().count(), job.replica.read().count()) == before
