"""Streaming order jobs equal their batch forms across micro-batches and a
stop/restart from the checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordertide.plans import orders as P
from ordertide.streaming import orders as S


def same_rows(a, b):
    a = a.select(*b.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_feed(spark, odd):
    """The odd change messages cut into four files by offset range, written
    to a scratch folder; the first two are visible at the start."""
    src = spark.read.parquet(os.path.join(odd, "canal_messages.parquet"))
    qs = src.approxQuantile("kafka_offset", [0.25, 0.5, 0.75], 0.0)
    bounds = [None] + qs + [None]
    stage, live = tempfile.mkdtemp(prefix="feed-stage-"), tempfile.mkdtemp(prefix="feed-live-")
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("kafka_offset") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("kafka_offset") <= bounds[i + 1])
        src.where(cond).coalesce(1).write.parquet(f"{stage}/part{i}")
    def publish(i):
        dest = f"{live}/canal_messages-{i}.parquet"
        if os.path.exists(dest):
            return
        f = [n for n in os.listdir(f"{stage}/part{i}") if n.endswith(".parquet")][0]
        os.link(f"{stage}/part{i}/{f}", dest)
        os.utime(dest, (1_000_000 + i, 1_000_000 + i))
    return live, publish, stage


def test_area_report_stream_restart(spark, split_feed, odd):
    live, publish, stage = split_feed
    root = tempfile.mkdtemp(prefix="area-stream-")
    publish(0); publish(1)
    S.area_report_stream(spark, live, root, max_files=1)
    publish(2); publish(3)
    out = S.area_report_stream(spark, live, root, max_files=1)
    same_rows(out, P.area_sales_report(spark, odd))
    # Replaying the last batch (same rows, same id) rewrites the same folders
    # and changes nothing.
    job = S.AreaReportJob(spark, root)
    last = max(b for _, b in job.sales.runs())
    job(spark.read.parquet(f"{stage}/part3"), last)
    same_rows(job.report(), P.area_sales_report(spark, odd))


def test_top_two_stream_restart(spark, split_feed, odd):
    live, publish, _ = split_feed
    root = tempfile.mkdtemp(prefix="top-stream-")
    out = S.shop_top_two_stream(spark, live, root, max_files=1)
    same_rows(out, P.shop_top_two_daily(spark, odd))
    rep = S.OrderReplica(spark, root)
    same_rows(rep.current("order"), P.order_current_rows(spark, odd))
    same_rows(rep.current("status"), P.status_current_rows(spark, odd))


def test_area_changelog_replays_to_the_report(spark, split_feed, odd):
    """Applying the published changes in batch order rebuilds the report."""
    from pyspark.sql import Window
    live, publish, _ = split_feed
    for i in range(4):
        publish(i)
    ch = S.area_report_changelog(spark, live, max_files=1)
    w = Window.partitionBy("province", "city").orderBy(F.col("batch_id").desc())
    last = ch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1 AND op = 'upsert'")
    want = P.area_sales_report(spark, odd)
    same_rows(last.select(*want.columns), want)


def test_top_two_changelog_replays_to_the_table(spark, split_feed, odd):
    from pyspark.sql import Window
    live, publish, _ = split_feed
    for i in range(4):
        publish(i)
    ch = S.shop_top_two_changelog(spark, live, max_files=1)
    w = Window.partitionBy("shop_code", "rank_no").orderBy(F.col("batch_id").desc(), F.col("op").desc())
    last = ch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1 AND op = 'upsert'")
    want = P.shop_top_two_daily(spark, odd)
    same_rows(last.select(*want.columns), want)
