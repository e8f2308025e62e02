"""Streams finish or fail, resume, and keep rows that share an arrival time with a restart."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ordertide.operators import keyed
from ordertide.streaming import common


def lines(spark, folder, name, rows):
    """Made-up socket lines, one file for each call."""
    spark.createDataFrame(rows, "line_no long, channel string, arrival_ts timestamp, line string").coalesce(1).write.parquet(
        f"{folder}/stage-{name}")
    part = next(f for f in os.listdir(f"{folder}/stage-{name}") if f.endswith(".parquet"))
    os.makedirs(f"{folder}/live", exist_ok=True)
    os.link(f"{folder}/stage-{name}/{part}", f"{folder}/live/socket_lines-{name}.parquet")
    return f"{folder}/live"


def test_unfinished_stream_raises(spark, tmp_path):
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 10).load()
    slow = rows.writeStream.foreachBatch(lambda df, i: __import__("time").sleep(20))
    with pytest.raises(TimeoutError):
        common.run_to_end(slow.option("checkpointLocation", f"{tmp_path}/c"), 2)


def test_unreadable_history_is_an_error(spark, tmp_path):
    assert common.BatchLog(spark, f"{tmp_path}/none").committed() == []
    os.makedirs(f"{tmp_path}/log/commits")
    log = common.BatchLog(spark, f"{tmp_path}/log")
    log.spark = type("Broken", (), {"read": property(lambda self: (_ for _ in ()).throw(OSError("storage")))})()
    with pytest.raises(OSError):
        log.committed()


def test_running_sum_keeps_null_keys(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 6), ("a", 1, 7)], "k string, t long, v long")
    found = keyed.running_sum(rows, ["k"], ["t"], "v", "s", F.col("t")).collect()
    assert sorted((r.k or "", r.s) for r in found) == [("", 5), ("", 11), ("a", 7)]
