"""Streamed conversion and platform revenue equal their batch jobs across batches and restarts."""

import os
import shutil

from pyspark.sql import functions as F

from ordertide.plans import lines, rates
from ordertide.streaming.rates import convert_orders
from ordertide.streaming.revenue import keep_revenue
from tests.oracle import canon


def cut(spark, base, name, column, parts, tmp_path):
    """The table in ``parts`` files, split by the rank of ``column``."""
    rows = spark.read.parquet(f"{base}/{name}.parquet")
    edges = rows.select(F.col(column).cast("double").alias("at")).approxQuantile(
        "at", [i / parts for i in range(1, parts)], 0.0)
    part = sum((F.col(column).cast("double") > edge).cast("int") for edge in edges)
    files = []
    for i in range(parts):
        rows.where(part == i).coalesce(1).write.parquet(f"{tmp_path}/{name}-{i}")
        files += [str(f) for f in (tmp_path / f"{name}-{i}").glob("*.parquet")]
    return files


def publish(file, live, name, number):
    target = live / f"{name}-{number}.parquet"
    shutil.copy(file, target)
    os.utime(target, (1_000_000 + number, 1_000_000 + number))


def test_conversion_with_rates_behind_and_late(spark, odd, tmp_path):
    orders = cut(spark, odd, "rate_orders", "order_time", 2, tmp_path)
    known = cut(spark, odd, "currency_rates", "update_time", 3, tmp_path)
    live = tmp_path / "live"
    live.mkdir()
    # The middle rates come last, after orders of their time were converted.
    for number, (batch_of_orders, batch_of_rates) in enumerate([(orders[1], known[0]), (orders[0], known[2]),
                                                                (None, known[1])]):
        if batch_of_orders:
            publish(batch_of_orders, live, "rate_orders", number)
        publish(batch_of_rates, live, "currency_rates", number)
        found = convert_orders(spark, str(live), str(tmp_path / "job"), max_files=1)
    assert canon(found.collect()) == canon(rates.rate_conversion_asof(spark, odd).collect())


def test_revenue_across_batches_and_a_restart(spark, odd, tmp_path):
    files = cut(spark, odd, "socket_lines", "line_no", 3, tmp_path)
    live = tmp_path / "live"
    live.mkdir()
    publish(files[0], live, "socket_lines", 0)
    keep_revenue(spark, str(live), str(tmp_path / "job"))
    publish(files[1], live, "socket_lines", 1)
    publish(files[2], live, "socket_lines", 2)
    found = keep_revenue(spark, str(live), str(tmp_path / "job"), max_files=1)
    assert canon(found.collect()) == canon(lines.platform_latest_revenue(spark, odd).collect())
