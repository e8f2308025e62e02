"""Serving tables, as-of joins and caller-supplied logic on rows made up for
the tests, with answers stated or computed by brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ordertide.operators import user
from ordertide.operators.joins import asof_join
from ordertide.plans import extensions
from ordertide.sinks.serving import refresh_table
from tests.test_small_cases import T0, socket

SECOND = dt.timedelta(seconds=1)


def at(seconds):
    return T0 + seconds * SECOND


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_refreshed_table_drops_keys_without_rows(spark):
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert rows(refresh_table(spark, first, "refresh_case", ["k"])) == [("a", 1), ("b", 2)]
    assert rows(spark.table("refresh_case")) == [("a", 1), ("b", 2)]
    refresh_table(spark, first.where("k = 'b'"), "refresh_case", ["k"])
    assert rows(spark.table("refresh_case")) == [("b", 2)]
    refresh_table(spark, first.where("false"), "refresh_case", ["k"])
    assert rows(spark.table("refresh_case")) == []


def test_asof_join_with_one_busy_key(spark):
    rnd = random.Random(3)
    keys = ["hot"] * 8 + ["b", None, "unknown"]
    times = [None] + [at(3600 * h) for h in range(0, 24 * 9, 5)]
    facts = [(n, rnd.choice(keys), rnd.choice(times)) for n in range(400)]
    versions = [(n, rnd.choice(["hot", "b", None]), rnd.choice(times), n) for n in range(60)]
    versions += [(60, "b", at(-10**9), 60), (61, "hot", at(10**9), 61)]
    got = asof_join(spark.createDataFrame(facts, "id int, k string, t timestamp"),
                    spark.createDataFrame(versions, "line int, k string, since timestamp, v int"),
                    ["k"], "t", "since", ["line"], ["v"])

    def in_force(k, t):
        known = [(since, line, v) for line, vk, since, v in versions if k and vk == k and t and since and since <= t]
        return max(known)[2] if known else None

    assert rows(got, "id", "v") == sorted(((n, in_force(k, t)) for n, k, t in facts), key=repr)


class Sessions:
    """Counts a key's rows until none has come for ten seconds."""

    def __init__(self):
        self.n, self.last = 0, None

    def on_row(self, name, row, timers):
        self.n, self.last = self.n + (row.weight if name == "weighted" else 1), row.event_us
        timers.set(row.event_us + 10_000_000, row.event_us)
        return ()

    def on_timer(self, at_us, last, timers):
        if last == self.last and self.n:
            yield "session", self.n, at_us
            self.n = 0


def test_timers_fire_between_rows_and_at_the_end(spark):
    plain = spark.createDataFrame([("x", at(0), 1), ("x", at(10), 2), ("x", at(30), 3), ("x", None, 4), (None, at(1), 5)],
                                  "k string, t timestamp, line int")
    weighted = spark.createDataFrame([("x", at(31), 6, "big")], "k string, t timestamp, line int, size string")
    sizes = spark.createDataFrame([("big", 5)], "size string, weight int")
    out = user.keyed_process({"plain": plain, "weighted": weighted}, "k", "t", ["line"], Sessions,
                             "what string, n int, at_us bigint", shared=sizes, shared_on=["size"])
    ends = out.select("n", F.timestamp_micros("at_us").alias("t"))
    assert rows(ends) == sorted([(2, at(20)), (6, at(41)), (1, at(11))], key=repr)


def test_keyed_scan_crosses_batches(spark):
    """A key whose rows fill many Arrow batches keeps its state between them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        many = spark.range(500).select(F.when(F.col("id") % 5 == 0, "b").otherwise("hot").alias("k"),
                                       F.timestamp_seconds("id").alias("t"), F.col("id").alias("line"))
        out = user.keyed_process({"plain": many}, "k", "t", ["line"], Sessions, "what string, n int, at_us bigint")
        assert rows(out, "n") == [(100,), (400,)]
    finally:
        spark.conf.set(name, before)


def feed(spark):
    lines = [(1, "order", at(0), "7,10.0,Yanwei,1"), (2, "order", at(1), "7,30.0,Yanwei,2"),
             (3, "order_status", at(5), "7,2021-04-21 10:00:05,2,3"), (4, "order", at(6), "8,5.0,Taobao,4")]
    return socket(spark, lines)


def test_orders_answered_or_overdue(spark):
    got = extensions.user_stateful_function(spark, feed(spark))
    assert rows(got) == sorted([(7, 1, 3, at(5), False), (7, 2, 3, at(5), True), (8, 4, None, at(66), False)], key=repr)


def test_row_function_and_join_combiner(spark):
    base = feed(spark)
    assert rows(extensions.user_row_function(spark, base)) == [("7", 1, "10.0", "Yanwei"), ("7", 2, "30.0", "Yanwei")]
    assert rows(extensions.user_join_combiner(spark, base), "order_code", "payment", "handle_type") == [
        (7, 10.0, 2), (7, 30.0, 2)]


def test_window_functions_against_sql(spark, sf01):
    from ordertide.plans.lines import keyed_values
    want = (keyed_values(spark, sf01).groupBy("key", F.window("arrival_ts", "20 seconds")["start"].alias("window_start"))
            .agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.round(F.avg("value"), 6).alias("a")))
    got = extensions.user_window_function(spark, sf01)
    assert rows(got.select("key", "window_start", "n", "total", F.round("avg_value", 6))) == rows(want)
    mean = extensions.user_aggregate(spark, sf01)
    assert rows(mean.select("key", "window_start", F.round("result", 6))) == rows(want, "key", "window_start", "a")


def test_flat_map_tags_shipped_dispatches_twice(spark, sf01):
    from ordertide.plans.lines import dispatch_lines_ingest
    d = dispatch_lines_ingest(spark, sf01)
    tags = {r.tag: r["count"] for r in extensions.user_flat_map(spark, sf01).groupBy("tag").count().collect()}
    shipped = d.where("send_time = 2").count()
    assert tags == {"is_send": shipped, "notice": shipped, "no_send": d.count() - shipped}
