"""Worked examples of the extension points over the socket feeds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import user
from ordertide.plans.lines import _orders_statuses, dispatch_lines_ingest, keyed_values, order_lines_ingest

ANSWER_WITHIN_US = 60_000_000


def user_row_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map and filter: order lines of one platform reshaped for a keyed sink
    (row key, payment as text)."""
    o = order_lines_ingest(spark, base_dir)
    return user.map_rows(o, lambda d: {"rowkey": d.order_code.cast("string"), "line_no": d.line_no,
                                       "payment": d.payment.cast("string"), "platform": d.platform},
                         keep=lambda d: d.platform == "Yanwei")


class _AverageAcc:
    """A (sum, count) accumulator for an average."""

    @staticmethod
    def create():
        return (0, 0)

    @staticmethod
    def add(acc, rows: pd.DataFrame):
        return (acc[0] + int(rows["value"].sum()), acc[1] + len(rows))

    @staticmethod
    def merge(a, b):
        return (a[0] + b[0], a[1] + b[1])

    @staticmethod
    def result(acc):
        return acc[0] / acc[1] if acc[1] else None


def user_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average value per key and 20 s window with a mergeable (sum, count)
    accumulator run map-side."""
    kv = keyed_values(spark, base_dir).withColumn("window_start", F.window("arrival_ts", "20 seconds")["start"])
    a = _AverageAcc
    return user.mergeable_aggregate(kv.select("key", "window_start", "value"), ["key", "window_start"],
                                    a.create, a.add, a.merge, a.result, "double")


def user_window_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """A function over each key's 20 s window: count, sum and average."""
    kv = keyed_values(spark, base_dir).select("key", "arrival_ts", "value")

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": [pdf["key"].iloc[0]], "window_start": [pdf["window_start"].iloc[0]],
                             "window_end": [pdf["window_end"].iloc[0]], "n": [len(pdf)],
                             "total": [int(pdf["value"].sum())], "avg_value": [float(pdf["value"].mean())]})

    return user.per_window(kv, ["key"], "arrival_ts", "20 seconds", summarize,
                           "key string, window_start timestamp, window_end timestamp, n bigint, total bigint, avg_value double")


def user_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dispatch event emits a tagged row for its state and, when it is
    shipped, a second row for the shipment notice."""
    d = dispatch_lines_ingest(spark, base_dir).select("line_no", "logistics_order_code", "send_time")

    def tags(df):
        shipped = df.send_time == 2
        base = F.struct(F.when(shipped, F.lit("is_send")).otherwise(F.lit("no_send")).alias("tag"),
                        df.logistics_order_code.alias("value"))
        notice = F.struct(F.lit("notice").alias("tag"), F.concat(df.logistics_order_code, F.lit(" shipped")).alias("value"))
        return F.when(shipped, F.array(base, notice)).otherwise(F.array(base))

    return user.flat_map(d, tags)


def user_join_combiner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and status lines of one code in one 60 s window, combined into
    an order-detail row by a caller's function of both rows."""
    o, s = _orders_statuses(spark, base_dir)
    w = lambda df: df.withColumn("window_start", F.window("arrival_ts", "60 seconds")["start"])
    combine = lambda l, r: {"order_code": l["order_code"], "payment": l["payment"], "pay_time": r["pay_time"],
                            "handle_type": r["handle_type"], "platform": l["platform"],
                            "timestamp1": l["timestamp1"], "timestamp2": r["timestamp2"]}
    return user.join_with(w(o), w(s), ["order_code", "window_start"], combine)


class _Answers:
    """Orders of one code that wait for their next status line."""

    def __init__(self):
        self.waiting = {}

    def on_row(self, name, row, timers):
        if name == "order":
            self.waiting[row.line_no] = row
            timers.set(row.event_us + ANSWER_WITHIN_US, row.line_no)
        else:
            for order in self.waiting.values():
                yield order.order_code, order.line_no, row.line_no, row.event_us, order.payment > order.usual_payment
            self.waiting.clear()

    def on_timer(self, at_us, line_no, timers):
        order = self.waiting.pop(line_no, None)
        if order is not None:
            yield order.order_code, line_no, None, at_us, order.payment > order.usual_payment


def user_stateful_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders answered by a status line of their code within a minute, or
    reported without one by a timer when the minute has passed.

    Two inputs share the state, and a table of usual payments per platform
    that every key sees tells which orders are large."""
    o, s = _orders_statuses(spark, base_dir)
    orders = o.select("order_code", "line_no", "arrival_ts", "platform", "payment")
    usual = orders.groupBy("platform").agg(F.avg("payment").alias("usual_payment"))
    out = user.keyed_process(
        {"order": orders, "status": s.select("order_code", "line_no", "arrival_ts")}, "order_code", "arrival_ts",
        ["line_no"], _Answers, "order_code int, line_no bigint, status_line_no bigint, at_us bigint, large boolean",
        shared=usual, shared_on=["platform"])
    return out.select("order_code", "line_no", "status_line_no", F.timestamp_micros("at_us").alias("decided_ts"), "large")
