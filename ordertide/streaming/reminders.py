"""Dispatch reminders as a stateful stream with event-time timers.

State per logistics order: the stored row (line, dispatch time, stored-at),
and the next reminder time while the reminder chain is active.  Rows are
applied in arrival order; reminders due before a row are emitted before it
(rows of a micro-batch reach the processor before its timers), and an
expired timer emits every reminder up to the current watermark before
arming the next.  The watermark follows the arrival time with no delay, so
reminders are emitted up to the newest arrival, as in the batch job.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ordertide.sources import lines as L
from ordertide.streaming.common import ARRIVAL_DISORDER, run_to_end, table_stream

MINUTE_US = 60_000_000
DAY_US = 86_400_000_000
OUTPUT = "logistics_order_code string, line_no bigint, emit_ts timestamp, kind string"
STATE = StructType([StructField("line_no", LongType()), StructField("version", StringType()),
                    StructField("stored_us", LongType()), StructField("next_us", LongType())])


class ReminderProcessor(StatefulProcessor):
    def __init__(self, every_us: int = MINUTE_US, expire_us: int = DAY_US):
        self.every_us, self.expire_us = every_us, expire_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("stored", STATE)

    def _due(self, key, st, until_us: int, inclusive: bool, out: list):
        """Emit the chain's reminders before ``until_us``; returns the state."""
        line, version, stored, nxt = st
        while nxt is not None and (nxt <= until_us if inclusive else nxt < until_us):
            if nxt >= stored + self.expire_us:
                nxt = None
                break
            out.append((key, line, nxt, "reminder"))
            nxt += self.every_us
        return (line, version, stored, nxt)

    def _wakes(self, st):
        """When the state needs attention: its next reminder, or its end."""
        return None if st is None else st[2] + self.expire_us if st[3] is None else st[3]

    def _arm(self, st, old):
        if old is not None:
            self.handle.deleteTimer(old // 1000)
        if st is not None:
            self.handle.registerTimer(self._wakes(st) // 1000)

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows)).sort_values("line_no")
        st = self.state.get() if self.state.exists() else None
        armed = self._wakes(st)
        out = []
        for line, t, shipped, version in batch[["line_no", "t", "shipped", "version"]].itertuples(index=False, name=None):
            if st is not None:
                st = self._due(key[0], st, t, False, out)
                if t >= st[2] + self.expire_us:
                    st = None
            if not shipped:
                if st is None:
                    out.append((key[0], line, t, "event"))
                    st = (line, version, t, t + self.every_us)
                elif version != st[1]:
                    st = (st[0], st[1], st[2], None)
            elif st is not None:
                out.append((key[0], line, t, "event"))
                st = (st[0], st[1], st[2], None)
        self._arm(st, armed)
        if st is None:
            self.state.clear()
        else:
            self.state.update(st)
        yield _frame(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        out = []
        if self.state.exists():
            st = self.state.get()
            wm_us = timerValues.getCurrentWatermarkInMs() * 1000
            st = self._due(key[0], st, wm_us, True, out)
            if wm_us >= st[2] + self.expire_us:
                self.state.clear()
            else:
                self.handle.registerTimer(self._wakes(st) // 1000)
                self.state.update(st)
        yield _frame(out)

    def close(self) -> None:
        pass


def _frame(out):
    df = pd.DataFrame(out, columns=["logistics_order_code", "line_no", "emit_us", "kind"])
    df["emit_ts"] = pd.to_datetime(df["emit_us"].astype("int64"), unit="us")
    return df[["logistics_order_code", "line_no", "emit_ts", "kind"]]


def reminders_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                     timeout_s: int | None = None) -> DataFrame:
    """Run (or resume) the reminder stream; returns every emission."""
    src = table_stream(spark, base_dir, "socket_lines", max_files)
    d = L.parse_dispatches(src)[0].select(
        "logistics_order_code", "line_no", F.unix_micros("arrival_ts").alias("t"), "arrival_ts",
        (F.col("send_time") == 2).alias("shipped"), F.col("dispatch_time").alias("version"))
    out = (d.withWatermark("arrival_ts", ARRIVAL_DISORDER).groupBy("logistics_order_code")
           .transformWithStateInPandas(statefulProcessor=ReminderProcessor(), outputStructType=OUTPUT,
                                       outputMode="Append", timeMode="EventTime"))
    run_to_end(out.writeStream.format("parquet").option("path", f"{root}/emitted")
               .option("checkpointLocation", f"{root}/checkpoint"), timeout_s)
    return spark.read.schema(OUTPUT).parquet(f"{root}/emitted")


def dispatch_reminders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispatch reminders emitted by the restartable stateful stream."""
    from ordertide.session import job_folder
    return reminders_stream(spark, base_dir, job_folder(spark, "reminders", base_dir))
