"""Per-key event patterns: follow-up matching with timeouts, and reminders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.sequence import neighbors, scan_by_key


def followed_by(events: DataFrame, key: list[str], block: Column, is_start: Column, is_end: Column,
                within_us: int) -> DataFrame:
    """Each start row with the first end row after it (same key).

    Adds ``end`` (struct of the end's ``line_no`` and ``ts``, or null) and
    ``matched``: the end arrived strictly less than ``within_us`` after the
    start.  One end closes every start open before it, and other rows may lie
    between.  Events need ``line_no`` (arrival order) and ``ts``.
    """
    n = neighbors(events.withColumn("_start", is_start), key, ["line_no"], block,
                  nxt={"end": (is_end, F.struct("line_no", "ts"))})
    gap = F.unix_micros(F.col("end.ts")) - F.unix_micros(F.col("ts"))
    return (n.where("_start").drop("_start")
            .withColumn("matched", F.coalesce(F.col("end").isNotNull() & (gap < within_us), F.lit(False))))


def reminders(events: DataFrame, key: str, every_us: int, expire_us: int, horizon) -> DataFrame:
    """Emissions of a keyed reminder process.

    Per key in ``line_no`` order, with ``ts`` the arrival time, ``shipped`` a
    boolean and ``version`` the scheduled time text:

    * not shipped, nothing stored: emit it, store it, start a timer at +every
    * not shipped, stored, same version: nothing; new version: stop the timer
    * shipped, stored: emit it and stop the timer (the stored row stays)
    * shipped, nothing stored: nothing
    * a timer with a stored row emits that row and sets the next one

    A stored row expires ``expire_us`` after it was stored.  Timers fire up to
    ``horizon`` (inclusive); a row arriving at a timer's exact time is handled
    first.  Returns ``key, line_no, emit_ts, kind`` ('event' or 'reminder').

    Event emissions and each timer chain's start and stop are found by a scan
    over each key's events that remembers the stored row only; reminder rows
    are then generated by Spark with ``sequence``, so a long chain never sits
    in Python.
    """
    src = events.select(F.col(key).alias("k"), "line_no", F.unix_micros("ts").alias("t"),
                        F.col("shipped"), F.col("version"))

    def new_scan():
        store = None  # (line_no, version, stored_at)
        chain = None  # [k, line_no, start_us, stop_us]

        def scan(rows):
            nonlocal store, chain
            if rows is None:
                if chain is not None:
                    yield (*chain, "reminder")
                return
            for k, line, t, shipped, version in zip(*[rows[c] for c in ("k", "line_no", "t", "shipped", "version")]):
                if store is not None and t >= store[2] + expire_us:
                    store = None
                if not shipped:
                    if store is None:
                        if chain is not None:
                            yield (*chain, "reminder")
                        yield k, line, t, t, "event"
                        store = (line, version, t)
                        chain = [k, line, t, t + expire_us]
                    elif version != store[1] and chain is not None:
                        chain[3] = min(chain[3], t)
                elif store is not None:
                    yield k, line, t, t, "event"
                    if chain is not None:
                        chain[3] = min(chain[3], t)

        return scan

    spans = scan_by_key(src, "k", ["line_no"], new_scan,
                        "k string, line_no bigint, start_us bigint, stop_us bigint, kind string")
    ev = spans.where(F.col("kind") == "event").select(
        F.col("k").alias(key), "line_no", F.timestamp_micros("start_us").alias("emit_ts"), "kind")
    horizon_us = F.unix_micros(F.lit(horizon).cast("timestamp"))
    # Reminders at start + i*every for i >= 1, strictly before the stop and up to the horizon.
    last_i = F.least(F.floor((F.col("stop_us") - F.col("start_us") - 1) / F.lit(every_us)),
                     F.floor((horizon_us - F.col("start_us")) / F.lit(every_us))).cast("bigint")
    rem = (spans.where((F.col("kind") == "reminder") & (last_i >= 1))
           .select(F.col("k").alias(key), "line_no", "start_us",
                   F.explode(F.sequence(F.lit(1).cast("bigint"), last_i)).alias("i"))
           .select(key, "line_no",
                   F.timestamp_micros(F.col("start_us") + F.col("i") * F.lit(every_us)).alias("emit_ts"),
                   F.lit("reminder").alias("kind")))
    return ev.unionByName(rem)
