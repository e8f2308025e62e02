"""Extension points: apply a caller's logic to rows, groups, windows, join
pairs or keyed state.

Callers pass Spark ``Column`` functions where they can, so the work stays in
the JVM; Python callables run over Arrow batches (pandas), never row by row
through the driver.
"""

from __future__ import annotations

import heapq
from functools import reduce
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.sequence import scan_by_key


def map_rows(df: DataFrame, fn: Callable[[DataFrame], dict[str, Column]],
             keep: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Per-row map (and optional filter) written as column expressions:
    ``fn`` returns the output columns by name, ``keep`` a boolean column."""
    out = df.where(keep(df)) if keep is not None else df
    return out.select(*[c.alias(n) for n, c in fn(out).items()])


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Per-row logic that needs Python, applied to Arrow batches."""
    return df.mapInPandas(lambda it: (fn(b) for b in it), schema)


def mergeable_aggregate(df: DataFrame, by: list[str], create: Callable[[], object],
                        add: Callable[[object, pd.DataFrame], object], merge: Callable[[object, object], object],
                        result: Callable[[object], object], result_type: str) -> DataFrame:
    """A caller's aggregate with ``create``, ``add``, ``merge`` and ``result``.

    ``add`` folds a pandas batch of one group's rows into an accumulator.  It
    runs map-side on every partition (one accumulator per group and task),
    the accumulators are shuffled by group, and ``merge`` combines at most
    one accumulator per task for each group, so a large group never meets
    in one place as rows.
    """
    import pickle

    key_types = ", ".join(f"{k} {t}" for k, t in df.select(*by).dtypes)

    def partial(it):
        accs: dict = {}
        for b in it:
            for key, g in b.groupby(by, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                accs[key] = add(accs.get(key, create()), g)
        rows = [list(k) + [pickle.dumps(a)] for k, a in accs.items()]
        yield pd.DataFrame(rows, columns=by + ["_acc"])

    partials = df.mapInPandas(partial, f"{key_types}, _acc binary")

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for blob in pdf["_acc"]:
            acc = merge(acc, pickle.loads(blob))
        out = pdf[by].iloc[:1].copy()
        out["result"] = [result(acc)]
        return out

    return partials.groupBy(*by).applyInPandas(final, f"{key_types}, result {result_type}")


def per_window(df: DataFrame, key: list[str], ts: str, size: str,
               fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A caller's function over all rows of each key and tumbling window.
    The function sees ``window_start`` and ``window_end`` columns too."""
    w = F.window(ts, size)
    staged = df.withColumn("window_start", w["start"]).withColumn("window_end", w["end"])
    return staged.groupBy(*key, "window_start").applyInPandas(fn, schema)


def flat_map(df: DataFrame, fn: Callable[[DataFrame], Column]) -> DataFrame:
    """Zero or more tagged rows per input row: ``fn`` returns an array of
    structs, which is exploded (an empty array emits nothing)."""
    return df.select("*", F.explode(fn(df)).alias("_out")).select("*", "_out.*").drop("_out")


def join_with(left: DataFrame, right: DataFrame, on: list[str], combine: Callable[[Column, Column], dict[str, Column]],
              how: str = "inner") -> DataFrame:
    """Join, then build each output row with ``combine(left_row, right_row)``
    over the two rows as structs."""
    l = left.select(*on, F.struct(*[c for c in left.columns]).alias("_l"))
    r = right.select(*on, F.struct(*[c for c in right.columns]).alias("_r"))
    j = l.join(r, on, how)
    return j.select(*[c.alias(n) for n, c in combine(F.col("_l"), F.col("_r")).items()])


class Timers:
    """Pending timers of one key, in microseconds of event time."""

    def __init__(self):
        self._heap: list[tuple] = []
        self._added = 0

    def set(self, at_us: int, tag=None) -> None:
        heapq.heappush(self._heap, (at_us, self._added, tag))
        self._added += 1

    def due(self, before_us: int | None) -> Iterator[tuple]:
        """Take out the timers before a time (None: all of them), earliest first."""
        while self._heap and (before_us is None or self._heap[0][0] < before_us):
            at_us, _, tag = heapq.heappop(self._heap)
            yield at_us, tag


def keyed_process(inputs: dict[str, DataFrame], key: str, ts: str, order: list[str], make: Callable, schema: str,
                  shared: DataFrame | None = None, shared_on: list[str] | None = None) -> DataFrame:
    """Run a caller's logic with state and timers over each key of one or more inputs.

    ``make()`` returns an object that serves one key and keeps its state in
    attributes.  ``on_row(name, row, timers)`` gets the rows of all inputs by
    ``ts`` and ``order``, each with the name of its input, the time as
    ``event_us`` and null in columns that its input lacks.
    ``on_timer(at_us, tag, timers)`` runs once event time has passed a timer;
    rows at a timer's exact time come first, and timers left after the last
    row fire at the end.  Both yield output tuples in the order of ``schema``.

    ``shared`` is a table that all keys see: its columns are joined to every
    row on ``shared_on``, null where it has no match.  Rows without a time are
    left out.
    """
    tagged = [df.withColumn("input_name", F.lit(name)) for name, df in inputs.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    rows = rows.where(F.col(ts).isNotNull()).withColumn("event_us", F.unix_micros(ts))
    if shared is not None:
        rows = rows.join(shared, shared_on, "left")

    def new_scan():
        logic, timers = make(), Timers()

        def scan(batch):
            for row in batch.itertuples(index=False) if batch is not None else ():
                for at_us, tag in timers.due(row.event_us):
                    yield from logic.on_timer(at_us, tag, timers)
                yield from logic.on_row(row.input_name, row, timers)
            if batch is None:
                for at_us, tag in timers.due(None):
                    yield from logic.on_timer(at_us, tag, timers)

        return scan

    return scan_by_key(rows, key, ["event_us", *order], new_scan, schema)
