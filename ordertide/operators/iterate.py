"""Feedback loops: apply a step until rows are finished."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame], done: Callable[[DataFrame], Column],
                  max_rounds: int, checkpoint_every: int = 10) -> DataFrame:
    """Apply ``step`` to every row, feed unfinished rows back, and return the
    finished rows with the round (``rounds``) in which they finished.

    Every row takes at least one round.  Rows still unfinished after
    ``max_rounds`` are returned with ``rounds`` = null so nothing is lost.
    The loop stops early once no row is left; lineage is cut every
    ``checkpoint_every`` rounds with a reliable checkpoint in the session's
    checkpoint folder, so plans stay small and a lost executor recomputes from
    the last checkpoint rather than from the first round.  The number of Spark
    jobs grows with the number of rounds, so prefer a closed form when the
    step allows one.
    """
    from ordertide.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    finished = []
    live = df
    for r in range(1, max_rounds + 1):
        stepped = step(live)
        out = stepped.where(done(stepped)).withColumn("rounds", F.lit(r).cast("bigint"))
        live = stepped.where(~done(stepped))
        if r % checkpoint_every == 0:
            out = out.checkpoint()
            live = live.checkpoint()
            if live.isEmpty():
                finished.append(out)
                break
        finished.append(out)
    else:
        finished.append(live.withColumn("rounds", F.lit(None).cast("bigint")))
    result = finished[0]
    for f in finished[1:]:
        result = result.unionByName(f)
    return result
