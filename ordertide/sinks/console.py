"""Showing rows and changes for inspection: ``show`` for tables, the console
sink for streams.  Nothing here is a result; it is for people watching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def show_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> None:
    """Print up to ``n`` rows (in ``order_by`` order when given); only those
    rows come to the driver."""
    (df.orderBy(*order_by) if order_by else df).show(n, truncate=False)


def console_stream(df: DataFrame, rows_per_batch: int = 20, mode: str = "append") -> DataStreamWriter:
    """A console sink for a streaming DataFrame; call ``.start()`` on it."""
    return (df.writeStream.format("console").outputMode(mode)
            .option("numRows", rows_per_batch).option("truncate", "false"))
