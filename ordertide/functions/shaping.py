"""Shaping rows for serving tables and text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(*parts, sep: str = "_") -> Column:
    """Serving-table row key: parts joined by ``sep``; null parts are skipped
    together with their separator."""
    return F.concat_ws(sep, *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string")
                              for p in parts])


def strip_chars(col: Column, chars: str) -> Column:
    """Remove every occurrence of the literal text ``chars``."""
    return F.replace(col, F.lit(chars), F.lit(""))
