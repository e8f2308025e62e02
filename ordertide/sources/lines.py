"""Parsers for delimited text lines from socket feeds.

Each parser takes the raw ``socket_lines`` table (``line_no``, ``channel``,
``arrival_ts``, ``line``) and returns ``(accepted, rejects)``; rejects keep
``line_no`` and the raw ``line`` so a bad line never stops a job.
Numbers follow strict text rules: an integer is an optional sign and digits
that fit the type; nothing is trimmed unless a parser says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def channel(lines: DataFrame, name: str) -> DataFrame:
    return lines.where(F.col("channel") == name)


def fields(line: Column, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty fields."""
    quoted = "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep
    return F.split(F.regexp_replace(line, f"({quoted})+$", ""), quoted, -1)


def int_or(text: Column, default, spark_type: str = "int") -> Column:
    """Integer text (sign and digits, fitting the type), else ``default``."""
    parsed = F.when(text.rlike(INT_TEXT), text.try_cast(spark_type))
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast(spark_type))


def decimal_or(text: Column, default, spark_type: str) -> Column:
    """Decimal text (digits, optional point and exponent), else ``default``."""
    parsed = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(spark_type))
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast(spark_type))


def _split(df: DataFrame, min_fields: int, sep: str = ","):
    f = df.withColumn("_f", fields(F.col("line"), sep))
    ok = F.size("_f") >= min_fields
    return f.where(ok), f.where(~ok).select("line_no", "line")


def part(i: int) -> Column:
    """Field ``i`` of the split line, null when the line is shorter."""
    return F.get(F.col("_f"), i)


def parse_orders(lines: DataFrame):
    """Order lines: ``order_code,payment,platform,timestamp1``."""
    ok, bad = _split(channel(lines, "order"), 3)
    return ok.select("line_no", "arrival_ts",
                     int_or(part(0), 0).alias("order_code"),
                     decimal_or(part(1), 0.0, "float").alias("payment"),
                     part(2).alias("platform"),
                     int_or(part(3), None, "bigint").alias("timestamp1")), bad


def parse_statuses(lines: DataFrame):
    """Order-status lines: ``order_code,pay_time,handle_type,timestamp2``."""
    ok, bad = _split(channel(lines, "order_status"), 3)
    return ok.select("line_no", "arrival_ts",
                     int_or(part(0), 0).alias("order_code"),
                     part(1).alias("pay_time"),
                     int_or(part(2), 0).alias("handle_type"),
                     int_or(part(3), None, "bigint").alias("timestamp2")), bad


def parse_dispatches(lines: DataFrame):
    """Dispatch lines: ``logistics_order_code,dispatch_time,send_time,num``."""
    ok, bad = _split(channel(lines, "dispatch"), 4)
    return ok.select("line_no", "arrival_ts",
                     part(0).alias("logistics_order_code"),
                     part(1).alias("dispatch_time"),
                     int_or(part(2), 0).alias("send_time"),
                     int_or(part(3), 0).alias("num"),
                     F.try_to_timestamp(part(1), F.lit(TIME_FORMAT)).alias("dispatch_ts")), bad


def parse_payments(lines: DataFrame):
    """Payment lines ``id,payment,paytime`` with trimmed fields; a line whose
    paytime does not parse strictly is rejected."""
    ok, bad = _split(channel(lines, "payment"), 3)
    parsed = ok.select("line_no", "arrival_ts", "line",
                       F.trim(part(0)).alias("id"),
                       decimal_or(F.trim(part(1)), 0.0, "double").alias("payment"),
                       F.try_to_timestamp(F.trim(part(2)), F.lit(TIME_FORMAT)).alias("paytime"))
    good = parsed.where(F.col("paytime").isNotNull()).drop("line")
    late_bad = parsed.where(F.col("paytime").isNull()).select("line_no", "line")
    return good, bad.unionByName(late_bad)


def parse_keyed_values(lines: DataFrame):
    """``key,value`` lines: key trimmed, value a long integer as given (else 0)."""
    ok, bad = _split(channel(lines, "keyed_value"), 2)
    return ok.select("line_no", "arrival_ts", F.trim(part(0)).alias("key"),
                     int_or(part(1), 0, "bigint").alias("value"),
                     int_or(part(1), None, "bigint").alias("value_or_null")), bad


def parse_changelog_text(lines: DataFrame, name: str = "user_score", sep: str = "|"):
    """``INSERT|name|score`` / ``DELETE|name|score`` lines as ``+I`` / ``-D`` rows.

    Valid lines have exactly three fields, a verb spelled exactly, and an
    integer score; everything else, empty lines included, is rejected.
    """
    f = channel(lines, name).withColumn("_f", F.split(F.col("line"), "\\" + sep, -1))
    ok = ((F.size("_f") == 3) & part(0).isin("INSERT", "DELETE")
          & part(2).rlike(INT_TEXT) & part(2).try_cast("int").isNotNull())
    good = f.where(ok).select("line_no",
                              F.when(part(0) == "INSERT", F.lit("+I")).otherwise(F.lit("-D")).alias("op"),
                              part(1).alias("name"), part(2).cast("int").alias("score"))
    return good, f.where(~ok).select("line_no", "line")


# Accepted forms of mixed payment-time text, tried in order.
PAY_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss", "yyyy-MM-dd"]


def normalize_times(text: Column, formats=PAY_TIME_FORMATS) -> dict[str, Column]:
    """Timestamp, formatted text, epoch seconds, compact number and validity
    of mixed time text; unparsable text gives nulls and ``False``."""
    ts = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])
    return {"ts": ts,
            "ts_text": F.date_format(ts, TIME_FORMAT),
            "epoch_sec": F.unix_seconds(ts),
            "compact": F.date_format(ts, "yyyyMMddHHmmss").cast("bigint"),
            "is_valid": ts.isNotNull()}
