"""Calendar arithmetic as column expressions, for whole-table jobs.

All times are UTC.  "Now" is always an explicit ``as_of`` argument so runs
are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Sunday first, matching ``dayofweek`` (1 = Sunday).
WEEKDAY_NAMES = ["星期日", "星期一", "星期二", "星期三", "星期四", "星期五", "星期六"]

MS_PER = {"day": 86_400_000, "hour": 3_600_000, "minute": 60_000, "second": 1_000}


def month_attributes(ts: Column) -> dict[str, Column]:
    """Reporting periods of a timestamp's date."""
    d = F.to_date(ts)
    start = F.trunc(d, "month")
    year = F.year(d)
    return {
        "create_date": d,
        "month_start": start,
        "month_end": F.last_day(d),
        "prev_month_start": F.add_months(start, -1),
        "prev_month_end": F.date_sub(start, 1),
        "next_month_start": F.add_months(start, 1),
        "days_in_month": F.dayofmonth(F.last_day(d)),
        "is_leap_year": (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0)),
        "weekday_name": F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(d)),
    }


def shift(ts: Column, unit: str, n: int) -> Column:
    """Move a timestamp by ``n`` calendar units; month and year shifts clamp
    the day to the target month's last day."""
    return F.timestamp_add(unit.upper(), F.lit(n), ts)


def diff_millis(start: Column, end: Column) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


def elapsed(start: Column, end: Column) -> dict[str, Column]:
    """Lead times between two timestamps, truncated toward zero."""
    ms = diff_millis(start, end)
    days = _div(ms, MS_PER["day"])
    hours = _div(ms, MS_PER["hour"])
    minutes = _div(ms, MS_PER["minute"])
    seconds = _div(ms, MS_PER["second"])
    months = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    label = F.concat(days.cast("string"), F.lit("天"), (hours - days * 24).cast("string"), F.lit("小时"),
                     (minutes - hours * 60).cast("string"), F.lit("分"),
                     (seconds - minutes * 60).cast("string"), F.lit("秒。"))
    return {"diff_ms": ms, "days": days, "hours": hours, "minutes": minutes, "seconds": seconds,
            "months": months.cast("int"),
            "inclusive_days": (F.datediff(F.to_date(end), F.to_date(start)) + 1).cast("int"),
            "label": label}


def _div(ms: Column, unit_ms: int) -> Column:
    """Integer division truncating toward zero."""
    return (F.when(ms >= 0, F.floor(ms / F.lit(unit_ms)))
            .otherwise(-F.floor(-ms / F.lit(unit_ms)))).cast("bigint")


def deadline_flags(ts: Column, later: Column, as_of: Column, limit_days: int) -> dict[str, Column]:
    """Flags of a time against a reference time and a limit in days."""
    gap_us = F.unix_micros(as_of) - F.unix_micros(ts)
    return {
        "within_limit": gap_us < F.lit(limit_days * 86_400_000_000),
        "is_due": _div(gap_us / 1000, MS_PER["day"]) >= limit_days,
        "same_day": F.to_date(ts) == F.to_date(as_of),
        "same_hour": F.date_trunc("hour", ts) == F.date_trunc("hour", as_of),
        "in_order": ts <= later,
    }


def day_range(start: Column, end: Column) -> Column:
    """Every date from start's date to end's date inclusive; empty when the
    end comes first (``sequence`` would otherwise count down)."""
    s, e = F.to_date(start), F.to_date(end)
    return F.when(e >= s, F.sequence(s, e, F.expr("interval 1 day"))).otherwise(F.array().cast("array<date>"))


def in_daily_range(ts: Column, start: str, end: str) -> Column:
    """Whether the time of day lies between two times, neither included.

    A range whose end comes before its start runs over midnight.
    """
    def seconds(text: str) -> int:
        hours, minutes, rest = map(int, text.split(":"))
        return hours * 3600 + minutes * 60 + rest

    of_day = F.pmod(F.unix_micros(ts), F.lit(MS_PER["day"] * 1000))
    after, before = of_day > seconds(start) * 1_000_000, of_day < seconds(end) * 1_000_000
    return after & before if seconds(start) <= seconds(end) else after | before


def month_range(start: Column, end: Column) -> Column:
    """First days of all months from start's to end's, both included; ``start`` must not lie after ``end``."""
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
