"""Market calendar expressions for zone-less timestamps.

Conventions (they decide correctness):

* A timestamp labels the **end** of its interval, so a period is
  ``(start 00:00, end 00:00]`` and a reading at midnight belongs to the previous day.
* The NEM trading day of an interval is the date of ``ts - 4 h``.
* Everything here works on ``timestamp_ntz`` fields directly, so results do not
  depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.numeric import col_of


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal (dates become midnight)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    elif isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def to_date_value(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def to_datetime_value(value: dt.date | dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.combine(value, dt.time())


def minus_minutes(ts: Column | str, minutes: int) -> Column:
    return col_of(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def plus_minutes(ts: Column | str, minutes: int) -> Column:
    return col_of(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def period_day(ts: Column | str) -> Column:
    """Day whose ``(d 00:00, d+1 00:00]`` period holds ``ts`` (exact for any timestamp)."""
    return F.to_date(col_of(ts) - F.expr("INTERVAL 1 MICROSECOND"))


def interval_day(ts: Column | str, interval_minutes: int = 5) -> Column:
    """Day of an interval: the date of ``ts`` minus one interval length."""
    return F.to_date(minus_minutes(ts, interval_minutes))


def trading_day(ts: Column | str) -> Column:
    """NEM trading day: the date of ``ts - 4 h``."""
    return F.to_date(minus_minutes(ts, 240))


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, kept as ``timestamp_ntz``."""
    c = col_of(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(col_of(ts)), "month")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(F.to_date(col_of(d)), "quarter")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-independent for ntz)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def region_name(regionid: Column | str) -> Column:
    """Region id without its trailing '1' (``NSW1`` -> ``NSW``)."""
    return F.regexp_replace(col_of(regionid), "1$", "")


def add_months_date(d: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day (like ``add_months``)."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def month_floor(d: dt.date) -> dt.date:
    return d.replace(day=1)


def quarter_floor(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def trading_timestamp(file_date: Column | str, minutes_after_midnight: Column | str,
                      rollover_minutes: int = 270) -> Column:
    """Combine a file date and a time of day; times before the rollover (04:30) fall on the next day."""
    minutes = col_of(minutes_after_midnight)
    day = F.when(minutes < rollover_minutes, F.date_add(col_of(file_date), 1)).otherwise(col_of(file_date))
    base = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0))
    return base + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"))


def time_of_day_seconds(text: Column | str) -> Column:
    """Seconds after midnight of a ``HH:MM`` or ``HH:MM:SS`` text; null when it does not parse."""
    parts = F.split(F.trim(col_of(text)), ":")
    h, m = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    s = F.when(F.size(parts) == 3, F.get(parts, 2).try_cast("int")).otherwise(0)
    ok = (F.size(parts).between(2, 3) & h.between(0, 23) & m.between(0, 59) & s.between(0, 59))
    return F.when(ok, h * 3600 + m * 60 + s)


def trading_timestamp_text(file_date: Column | str, time_text: Column | str, rollover: str = "04:30") -> Column:
    """File date plus a ``HH:MM[:SS]`` time; times before ``rollover`` belong to the next calendar day.

    A daily trading file runs from 04:30 to 04:30, so its early-morning rows are
    the morning after the date in its name.
    """
    rh, rm = (int(x) for x in rollover.split(":"))
    secs = time_of_day_seconds(time_text)
    day = F.when(secs < rh * 3600 + rm * 60, F.date_add(col_of(file_date), 1)).otherwise(col_of(file_date))
    base = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0))
    return base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
