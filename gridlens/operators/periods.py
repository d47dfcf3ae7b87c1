"""Report periods as literal rows ``(measure, k, period_start, period_end, day_rule)``.

A period ``(start, end)`` covers timestamps ``start 00:00 < ts <= end 00:00``
(``day_rule = 'period'``) or, for daily and rolling measures, the interval days
``start <= day < end`` where an interval's day is the date of ``ts - 5 min``
(``day_rule = 'interval'``).  On the 5-minute grid both rules agree.

The report date ``as_of`` is the closing midnight: a report for 2025-07-01 covers
data up to 2025-07-01 00:00, i.e. through the day 2025-06-30.  On the first day
of a month, quarter or year the "to date" periods therefore cover the whole
previous month, quarter or year.  Year-ago periods are calendar shifts of both
bounds by 12 months relative to ``as_of`` (never fixed years).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from gridlens.functions.calendar import add_months_date, month_floor, quarter_floor

Period = tuple[str, int, dt.date, dt.date, str]
ONE_DAY = dt.timedelta(days=1)


def latest_day(as_of: dt.date) -> list[Period]:
    return [("latest_day", 0, as_of - ONE_DAY, as_of, "period")]


def month_to_date(as_of: dt.date, years_back: Iterable[int] = (0, 1), name: str = "mtd") -> list[Period]:
    m = month_floor(as_of - ONE_DAY)
    return [(f"{name}_{y}", y, add_months_date(m, -12 * y), add_months_date(as_of, -12 * y), "period")
            for y in years_back]


def full_month(as_of: dt.date, years_back: Iterable[int] = (0, 1), months_back: int = 0,
               name: str = "month") -> list[Period]:
    m = add_months_date(month_floor(as_of - ONE_DAY), -months_back)
    out = []
    for y in years_back:
        start = add_months_date(m, -12 * y)
        out.append((f"{name}_{y}", y, start, add_months_date(start, 1), "period"))
    return out


def quarter_to_date(as_of: dt.date, years_back: Iterable[int] = (0, 1), name: str = "qtd") -> list[Period]:
    q = quarter_floor(as_of - ONE_DAY)
    return [(f"{name}_{y}", y, add_months_date(q, -12 * y), add_months_date(as_of, -12 * y), "period")
            for y in years_back]


def full_quarter(as_of: dt.date, quarters_back: Iterable[int] = (0, 1, 2, 4), name: str = "quarter") -> list[Period]:
    q0 = quarter_floor(as_of - ONE_DAY)
    out = []
    for k in quarters_back:
        start = add_months_date(q0, -3 * k)
        out.append((f"{name}_{k}", k, start, add_months_date(start, 3), "period"))
    return out


def year_to_date(as_of: dt.date) -> list[Period]:
    y = (as_of - ONE_DAY).year
    return [
        ("ytd", 0, dt.date(y, 1, 1), as_of, "period"),
        ("ytd_last_year", 1, dt.date(y - 1, 1, 1), add_months_date(as_of, -12), "period"),
        ("previous_year", 1, dt.date(y - 1, 1, 1), dt.date(y, 1, 1), "period"),
    ]


def rolling(day: dt.date, days: int = 28, name: str | None = None, k: int = 0) -> Period:
    """Trailing window of ``days`` interval days ending with ``day``."""
    return (name or f"rolling_{days}", k, day - dt.timedelta(days=days - 1), day + ONE_DAY, "interval")


def rolling_days(first: dt.date, last: dt.date, days: int = 28) -> list[Period]:
    out, d = [], first
    while d <= last:
        out.append(rolling(d, days, name=d.isoformat()))
        d += ONE_DAY
    return out


def daily(as_of: dt.date, days: int = 7) -> list[Period]:
    """``day_1`` (the day before ``as_of``) back to ``day_<days>``."""
    return [(f"day_{k}", k, as_of - dt.timedelta(days=k), as_of - dt.timedelta(days=k - 1), "interval")
            for k in range(1, days + 1)]


def half_hourly_periods(as_of: dt.date) -> list[Period]:
    """Periods reported for the markets with half-hourly readings."""
    return [*latest_day(as_of), *quarter_to_date(as_of, (0,)), *full_quarter(as_of, (4,)), *year_to_date(as_of)[:2], *daily(as_of)]


def summary_periods(as_of: dt.date, rolling_days_: int = 28) -> list[Period]:
    """Every period of the daily price report."""
    d = as_of - ONE_DAY
    return [
        *latest_day(as_of),
        *month_to_date(as_of),
        *full_month(as_of),
        *full_month(as_of, months_back=1, name="prev_month"),
        *quarter_to_date(as_of),
        *full_quarter(as_of),
        *year_to_date(as_of),
        rolling(d, rolling_days_, name=f"rolling_{rolling_days_}"),
        rolling(d - dt.timedelta(days=364), rolling_days_, name=f"rolling_{rolling_days_}_364", k=364),
        *daily(as_of),
    ]
