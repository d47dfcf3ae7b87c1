"""Price queries: the clean series and demand-weighted prices over report periods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import to_date_value, ts_lit
from gridlens.functions.numeric import round2
from gridlens.operators import periods as P
from gridlens.operators import prices as ops
from gridlens.operators.report import order_regions
from gridlens.session import materialize, source_root
from gridlens.sources.sinks import publish
from gridlens.plans.params import PERIOD_END, PERIOD_START, PRICE_AS_OF, ROLLING_FIRST, ROLLING_LAST
from gridlens.sources.tables import read_table


def load_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.price_series(read_table(spark, base_dir, "region_dispatch"),
                            read_table(spark, base_dir, "dispatch_cases"))


def _covering(series: DataFrame, periods: list[P.Period]) -> DataFrame:
    """Restrict the series to the time span the periods need (pushed to the scan)."""
    lo = min(p[2] for p in periods)
    hi = max(p[3] for p in periods) + dt.timedelta(days=1)
    return series.where((F.col("settlementdate") > ts_lit(lo)) & (F.col("settlementdate") <= ts_lit(hi)))


def _period_prices(spark: SparkSession, series: DataFrame, periods: list[P.Period]) -> DataFrame:
    daily = ops.daily_sums(_covering(series, periods))
    return ops.period_prices(daily, ops.period_table(spark, periods))


def join_price_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean regional series: price from the non-intervention run, demand from the binding run."""
    return load_series(spark, base_dir)


def weighted_price(spark: SparkSession, base_dir: str, start: dt.datetime = PERIOD_START,
                   end: dt.datetime = PERIOD_END) -> DataFrame:
    """Demand-weighted price per region and market over ``(start, end]``."""
    return ops.weighted_price(load_series(spark, base_dir), start, end)


def peak_demand(spark: SparkSession, base_dir: str, start: dt.datetime = PERIOD_START,
                end: dt.datetime = PERIOD_END) -> DataFrame:
    """Highest demand per region and the market's peak of summed demand over ``(start, end]``."""
    return ops.peak_demand(load_series(spark, base_dir), start, end)


def daily_prices(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF, days: int = 7) -> DataFrame:
    """Demand-weighted price per region and market for each of the ``days`` days before ``as_of``."""
    out = _period_prices(spark, load_series(spark, base_dir), P.daily(to_date_value(as_of), days))
    return out.select(F.col("period_start").alias("day"), "region", "vwa")


def latest_day_price(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Demand-weighted price of the last full day before ``as_of``."""
    out = _period_prices(spark, load_series(spark, base_dir), P.latest_day(to_date_value(as_of)))
    return out.select("region", "vwa")


def _years_back(out: DataFrame) -> DataFrame:
    return out.select(F.col("k").alias("years_back"), "period_start", "period_end", "region", "vwa")


def month_to_date_price(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Month to date this year and a year earlier (the whole previous month on the 1st)."""
    return _years_back(_period_prices(spark, load_series(spark, base_dir), P.month_to_date(to_date_value(as_of))))


def full_month_price(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """The whole calendar month containing the day before ``as_of``, this year and a year earlier."""
    return _years_back(_period_prices(spark, load_series(spark, base_dir), P.full_month(to_date_value(as_of))))


def quarter_to_date_price(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Quarter to date this year and a year earlier (the whole previous quarter on its first day)."""
    return _years_back(_period_prices(spark, load_series(spark, base_dir), P.quarter_to_date(to_date_value(as_of))))


def full_quarter_price(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """The quarter containing the day before ``as_of``, the two before it, and the same quarter a year earlier."""
    out = _period_prices(spark, load_series(spark, base_dir), P.full_quarter(to_date_value(as_of)))
    return out.select(F.col("k").alias("quarters_back"), "period_start", "period_end", "region", "vwa")


def year_to_date_price(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Year to date, the same span a year earlier, and the previous calendar year."""
    out = _period_prices(spark, load_series(spark, base_dir), P.year_to_date(to_date_value(as_of)))
    return out.select(F.col("measure").alias("period"), "period_start", "period_end", "region", "vwa")


def rolling_price(spark: SparkSession, base_dir: str, first_day: dt.date = ROLLING_FIRST,
                  last_day: dt.date = ROLLING_LAST, days: int = 28) -> DataFrame:
    """Trailing ``days``-day demand-weighted price for each report day in ``[first_day, last_day]``."""
    periods = P.rolling_days(to_date_value(first_day), to_date_value(last_day), days)
    out = _period_prices(spark, load_series(spark, base_dir), periods)
    return out.select(F.to_date("measure").alias("day"), "region", "vwa")


def smooth_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each interval's demand averaged with the previous reading within ten minutes, per region."""
    return ops.smooth_demand(load_series(spark, base_dir))


def price_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time x region matrix of price and of demand."""
    return ops.price_matrix(load_series(spark, base_dir))


def time_weighted_price(spark: SparkSession, base_dir: str, start: dt.datetime = PERIOD_START,
                        end: dt.datetime = PERIOD_END, shift_minutes: int = 120) -> DataFrame:
    """Time-weighted price per region and market: timestamps moved back, every interval weight 1."""
    return ops.weighted_price(ops.time_weighted_series(load_series(spark, base_dir), shift_minutes), start, end)


def summary_from_series(spark: SparkSession, series: DataFrame, as_of: dt.date) -> DataFrame:
    """Long-form daily report: ``measure, period_start, period_end, region, value``."""
    periods = P.summary_periods(as_of)
    scoped = _covering(series, periods)
    # one row per day and region, read by every period of the summary: computed once
    daily = materialize(ops.daily_sums(scoped))
    table = ops.period_table(spark, periods)
    prices = ops.period_prices(daily, table).select(
        "measure", "period_start", "period_end", "region", F.col("vwa").alias("value"))
    ytd = [p for p in periods if p[0] == "ytd"]
    peak_table = ops.period_table(spark, [("peak", 0, p[2], p[3], "period") for p in ytd])
    peaks = ops.period_peaks(daily, ops.daily_market_peak(scoped), peak_table).select(
        "measure", "period_start", "period_end", "region", round2("peak").alias("value"))
    return prices.unionByName(peaks)


def half_hourly_summary(spark: SparkSession, feed: DataFrame, market: str, as_of: dt.date, equal_weights: bool) -> DataFrame:
    """Period prices and the latest day's peak demand of one market's half-hourly feed (``datestamp, price, demand``).

    With ``equal_weights`` prices are averaged over time, on times moved two hours back; otherwise demand weighs them.
    """
    series = feed.select(F.col("datestamp").alias("settlementdate"), F.lit(market).alias("region"), "price", "demand")
    periods = P.half_hourly_periods(as_of)
    daily = ops.daily_sums(ops.time_weighted_series(series) if equal_weights else series, interval_minutes=30)
    values = ops.period_prices(daily, ops.period_table(spark, periods), with_market=False).select("measure", F.col("vwa").alias("value"))
    _, _, start, end, _ = periods[0]
    latest = series.where((F.col("settlementdate") > ts_lit(start)) & (F.col("settlementdate") <= ts_lit(end)))
    peak = latest.groupBy(F.lit("peak").alias("measure")).agg(round2(F.max("demand")).alias("value"))
    return values.unionByName(peak).select(F.lit(market).alias("market"), "measure", F.lit(as_of).alias("as_of"), "value")


def smoothed_price_report(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """The period prices beside the same measures with demand averaged over neighbouring readings."""
    as_of = to_date_value(as_of)
    series = load_series(spark, base_dir)
    smoothed = ops.smooth_demand(series).withColumn("demand", F.col("smoothed_demand")).drop("smoothed_demand")
    plain = summary_from_series(spark, series, as_of).select("measure", "region", "value")
    return plain.join(summary_from_series(spark, smoothed, as_of).select(
        "measure", "region", F.col("value").alias("smoothed_value")), ["measure", "region"], "left")


def price_summary(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF, root: str | None = None) -> DataFrame:
    """The daily report's table of period prices per region and market.

    The summary is published as report table ``price_summary`` for the report
    date (the day before ``as_of``), replacing an earlier run of that date, and
    the published rows are returned.
    """
    as_of = to_date_value(as_of)
    summary = order_regions(summary_from_series(spark, load_series(spark, base_dir), as_of), ["measure"])
    return publish(summary, (root or source_root(spark, base_dir)).rstrip("/"), "price_summary", as_of - dt.timedelta(days=1))


#: Ranks of the price distribution.
QUANTILES = (0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def price_distribution(spark: SparkSession, base_dir: str, root: str | None = None, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Prices at some ranks per region and month, year and whole history.

    Writes one small summary per region and day and answers every period from these alone.
    """
    path = f"{root or source_root(spark, base_dir)}/price_summaries"
    summaries = ops.price_summaries(load_series(spark, base_dir))
    summaries.write.mode("overwrite").parquet(path)
    return ops.price_quantiles(spark.read.schema(summaries.schema).parquet(path), quantiles)


# ---------------------------------------------------------------- SQL statements
# The same results stated as plain SQL over the raw tables (views named like the
# tables), at the default report parameters.  Tests run them with DuckDB and
# compare the rows with the Spark queries above.

# clean price and demand series: price of the non-intervention run, demand of the binding run
PRICE_SERIES_SQL = """
SELECT rd.settlementdate,
       regexp_replace(rd.regionid, '1$', '') AS region,
       max(CASE WHEN rd.intervention = 0 THEN rd.rrp END) AS price,
       max(CASE WHEN rd.intervention = coalesce(c.intervention, 0) THEN rd.totaldemand END) AS demand
FROM (SELECT DISTINCT * FROM region_dispatch) rd
LEFT JOIN dispatch_cases c ON c.settlementdate = rd.settlementdate
GROUP BY 1, 2
"""


def _vwa_sql(where: str, keys: str) -> str:
    """Demand-weighted price per ``keys`` (a leading list, may be empty) over rows matching ``where``."""
    group = f"GROUP BY {keys.rstrip(', ')}" if keys else ""
    return f"""
WITH p AS ({PRICE_SERIES_SQL}),
w AS (SELECT * FROM p WHERE {where} AND demand IS NOT NULL)
SELECT {keys} region, round_even(sum(price * demand) / nullif(sum(demand), 0), 2) AS vwa
FROM w GROUP BY {keys} region
UNION ALL
SELECT {keys} 'NEM', round_even(sum(price * demand) / nullif(sum(demand), 0), 2)
FROM w {group}
"""


# demand-weighted price over June 2025
WEIGHTED_PRICE_SQL = _vwa_sql(
    "settlementdate > TIMESTAMP '2025-06-01 00:00:00' AND settlementdate <= TIMESTAMP '2025-07-01 00:00:00'", "")

# demand-weighted price of 30 June 2025, the last full day before the report date
LATEST_DAY_PRICE_SQL = _vwa_sql(
    "settlementdate > TIMESTAMP '2025-06-30 00:00:00' AND settlementdate <= TIMESTAMP '2025-07-01 00:00:00'", "")

# demand-weighted price per day for the seven days before 1 July 2025
DAILY_PRICES_SQL = f"""
WITH p AS (SELECT CAST(settlementdate - INTERVAL 5 MINUTE AS DATE) AS day, * EXCLUDE (settlementdate)
           FROM ({PRICE_SERIES_SQL}))
SELECT day, region, vwa FROM ({_vwa_sql("1 = 1", "day,").replace(f"({PRICE_SERIES_SQL})", "(SELECT * FROM p)")})
WHERE day BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
"""

# highest regional demand and the market's peak of summed demand over June 2025
PEAK_DEMAND_SQL = f"""
WITH p AS ({PRICE_SERIES_SQL}),
w AS (SELECT * FROM p WHERE settlementdate > TIMESTAMP '2025-06-01 00:00:00'
                        AND settlementdate <= TIMESTAMP '2025-07-01 00:00:00')
SELECT region, max(demand) AS peak FROM w GROUP BY region
UNION ALL
SELECT 'NEM', max(total) FROM (SELECT settlementdate, sum(demand) AS total FROM w
                               WHERE demand IS NOT NULL GROUP BY settlementdate)
"""

def _periods_sql(key: str, key_type: str, periods: list[tuple[str, str, str]]) -> str:
    """Demand-weighted price per period of ``periods`` (key, start date, end date), per region and market."""
    values = ", ".join(f"({k}, DATE '{a}', DATE '{b}')" for k, a, b in periods)
    return f"""
WITH p AS ({PRICE_SERIES_SQL}),
periods AS (SELECT * FROM (VALUES {values}) t(k, period_start, period_end)),
w AS (SELECT k.k, k.period_start, k.period_end, p.region, p.price, p.demand
      FROM p JOIN periods k ON p.settlementdate > CAST(k.period_start AS TIMESTAMP)
                           AND p.settlementdate <= CAST(k.period_end AS TIMESTAMP)
      WHERE p.demand IS NOT NULL)
SELECT CAST(k AS {key_type}) AS {key}, period_start, period_end, region,
       round_even(sum(price * demand) / nullif(sum(demand), 0), 2) AS vwa
FROM w GROUP BY ALL
UNION ALL
SELECT CAST(k AS {key_type}), period_start, period_end, 'NEM',
       round_even(sum(price * demand) / nullif(sum(demand), 0), 2)
FROM w GROUP BY ALL
"""


# month to date at 1 July 2025 (the whole of June) and the same span a year earlier
MONTH_TO_DATE_PRICE_SQL = _periods_sql("years_back", "INTEGER", [
    ("0", "2025-06-01", "2025-07-01"), ("1", "2024-06-01", "2024-07-01")])

# the calendar month before 1 July 2025 (June), this year and last
FULL_MONTH_PRICE_SQL = MONTH_TO_DATE_PRICE_SQL

# quarter to date at 1 July 2025 (the whole second quarter) and a year earlier
QUARTER_TO_DATE_PRICE_SQL = _periods_sql("years_back", "INTEGER", [
    ("0", "2025-04-01", "2025-07-01"), ("1", "2024-04-01", "2024-07-01")])

# the second quarter of 2025, the two quarters before it, and the same quarter of 2024
FULL_QUARTER_PRICE_SQL = _periods_sql("quarters_back", "INTEGER", [
    ("0", "2025-04-01", "2025-07-01"), ("1", "2025-01-01", "2025-04-01"), ("2", "2024-10-01", "2025-01-01"),
    ("4", "2024-04-01", "2024-07-01")])

# 2025 to date, 2024 to the same date, and the whole of 2024
YEAR_TO_DATE_PRICE_SQL = _periods_sql("period", "VARCHAR", [
    ("'ytd'", "2025-01-01", "2025-07-01"), ("'ytd_last_year'", "2024-01-01", "2024-07-01"),
    ("'previous_year'", "2024-01-01", "2025-01-01")])

# trailing 28-day demand-weighted price for each day of June 2025
ROLLING_PRICE_SQL = f"""
WITH p AS ({PRICE_SERIES_SQL}),
d AS (SELECT CAST(settlementdate - INTERVAL 5 MINUTE AS DATE) AS day, region,
             sum(price * demand) AS num, sum(demand) AS den, count(*) AS n
      FROM p WHERE demand IS NOT NULL GROUP BY 1, 2),
days AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY) t(x)),
w AS (SELECT days.day, d.region, d.num, d.den FROM days JOIN d ON d.day BETWEEN days.day - 27 AND days.day)
SELECT day, region, round_even(sum(num) / nullif(sum(den), 0), 2) AS vwa FROM w GROUP BY 1, 2
UNION ALL
SELECT day, 'NEM', round_even(sum(num) / nullif(sum(den), 0), 2) FROM w GROUP BY 1
"""

# each reading's demand averaged with the region's reading five minutes earlier
SMOOTH_DEMAND_SQL = f"""
WITH p AS ({PRICE_SERIES_SQL})
SELECT a.settlementdate, a.region, a.price, a.demand, avg(b.demand) AS smoothed_demand
FROM p a LEFT JOIN p b ON b.region = a.region AND b.settlementdate > a.settlementdate - INTERVAL 10 MINUTE
                       AND b.settlementdate <= a.settlementdate
GROUP BY ALL
"""

# time by region matrix of price and demand
PRICE_MATRIX_SQL = f"""
WITH p AS ({PRICE_SERIES_SQL})
SELECT settlementdate,
       {", ".join(f"max(CASE WHEN region = '{r}' THEN price END) AS price_{r}" for r in ("NSW", "QLD", "VIC", "SA", "TAS"))},
       {", ".join(f"max(CASE WHEN region = '{r}' THEN demand END) AS demand_{r}" for r in ("NSW", "QLD", "VIC", "SA", "TAS"))}
FROM p GROUP BY settlementdate
"""


def _summary_periods_sql() -> list[tuple[str, str, str]]:
    """The summary's measures at 1 July 2025 as (quoted name, start date, end date), periods (start, end]."""
    fixed = [
        ("latest_day", "2025-06-30", "2025-07-01"),
        ("mtd_0", "2025-06-01", "2025-07-01"), ("mtd_1", "2024-06-01", "2024-07-01"),
        ("month_0", "2025-06-01", "2025-07-01"), ("month_1", "2024-06-01", "2024-07-01"),
        ("prev_month_0", "2025-05-01", "2025-06-01"), ("prev_month_1", "2024-05-01", "2024-06-01"),
        ("qtd_0", "2025-04-01", "2025-07-01"), ("qtd_1", "2024-04-01", "2024-07-01"),
        ("quarter_0", "2025-04-01", "2025-07-01"), ("quarter_1", "2025-01-01", "2025-04-01"),
        ("quarter_2", "2024-10-01", "2025-01-01"), ("quarter_4", "2024-04-01", "2024-07-01"),
        ("ytd", "2025-01-01", "2025-07-01"), ("ytd_last_year", "2024-01-01", "2024-07-01"),
        ("previous_year", "2024-01-01", "2025-01-01"),
        ("rolling_28", "2025-06-03", "2025-07-01"), ("rolling_28_364", "2024-06-04", "2024-07-02"),
    ]
    days = [(f"day_{k}", str(dt.date(2025, 7, 1) - dt.timedelta(days=k)),
             str(dt.date(2025, 7, 1) - dt.timedelta(days=k - 1))) for k in range(1, 8)]
    return [(f"'{m}'", a, b) for m, a, b in fixed + days]


# the daily report's summary at 1 July 2025: every period price, and the peaks of the year to date
PRICE_SUMMARY_SQL = f"""
SELECT measure, period_start, period_end, region, vwa AS value
FROM ({_periods_sql("measure", "VARCHAR", _summary_periods_sql())})
UNION ALL
SELECT 'peak', DATE '2025-01-01', DATE '2025-07-01', region, round_even(peak, 2)
FROM ({PEAK_DEMAND_SQL.replace("2025-06-01 00:00:00", "2025-01-01 00:00:00")})
"""

# time-weighted price over June 2025: readings moved back two hours, every reading weighing the same
TIME_WEIGHTED_PRICE_SQL = _vwa_sql(
    "settlementdate > TIMESTAMP '2025-06-01 00:00:00' AND settlementdate <= TIMESTAMP '2025-07-01 00:00:00'", ""
).replace(f"WITH p AS ({PRICE_SERIES_SQL})", f"""WITH p AS (SELECT settlementdate - INTERVAL 120 MINUTE AS settlementdate,
                  region, price, 1.0 AS demand FROM ({PRICE_SERIES_SQL}))""")
