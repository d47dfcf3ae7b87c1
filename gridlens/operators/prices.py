"""Regional price operators: the clean series, daily sums and period prices.

Plan shape.  Dispatch rows are reduced once to the clean series P (one row per
interval and region), then once more to *daily sums* per region.  Every period
measure -- a day, a month to date, a quarter, a trailing 28 days, a year -- is a
sum over those daily rows, so the fact rows are scanned once however many
periods a report asks for.  The period list is a small literal table (its size
is fixed by the report, not by the data) and is broadcast against the daily
table; the range condition therefore never touches raw intervals.

Sums are taken in fixed-point decimals, which makes every total exact and
independent of partitioning.  The market row ('NEM') is produced by grouping
sets in the same aggregation as the regional rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.calendar import interval_day, period_day, region_name, ts_lit
from gridlens.functions.numeric import exact, no_nan, round2

MARKET = "NEM"
REGIONS = ["NSW", "QLD", "VIC", "SA", "TAS"]

# --------------------------------------------------------------------------- series


def price_series(region_dispatch: DataFrame, dispatch_cases: DataFrame) -> DataFrame:
    """Clean series P: ``(settlementdate, region, price, demand)``.

    Price comes from the non-intervention run; demand from the run that was
    binding for the interval (``dispatch_cases``; 0 when the interval is absent).
    Repeats collapse, and where a key has conflicting values the largest non-null
    value wins, separately for price and demand.
    """
    cases = dispatch_cases.select("settlementdate", F.col("intervention").alias("_binding"))
    rows = region_dispatch.select("settlementdate", "regionid", "intervention",
                                  no_nan("rrp").alias("rrp"), no_nan("totaldemand").alias("totaldemand"))
    joined = rows.join(cases, "settlementdate", "left")
    binding = F.coalesce(F.col("_binding"), F.lit(0))
    return joined.groupBy("settlementdate", "regionid").agg(
        F.max(F.when(F.col("intervention") == 0, F.col("rrp"))).alias("price"),
        F.max(F.when(F.col("intervention") == binding, F.col("totaldemand"))).alias("demand"),
    ).select("settlementdate", region_name("regionid").alias("region"), "price", "demand")


def time_weighted_series(series: DataFrame, shift_minutes: int = 120) -> DataFrame:
    """Western-market mode: move timestamps back ``shift_minutes`` and weight every interval 1.

    The shifted series keeps the ``(settlementdate, region, price, demand)`` shape
    with ``demand = 1``, so every period operator applies unchanged.
    """
    return series.select(
        (F.col("settlementdate") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(shift_minutes))).alias("settlementdate"),
        "region", "price", F.lit(1.0).alias("demand"),
    )


# --------------------------------------------------------------------------- daily sums


def daily_sums(series: DataFrame, interval_minutes: int = 5) -> DataFrame:
    """One row per (day, region) with exact weighted sums.

    ``day`` is the date of ``ts - interval`` (daily and rolling measures);
    ``pday`` is the day whose ``(d, d+1]`` period holds ``ts`` (calendar periods).
    They agree on the interval grid; both are kept so each measure uses its own rule.
    """
    priced = F.col("price").isNotNull() & F.col("demand").isNotNull()
    return series.groupBy(
        interval_day("settlementdate", interval_minutes).alias("day"),
        period_day("settlementdate").alias("pday"),
        "region",
    ).agg(
        F.sum(F.when(priced, exact("price") * exact("demand"))).alias("num"),
        F.sum(exact("demand")).alias("den"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("demand").alias("peak"),
    )


def daily_market_peak(series: DataFrame) -> DataFrame:
    """Per period day, the largest sum of regional demand at one interval."""
    totals = series.groupBy("settlementdate").agg(
        F.sum(exact("demand")).alias("total")
    )
    return totals.groupBy(period_day("settlementdate").alias("pday")).agg(
        F.max("total").cast("double").alias("peak")
    )


# --------------------------------------------------------------------------- periods

PERIOD_SCHEMA = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    # 'period': (start 00:00, end 00:00] on timestamps; 'interval': start <= day < end
    T.StructField("day_rule", T.StringType()),
])


def period_table(spark: SparkSession, periods: Iterable[tuple[str, int, dt.date, dt.date, str]]) -> DataFrame:
    """Literal period table ``(measure, k, period_start, period_end, day_rule)`` (see ``operators.periods``)."""
    return spark.createDataFrame(list(periods), PERIOD_SCHEMA)


def _vwa(num: str = "num", den: str = "den"):
    return round2(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")))


def period_prices(daily: DataFrame, periods: DataFrame, with_market: bool = True) -> DataFrame:
    """Demand-weighted price per period and region, plus the market row.

    Output: ``measure, period_start, period_end, region, vwa``.  A region appears
    in a period when it has at least one interval there; the market row when any
    region does.  ``vwa`` is NULL when the summed demand is 0 or absent.
    """
    day_col = F.when(F.col("day_rule") == "interval", F.col("day")).otherwise(F.col("pday"))
    joined = daily.join(
        F.broadcast(periods),
        (day_col >= F.col("period_start")) & (day_col < F.col("period_end")),
    )
    keys = ["measure", "k", "period_start", "period_end"]
    sets = [[*keys, "region"], keys] if with_market else [[*keys, "region"]]
    agg = joined.groupingSets(sets, *keys, "region").agg(
        F.sum("num").alias("num"), F.sum("den").alias("den"), F.grouping_id().alias("_g")
    )
    return agg.select(
        *keys,
        F.when(F.col("_g") == 0, F.col("region")).otherwise(F.lit(MARKET)).alias("region"),
        _vwa().alias("vwa"),
    )


def period_peaks(daily: DataFrame, market_peak: DataFrame, periods: DataFrame) -> DataFrame:
    """Highest regional demand per period, and the market's peak interval total."""
    def cond(d: str):
        return (F.col(d) >= F.col("period_start")) & (F.col(d) < F.col("period_end"))

    keys = ["measure", "k", "period_start", "period_end"]
    regional = daily.join(F.broadcast(periods), cond("pday")).groupBy(*keys, "region").agg(
        F.max("peak").alias("peak"))
    market = market_peak.join(F.broadcast(periods), cond("pday")).groupBy(*keys).agg(
        F.max("peak").alias("peak")).withColumn("region", F.lit(MARKET))
    return regional.unionByName(market)


def weighted_price(series: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Demand-weighted price over ``(start, end]`` per region and for the market.

    Works on raw intervals, so it accepts any start and end, not only midnights.
    """
    inside = series.where((F.col("settlementdate") > ts_lit(start)) & (F.col("settlementdate") <= ts_lit(end)))
    priced = F.col("price").isNotNull() & F.col("demand").isNotNull()
    agg = inside.groupingSets([["region"], []], "region").agg(
        F.sum(F.when(priced, exact("price") * exact("demand"))).alias("num"),
        F.sum(exact("demand")).alias("den"),
        F.grouping_id().alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 0, F.col("region")).otherwise(F.lit(MARKET)).alias("region"),
        _vwa().alias("vwa"),
    )


def peak_demand(series: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Highest demand per region over ``(start, end]``; the market row is the peak of interval totals."""
    inside = series.where((F.col("settlementdate") > ts_lit(start)) & (F.col("settlementdate") <= ts_lit(end)))
    regional = inside.groupBy("region").agg(F.max("demand").alias("peak"))
    totals = inside.groupBy("settlementdate").agg(F.sum(exact("demand")).alias("total"))
    # grouping on a constant yields no row for an empty period, one row otherwise
    market = totals.groupBy(F.lit(MARKET).alias("region")).agg(F.max("total").cast("double").alias("peak"))
    return regional.unionByName(market)


# --------------------------------------------------------------------------- smoothing and matrices


def smooth_demand(series: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Mean of non-null demand per region over ``(t - window, t]`` for every row of the series.

    Written as a bucketed self-join: rows are hashed into ``window``-long time
    buckets and each row is matched against its own and the previous bucket.  That
    keeps the work parallel over (region, bucket) instead of one sorted window per
    region, and it is exact for readings off the 5-minute grid too.
    """
    width = window_minutes * 60
    epoch = F.timestamp_diff("SECOND", ts_lit("1970-01-01"), F.col("settlementdate"))
    left = series.withColumn("_b", F.floor(epoch / width))
    right = series.select(
        F.col("region").alias("_r"), F.col("settlementdate").alias("_s"), F.col("demand").alias("_d"),
        F.explode(F.array(F.floor(epoch / width), F.floor(epoch / width) + 1)).alias("_b"),
    )
    joined = left.join(
        right,
        (left["region"] == right["_r"]) & (left["_b"] == right["_b"])
        & (right["_s"] <= left["settlementdate"])
        & (right["_s"] > left["settlementdate"] - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes))),
    )
    return joined.groupBy("settlementdate", "region", "price", "demand").agg(
        F.avg("_d").alias("smoothed_demand"))


def price_matrix(series: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    """Time x region matrix: ``price_<R>`` and ``demand_<R>`` per settlementdate, chosen independently."""
    cells = []
    for value in ("price", "demand"):
        for r in regions:
            cells.append(F.max(F.when(F.col("region") == r, F.col(value))).alias(f"{value}_{r}"))
    return series.groupBy("settlementdate").agg(*cells)


# --------------------------------------------------------------------------- distribution

#: Size of the sketches; ranks answered from merged sketches are off by about 0.4 %.
SKETCH_SIZE = 800


def price_summaries(series: DataFrame) -> DataFrame:
    """``region, day, n, prices``: the number of prices per region and day and a mergeable sketch of them."""
    priced = series.where(F.col("price").isNotNull())
    return priced.groupBy("region", interval_day("settlementdate").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("prices"))


def price_quantiles(summaries: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Prices at the given ranks per region and month, year and whole history, from daily summaries alone.

    Days merge into months, months into years and years into the whole, so no task merges more than a few dozen sketches
    per region and period.
    """
    merge = lambda rows, period: rows.groupBy("region", period.alias("period")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).alias("prices"))
    months = merge(summaries, F.date_format("day", "yyyy-MM"))
    years = merge(months, F.left("period", F.lit(4)))
    periods = months.union(years).union(merge(years, F.lit("all")))
    at = lambda q: F.struct(F.lit(float(q)).alias("q"), F.kll_sketch_get_quantile_double("prices", F.lit(float(q))).alias("price"))
    found = periods.select("region", "period", "n", F.explode(F.array(*map(at, quantiles))).alias("_f"))
    return found.select("region", "period", "_f.q", "n", "_f.price")
