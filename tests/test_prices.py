"""Price series, weighted prices, peaks, periods and smoothing on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators import periods as P
from gridlens.operators import prices as ops
from gridlens.functions.calendar import add_months_date

SERIES = "settlementdate timestamp_ntz, region string, price double, demand double"


def _series(spark, rows):
    return spark.createDataFrame(rows, SERIES)


def _by_region(df, col="vwa"):
    return {r["region"]: r[col] for r in df.collect()}


def test_weighted_price_regions_and_market(spark):
    t = dt.datetime(2024, 1, 1, 12, 0)
    s = _series(spark, [(t, "X", 10.0, 1.0), (t + dt.timedelta(minutes=5), "X", 20.0, 3.0), (t, "Y", 40.0, 4.0)])
    got = _by_region(ops.weighted_price(s, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)))
    assert got == {"X": 17.5, "Y": 40.0, "NEM": 28.75}


def test_weighted_price_null_price_midnight_and_scale_law(spark):
    rows = [
        (dt.datetime(2024, 1, 2, 0, 0), "X", 10.0, 1.0),   # midnight belongs to Jan 1
        (dt.datetime(2024, 1, 1, 0, 0), "X", 99.0, 9.0),   # belongs to Dec 31: outside
        (dt.datetime(2024, 1, 1, 6, 0), "X", None, 1.0),   # adds demand only
        (dt.datetime(2024, 1, 1, 7, 0), "X", 50.0, None),  # ignored
        (dt.datetime(2024, 1, 1, 7, 0), "Z", 5.0, 0.0),    # zero demand: vwa null
    ]
    s = _series(spark, rows)
    got = _by_region(ops.weighted_price(s, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)))
    assert got == {"X": 5.0, "Z": None, "NEM": 5.0}
    scaled = s.withColumn("demand", F.col("demand") * 7)
    assert _by_region(ops.weighted_price(scaled, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))) == got


def test_rounding_is_half_even_on_scaled_value(spark):
    t = dt.datetime(2024, 1, 1, 1, 0)
    s = _series(spark, [(t, "X", 1.125, 1.0), (t, "Y", 1.135, 1.0)])
    got = _by_region(ops.weighted_price(s.where(F.col("region") != "none"), dt.datetime(2024, 1, 1),
                                        dt.datetime(2024, 1, 2)))
    assert got["X"] == 1.12


def test_peak_is_peak_of_interval_totals(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 1, 0), dt.datetime(2024, 1, 1, 1, 5)
    s = _series(spark, [(t1, "X", 1.0, 5.0), (t2, "X", 1.0, 1.0), (t1, "Y", 1.0, 1.0), (t2, "Y", 1.0, 5.0),
                        (t1, "W", 1.0, None)])
    got = _by_region(ops.peak_demand(s, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)), "peak")
    assert got == {"X": 5.0, "Y": 5.0, "W": None, "NEM": 6.0}


def test_price_series_runs_and_repeats(spark):
    rd = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, 0, 5), "NSW1", 0, 10.0, 100.0),
        (dt.datetime(2024, 1, 1, 0, 5), "NSW1", 0, 10.0, 100.0),     # exact repeat
        (dt.datetime(2024, 1, 1, 0, 5), "NSW1", 1, 99.0, 120.0),     # intervention run
        (dt.datetime(2024, 1, 1, 0, 10), "NSW1", 0, 11.0, 101.0),
        (dt.datetime(2024, 1, 1, 0, 10), "NSW1", 0, 12.0, float("nan")),  # revision; NaN is missing
        (dt.datetime(2024, 1, 1, 0, 15), "SA1", 1, 5.0, 50.0),       # only the intervention run
    ], "settlementdate timestamp_ntz, regionid string, intervention long, rrp double, totaldemand double")
    cases = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 5), 1), (dt.datetime(2024, 1, 1, 0, 15), 0)],
                                  "settlementdate timestamp_ntz, intervention long")
    got = {(r[0].minute, r[1]): (r[2], r[3]) for r in ops.price_series(rd, cases).collect()}
    assert got == {(5, "NSW"): (10.0, 120.0), (10, "NSW"): (12.0, 101.0), (15, "SA"): (None, None)}


def test_period_bounds():
    assert P.month_to_date(dt.date(2024, 4, 1))[0][2:4] == (dt.date(2024, 3, 1), dt.date(2024, 4, 1))
    assert P.quarter_to_date(dt.date(2024, 4, 1))[0][2:4] == (dt.date(2024, 1, 1), dt.date(2024, 4, 1))
    assert P.full_month(dt.date(2024, 3, 15))[1][2:4] == (dt.date(2023, 3, 1), dt.date(2023, 4, 1))
    ytd = {m: (a, b) for m, _, a, b, _ in P.year_to_date(dt.date(2025, 1, 1))}
    assert ytd["ytd"] == (dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    assert add_months_date(dt.date(2024, 2, 29), -12) == dt.date(2023, 2, 28)
    assert [p[0] for p in P.full_quarter(dt.date(2025, 7, 1))] == ["quarter_0", "quarter_1", "quarter_2", "quarter_4"]


def test_daily_and_rolling_periods_share_daily_sums(spark):
    rows = []
    for day in range(1, 11):
        for h in (1, 13):
            rows.append((dt.datetime(2024, 1, day, h, 0), "X", float(day), 1.0))
    rows.append((dt.datetime(2024, 1, 11, 0, 0), "X", 100.0, 1.0))  # counts toward Jan 10
    s = _series(spark, rows)
    daily = ops.daily_sums(s)
    out = ops.period_prices(daily, ops.period_table(spark, [*P.daily(dt.date(2024, 1, 11), 2),
                                                            P.rolling(dt.date(2024, 1, 10), 3, name="r")]))
    got = {(r["measure"], r["region"]): r["vwa"] for r in out.collect()}
    assert got[("day_1", "X")] == 40.0
    assert got[("day_2", "X")] == 9.0
    assert got[("r", "X")] == round((8 * 2 + 9 * 2 + 10 * 2 + 100) / 7, 2)


def test_smooth_demand_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 0, 0)
    offsets = [0, 5, 10, 20, 23, 25, 40, 45]
    rows = [(base + dt.timedelta(minutes=m), "X", 1.0, float(i) if i != 3 else None) for i, m in enumerate(offsets)]
    s = _series(spark, rows)
    got = {r["settlementdate"]: r["smoothed_demand"] for r in ops.smooth_demand(s).collect()}
    for t, _, _, _ in rows:
        window = [dem for u, _, _, dem in rows if t - dt.timedelta(minutes=10) < u <= t and dem is not None]
        assert got[t] == (sum(window) / len(window) if window else None)


def test_price_matrix_cells(spark):
    t = dt.datetime(2024, 1, 1, 0, 5)
    s = _series(spark, [(t, "NSW", 1.0, 2.0), (t, "SA", None, 3.0)])
    row = ops.price_matrix(s).collect()[0]
    assert (row["price_NSW"], row["demand_SA"], row["price_SA"], row["price_TAS"]) == (1.0, 3.0, None, None)
