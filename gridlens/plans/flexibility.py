"""Unit flexibility queries over the whole telemetry history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import flexibility as X
from gridlens.session import materialize
from gridlens.sources.tables import read_table


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.latest_readings(read_table(spark, base_dir, "unit_scada"))


def latest_unit_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One resolved reading per unit and timestamp, with the number of rows merged."""
    return _readings(spark, base_dir)


def ramp_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-to-row ramp in MW per minute, split into up and down."""
    return X.ramp_rates(X.daily_readings(read_table(spark, base_dir, "unit_scada")))


def unit_ramp_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit, steepest ramps up and down with their means and counts."""
    return X.ramp_profile(ramp_rates(spark, base_dir))


def resample_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly summed output per unit, empty hours as zero."""
    return X.hourly_output(_readings(spark, base_dir))


def monthly_mean_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean output per unit and calendar month."""
    return X.monthly_mean(_readings(spark, base_dir))


def seasonal_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractional month-to-month change of each unit's mean output."""
    return X.seasonal_change(monthly_mean_output(spark, base_dir))


def hourly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractional hour-to-hour change, kept where below the unit's largest seasonal change."""
    # both the seasonal limits and each hour's neighbour come from the hourly table, so it is computed once
    hourly = materialize(X.hourly_output(_readings(spark, base_dir), with_rows=True))
    seasonal = X.seasonal_change(X.monthly_mean_from_hourly(hourly))
    return X.hourly_change(hourly.drop("n_rows"), seasonal)


def missing_unit_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry gaps: 5-minute grid points with no reading between each unit's first and last."""
    return X.grid_gaps(read_table(spark, base_dir, "unit_scada"))


# ---------------------------------------------------------------- SQL statements
# Plain SQL over the raw unit_scada table; tests run it with DuckDB and compare rows.

# one reading per unit and timestamp: the largest value, NaN treated as missing
LATEST_UNIT_READINGS_SQL = """
SELECT duid, settlementdate, max(CASE WHEN isnan(scadavalue) THEN NULL ELSE scadavalue END) AS scadavalue,
       count(*) AS n_rows
FROM unit_scada GROUP BY 1, 2
"""

# row-to-row change in output per unit, in MW per minute
RAMP_RATES_SQL = f"""
WITH r AS ({LATEST_UNIT_READINGS_SQL}),
x AS (SELECT duid, settlementdate, scadavalue,
             (scadavalue - lag(scadavalue) OVER (PARTITION BY duid ORDER BY settlementdate)) / 5 AS ramp FROM r)
SELECT duid, settlementdate, scadavalue, ramp, CASE WHEN ramp > 0 THEN ramp END AS ramp_up,
       CASE WHEN ramp < 0 THEN ramp END AS ramp_down
FROM x
"""

# steepest and mean ramps up and down per unit
UNIT_RAMP_PROFILE_SQL = f"""
SELECT duid, max(ramp_up) AS max_up, min(ramp_down) AS max_down, avg(ramp_up) AS mean_up, avg(ramp_down) AS mean_down,
       count(ramp_up) AS n_up, count(ramp_down) AS n_down
FROM ({RAMP_RATES_SQL}) GROUP BY duid
"""

# hourly summed output on start-labelled hours, every hour of each unit's span
RESAMPLE_OUTPUT_SQL = f"""
WITH r AS ({LATEST_UNIT_READINGS_SQL}),
h AS (SELECT duid, date_trunc('hour', settlementdate) AS hour, sum(scadavalue) AS s, count(scadavalue) AS n
      FROM r GROUP BY 1, 2),
b AS (SELECT duid, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY 1),
g AS (SELECT duid, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b)
SELECT g.duid, g.hour, coalesce(h.s, 0.0) AS mw_sum, coalesce(h.n, 0) AS n_readings
FROM g LEFT JOIN h USING (duid, hour)
"""

# mean output per unit and calendar month
MONTHLY_MEAN_OUTPUT_SQL = f"""
SELECT duid, CAST(date_trunc('month', settlementdate) AS DATE) AS month, avg(scadavalue) AS mean_mw
FROM ({LATEST_UNIT_READINGS_SQL}) GROUP BY 1, 2
"""

# fractional month-to-month change of each unit's mean output
SEASONAL_CHANGE_SQL = f"""
WITH m AS ({MONTHLY_MEAN_OUTPUT_SQL}),
f AS (SELECT duid, month, last_value(mean_mw IGNORE NULLS) OVER (PARTITION BY duid ORDER BY month
                                                                 ROWS UNBOUNDED PRECEDING) AS mean FROM m),
c AS (SELECT duid, month, CASE WHEN lag(mean) OVER w <> 0 THEN (mean - lag(mean) OVER w) / lag(mean) OVER w END
             AS change
      FROM f WINDOW w AS (PARTITION BY duid ORDER BY month))
SELECT duid, month, change FROM c WHERE change IS NOT NULL AND NOT isinf(change) AND NOT isnan(change)
"""

# fractional hour-to-hour change, kept where below the unit's largest seasonal change
HOURLY_CHANGE_SQL = f"""
WITH h AS ({RESAMPLE_OUTPUT_SQL}),
s AS (SELECT duid, max(change) AS lim FROM ({SEASONAL_CHANGE_SQL}) GROUP BY 1),
x AS (SELECT duid, hour, CASE WHEN lag(mw_sum) OVER w <> 0 THEN (mw_sum - lag(mw_sum) OVER w) / lag(mw_sum) OVER w END
             AS raw
      FROM h WINDOW w AS (PARTITION BY duid ORDER BY hour))
SELECT x.duid, x.hour, CASE WHEN x.raw < s.lim THEN x.raw END AS change FROM x LEFT JOIN s USING (duid)
"""

# 5-minute grid points between each unit's first and last on-grid reading that have no row
MISSING_UNIT_INTERVALS_SQL = """
WITH t AS (SELECT DISTINCT duid, settlementdate FROM unit_scada WHERE epoch_us(settlementdate) % 300000000 = 0),
b AS (SELECT duid, min(settlementdate) AS lo, max(settlementdate) AS hi FROM t GROUP BY 1),
g AS (SELECT duid, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS settlementdate FROM b)
SELECT g.duid, g.settlementdate FROM g ANTI JOIN t USING (duid, settlementdate)
"""
