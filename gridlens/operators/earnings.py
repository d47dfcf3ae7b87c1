"""What generating units earned: energy, revenue and the average price they received per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import interval_day, region_name
from gridlens.functions.numeric import round2
from gridlens.operators.flexibility import latest_readings
from gridlens.operators.prices import daily_sums

INTERVAL_MINUTES = 5
INTERVALS_PER_HOUR = 60 // INTERVAL_MINUTES


def region_periods(registry: DataFrame) -> DataFrame:
    """``duid, region, valid_from, valid_to``: the region of each unit from one register entry to the next."""
    entries = registry.groupBy("duid", "effectivedate").agg(F.max(F.struct("versionno", "regionid"))["regionid"].alias("regionid"))
    following = F.lead("effectivedate").over(Window.partitionBy("duid").orderBy("effectivedate"))
    return entries.select("duid", region_name("regionid").alias("region"), F.col("effectivedate").alias("valid_from"), following.alias("valid_to"))


def interval_output(scada: DataFrame) -> DataFrame:
    """Mean output per unit and 5-minute interval; a reading belongs to the interval that ends at its time or next after it."""
    micros = F.timestamp_diff("MICROSECOND", F.to_date("settlementdate").cast("timestamp_ntz"), F.col("settlementdate"))
    step = INTERVAL_MINUTES * 60_000_000
    end = F.timestamp_add("MICROSECOND", F.pmod(-micros, F.lit(step)), F.col("settlementdate"))
    return latest_readings(scada).where(F.col("scadavalue").isNotNull()).groupBy("duid", end.alias("settlementdate")).agg(
        F.avg("scadavalue").alias("mw"))


def captured_prices(scada: DataFrame, registry: DataFrame, series: DataFrame) -> DataFrame:
    """Monthly energy, revenue and received price per unit and region, beside the region's demand-weighted price.

    ``captured_price`` weighs prices by output and leaves out intervals in which the unit only drew power.
    """
    month = F.trunc(interval_day("settlementdate"), "month")
    regions = region_periods(registry)
    output = interval_output(scada).join(regions, "duid").where(
        (F.col("settlementdate") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("settlementdate") < F.col("valid_to"))))
    priced = output.join(series.where(F.col("price").isNotNull()).select("settlementdate", "region", "price"), ["settlementdate", "region"])
    generated = F.when(F.col("mw") > 0, F.col("mw"))
    earned = priced.groupBy("duid", "region", month.alias("month")).agg(
        (F.sum("mw") / INTERVALS_PER_HOUR).alias("energy_mwh"),
        (F.sum(F.col("mw") * F.col("price")) / INTERVALS_PER_HOUR).alias("revenue"),
        F.try_divide(F.sum(generated * F.col("price")), F.sum(generated)).alias("captured_price"))
    regional = daily_sums(series).groupBy("region", F.trunc("pday", "month").alias("month")).agg(
        round2(F.try_divide(F.sum("num").cast("double"), F.sum("den").cast("double"))).alias("region_price"))
    return earned.join(regional, ["region", "month"], "left").select(
        "duid", "region", "month", "energy_mwh", "revenue", "captured_price", "region_price")
