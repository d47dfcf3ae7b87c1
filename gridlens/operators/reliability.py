"""Reliability of units over their whole history: outages per station and year, and how well forecasts foresaw them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import interval_day, minus_minutes
from gridlens.functions.numeric import exact, no_nan
from gridlens.operators.dispatch import flag_offline, unit_dispatch
from gridlens.operators.prices import MARKET
from gridlens.operators.sequences import numbered_runs, sequence_context
from gridlens.session import materialize

MEASURES = ("initialmw", "totalcleared", "availability")
INTERVALS_PER_DAY = 288


def outage_years(dispatch: DataFrame, units: DataFrame, low_mw: Column | float = 4.0) -> DataFrame:
    """``duid, year, run, first, last, n_rows``: each outage's intervals per year, and a row with a null ``run`` for a unit's others.

    ``units`` has ``duid`` and the columns of ``low_mw``, the output below which a unit counts as offline.  All that is asked
    about outages and years follows from these few rows, so the dispatch history is put in order only once.
    """
    limits = units.select("duid", (low_mw if isinstance(low_mw, Column) else F.lit(low_mw)).alias("low_mw"))
    flags = flag_offline(unit_dispatch(dispatch, units, MEASURES).join(limits, "duid"), low_mw=F.col("low_mw"))
    # A few rows per unit and day: kept, so that the dispatch history is not put in order again for each use.
    runs = numbered_runs(materialize(stretches(flags)), ["duid"], ["first"], F.col("day"), F.col("offline"))
    return materialize(runs.groupBy("duid", "year", F.col("_run").alias("run")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_rows").alias("n_rows")))


def stretches(flags: DataFrame) -> DataFrame:
    """``duid, day, year, offline, first, last, n_rows``: neighbouring rows of a unit's day that are all offline, or all not.

    ``flags`` has one row per unit and interval, with its ``day``.
    """
    # Rows of one stretch have the same number of rows of the other kind before them.
    so_far = Window.partitionBy("duid", "day").orderBy("settlementdate").rowsBetween(Window.unboundedPreceding, 0)
    others = F.when(F.col("offline"), F.count_if(~F.col("offline")).over(so_far)).otherwise(F.count_if("offline").over(so_far))
    year = F.year(minus_minutes("settlementdate", 1))
    return flags.select("duid", "day", year.alias("year"), "offline", "settlementdate", others.alias("_others")).groupBy(
        "duid", "day", "year", "offline", "_others").agg(
        F.min("settlementdate").alias("first"), F.max("settlementdate").alias("last"), F.count(F.lit(1)).alias("n_rows")).drop("_others")


def whole_outages(years: DataFrame) -> DataFrame:
    """``duid, first, last, n_rows`` of every outage in :func:`outage_years`, over all its years."""
    return years.where(F.col("run").isNotNull()).groupBy("duid", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_rows").alias("n_rows")).drop("run")


def station_reliability(dispatch: DataFrame, units: DataFrame, low_mw: Column) -> DataFrame:
    """Outages begun, days offline, share of time offline and longest outage per station and year.

    ``units`` has ``duid, stationid, region``; ``low_mw`` is the output below which a unit counts as offline, as an
    expression over those columns.  An outage belongs to the year it begins in, with its whole length.
    """
    spans = outage_years(dispatch, units, low_mw)
    stations = units.select("duid", "stationid")
    begun = whole_outages(spans).join(stations, "duid").groupBy("stationid", F.year(minus_minutes("first", 1)).alias("year")).agg(
        F.count(F.lit(1)).alias("n_outages"), F.max("n_rows").alias("_longest"))
    years = spans.join(stations, "duid").groupBy("stationid", "year").agg(
        F.sum("n_rows").alias("_rows"), F.sum(F.when(F.col("run").isNotNull(), F.col("n_rows")).otherwise(0)).alias("_offline"))
    same = years["stationid"].eqNullSafe(begun["stationid"]) & (years["year"] == begun["year"])
    return years.join(begun, same, "left").select(
        years["stationid"], years["year"], F.coalesce("n_outages", F.lit(0)).alias("n_outages"),
        (F.coalesce("_longest", F.lit(0)) / INTERVALS_PER_DAY).alias("longest_days"),
        (F.col("_offline") / INTERVALS_PER_DAY).alias("offline_days"), (F.col("_offline") / F.col("_rows")).alias("offline_share"))


def forecast_accuracy(pasa: DataFrame, scada: DataFrame, units: DataFrame, low_mw: float = 5.0) -> DataFrame:
    """Forecast, actual and correctly forecast unit-days off, by how many days ahead the forecast was published.

    A unit was off on a day if its highest reading stayed under ``low_mw``; days without readings are left out.
    """
    fleet = units.select("duid")
    days = scada.where(no_nan("scadavalue").isNotNull()).join(fleet, "duid", "left_semi").groupBy(
        "duid", interval_day("settlementdate").alias("day")).agg((F.max("scadavalue") < low_mw).alias("was_off"))
    ahead = F.datediff("day", F.to_date("publish_datetime"))
    last = pasa.where(ahead >= 1).join(fleet, "duid", "left_semi").groupBy("duid", "day", ahead.alias("days_ahead")).agg(
        F.max(F.struct("publish_datetime", "latest_offer_datetime", "pasaavailability"))["pasaavailability"].alias("_mw"))
    off = F.coalesce(F.col("_mw") == 0, F.lit(False))
    counts = last.join(days, ["duid", "day"]).groupBy("days_ahead").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.count_if(off).alias("forecast_off"),
        F.count_if("was_off").alias("actual_off"), F.count_if(off & F.col("was_off")).alias("both_off"))
    return counts.select("*", F.try_divide("both_off", "forecast_off").alias("hit_share"),
                         F.try_divide("both_off", "actual_off").alias("found_share"))


def peak_outages(dispatch: DataFrame, units: DataFrame) -> DataFrame:
    """The most capacity that was offline at once per region and year, when that was first reached, and how many units.

    ``units`` has ``duid, region, capacity``.  An outage lasts from its first to its last offline interval.  Capacity only
    rises when an outage begins, so it is summed up over the beginnings and ends of outages, not over all intervals; every
    year also gets an event at its first interval for outages that last over the turn of the year.
    """
    spans = outage_years(dispatch, units)
    outages = whole_outages(spans)
    regions = F.explode(F.array("region", F.lit(MARKET))).alias("region")
    year = lambda time: F.year(minus_minutes(time, 1)).alias("year")
    years = spans.groupBy("duid", "year").agg(F.min("first").alias("_first")).join(units, "duid")
    opening = years.groupBy("year").agg(F.min("_first").alias("time"))
    years = years.select(regions, "year").distinct().join(opening, "year")

    capacity = exact(F.coalesce("capacity", F.lit(0.0)))
    # At one time, outages that begin come before those that end: both are offline then.
    change = lambda time, sign: F.struct(F.col(time).alias("time"), F.lit(sign < 0).alias("ends"), (sign * capacity).alias("mw"), F.lit(sign).alias("n"))
    events = outages.join(units, "duid").withColumn("e", F.explode(F.array(change("first", 1), change("last", -1)))).select("duid", regions, "e")
    nothing = years.select(F.lit("").alias("duid"), "region", "time", F.lit(False).alias("ends"), F.lit(0).cast("decimal(20,5)").alias("mw"), F.lit(0).alias("n"))
    events = events.select("duid", "region", "e.*").union(nothing)
    summed = sequence_context(events, ["region"], ["time", "ends", "duid"], F.to_date("time"), running=["mw", "n"]).where(~F.col("ends"))
    earliest = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
    peaks = summed.groupBy("region", year("time")).agg(
        F.max(F.struct(F.col("mw__cum").alias("mw"), earliest.alias("earliest"), F.col("n__cum").alias("n"), "time")).alias("_top"))
    some = F.col("_top.mw") > 0
    return years.join(peaks, ["region", "year"]).select(
        "region", "year", F.col("_top.mw").cast("double").alias("peak_mw"), F.when(some, F.col("_top.time")).alias("peak_at"),
        F.when(some, F.col("_top.n")).otherwise(0).cast("long").alias("n_units"))
