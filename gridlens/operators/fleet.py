"""Unit registry: current details per unit and the fleet of a fuel type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_start, region_name, ts_lit
from gridlens.functions.numeric import exact
from gridlens.operators.flexibility import latest_readings

# site-name suffixes dropped from display names
SITE_SUFFIXES = (" Power Station", " Power Plant")


def current_details(registry: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Newest ``(effectivedate, versionno)`` row per unit among rows effective by ``as_of``.

    Top-1 per unit is a grouped ``max`` over a struct led by the version keys, so
    it aggregates partially on each executor instead of sorting a unit's rows.
    """
    payload = ["stationid", "regionid", "site_name", "fuel_type", "registeredcapacity", "maxrateofchangedown"]
    top = registry.where(F.col("effectivedate") <= ts_lit(as_of)).groupBy("duid").agg(
        F.max(F.struct("effectivedate", "versionno", *payload)).alias("_top"))
    return top.select("duid", *[F.col(f"_top.{c}").alias(c) for c in ["effectivedate", "versionno", *payload]])


def display_name(site_name, duid) -> F.Column:
    """Trimmed site name without a trailing power-station suffix, a space, and the unit id's last character."""
    pattern = "(" + "|".join(s.strip() for s in SITE_SUFFIXES) + ")$"
    base = F.regexp_replace(F.trim(site_name), r"\s+" + pattern, "")
    return F.concat_ws(" ", base, F.substring(duid, -1, 1))


def unit_details(registry: DataFrame, as_of: dt.datetime, fuel_type: str | None = "Coal") -> DataFrame:
    """Current details of the units of ``fuel_type``: ``duid, region, stationid, name, capacity, max_ramp_rate``."""
    cur = current_details(registry, as_of)
    if fuel_type is not None:
        cur = cur.where(F.col("fuel_type") == fuel_type)
    return cur.select(
        "duid",
        region_name("regionid").alias("region"),
        "stationid",
        display_name(F.col("site_name"), F.col("duid")).alias("name"),
        F.col("registeredcapacity").alias("capacity"),
        F.col("maxrateofchangedown").alias("max_ramp_rate"),
    )


def attach_region(df: DataFrame, unit_map: DataFrame, order_col: str | Column, unit_col: str = "duid",
                  region_col: str = "region") -> DataFrame:
    """Add each unit's region from a unit map in which units may repeat; the last entry wins.

    ``order_col`` orders the map's rows (its line number or load time, or a struct of several columns).  The map
    is reduced to one row per unit first (``max_by``), so a repeated unit never
    fans out the rows it is joined to; units missing from the map get null.
    """
    last = unit_map.groupBy(unit_col).agg(F.max_by(region_col, order_col).alias(f"_{region_col}"))
    return df.join(last, unit_col, "left").withColumnRenamed(f"_{region_col}", region_col)


def ownership(register: DataFrame, scada: DataFrame) -> DataFrame:
    """Units, registered capacity and energy produced per region and owner, and the owner's share of the region's capacity.

    ``register`` has ``file_name, workbook_id, row_no, duid, owner, region, capacity_mw``.  Of several rows for one unit the
    one from the file whose name sorts last counts, then the one from the largest workbook and row number.
    """
    named = register.where(F.col("duid").isNotNull() & F.col("owner").isNotNull() & F.col("region").isNotNull())
    latest = named.groupBy("duid").agg(F.max(F.struct("file_name", "workbook_id", "row_no", "owner", "region", "capacity_mw")).alias("_r"))
    units = latest.select("duid", F.col("_r.owner").alias("owner"), region_name("_r.region").alias("region"), F.coalesce("_r.capacity_mw", F.lit(0.0)).alias("capacity"))
    hour = hour_start(F.col("settlementdate") - F.expr("INTERVAL 1 MICROSECOND")).alias("hour")
    # Summed up for every unit before the join: joined first, a unit's whole telemetry would go to one task.
    hourly = latest_readings(scada).groupBy("duid", hour).agg(F.avg("scadavalue").alias("mwh"))
    energy = hourly.groupBy("duid").agg(F.sum("mwh").alias("mwh"))
    owners = units.join(energy, "duid", "left").groupBy("region", "owner").agg(
        F.count(F.lit(1)).alias("n_units"), F.sum(exact("capacity")).cast("double").alias("capacity_mw"), F.coalesce(F.sum("mwh"), F.lit(0.0)).alias("energy_mwh"))
    totals = owners.groupBy("region").agg(F.sum("capacity_mw").alias("_total"))
    return owners.join(totals, "region").select(
        "region", "owner", "n_units", "capacity_mw", "energy_mwh", F.try_divide("capacity_mw", "_total").alias("capacity_share"))
