"""Current outage detection, evidence, classification and report rows.

Flow: telemetry of the fleet -> offline islands -> each unit's latest island and
status -> evidence lookups (readings around the start, dispatch target, bid in
force, three forecast lookups) -> ordered classification rules -> report rows.

Everything after the islands is keyed by unit and small (one row per unit in
outage); those tables join the large fact tables as the small side, so Spark
broadcasts them at runtime when their measured size allows it (AQE) and
shuffles otherwise.  The fact tables are cut to the time spans the lookups need
before any join, so their scans push the time filters down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_start, minus_minutes, plus_minutes, seconds_between, trading_day, ts_lit
from gridlens.functions.numeric import no_nan
from gridlens.operators import dispatch as D
from gridlens.operators.sequences import islands

OFFLINE_MW = 5.0

# ------------------------------------------------------------------ detection


# Time of the day before from which an outage counts as new.
NEW_FROM = dt.time(10, 0)


def recently_offline(scada: DataFrame, units: DataFrame, day: dt.date, now: dt.datetime,
                     threshold: float = OFFLINE_MW) -> DataFrame:
    """Units with a reading under ``threshold`` in ``(day - 24 h, now]``."""
    start = dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=24)
    low = D.scada_window(scada, units, start, now).where(no_nan("scadavalue") < threshold)
    return units.select("duid").join(low, "duid", "left_semi")


def offline_islands(scada: DataFrame, units: DataFrame, now: dt.datetime, lookback_days: int = 1000,
                    threshold: float = OFFLINE_MW) -> DataFrame:
    """Runs of consecutive telemetry rows under ``threshold`` per unit over the look-back.

    A NULL or NaN reading ends a run; a missing interval does not.
    """
    rows = D.scada_window(scada, units, now - dt.timedelta(days=lookback_days), now).withColumn(
        "_v", no_nan("scadavalue"))
    runs = islands(rows, ["duid"], ["settlementdate", F.col("_v").asc_nulls_last()], F.to_date("settlementdate"),
                   F.col("_v") < threshold, "settlementdate")
    return runs.select("duid", F.col("first").alias("first_offline"), F.col("last").alias("last_offline"), "n_rows")


def latest_outage_status(runs: DataFrame, recent: DataFrame, now: dt.datetime,
                         interval_minutes: int = 5) -> DataFrame:
    """Latest island per recently offline unit with start, end and ONGOING/RETURNING status.

    ONGOING when no hour boundary lies between the last offline reading and now.
    """
    latest = runs.join(recent, "duid", "left_semi").groupBy("duid").agg(
        F.max(F.struct("first_offline", "last_offline")).alias("_i"))
    ongoing = hour_start(F.col("_i.last_offline")) == hour_start(ts_lit(now))
    return latest.select(
        "duid",
        minus_minutes(F.col("_i.first_offline"), interval_minutes).alias("outage_start"),
        F.when(ongoing, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("_i.last_offline")).alias("outage_end"),
        F.when(ongoing, F.lit("ONGOING")).otherwise(F.lit("RETURNING")).alias("status"),
    )


# ------------------------------------------------------------------ evidence


def _earliest_start(outages: DataFrame, default: dt.datetime = dt.datetime(9999, 1, 1)) -> dt.datetime:
    """First outage start of the small outage table: the lower time bound of every scan for evidence."""
    return outages.agg(F.min("outage_start")).first()[0] or default


def boundary_readings(outages: DataFrame, scada: DataFrame, now: dt.datetime, interval_minutes: int = 5) -> DataFrame:
    """Output just before (at ``outage_start``) and just after (two intervals later) the first offline reading."""
    scada = scada.where(F.col("settlementdate") >= ts_lit(_earliest_start(outages, now)))
    probes = outages.select("duid", "outage_start", F.explode(F.array(
        F.struct(F.lit("prev").alias("which"), F.col("outage_start").alias("ts")),
        F.struct(F.lit("next").alias("which"), plus_minutes("outage_start", 2 * interval_minutes).alias("ts")),
    )).alias("_p")).select("duid", "outage_start", "_p.which", "_p.ts")
    readings = scada.where(F.col("settlementdate") <= ts_lit(now)).select(
        "duid", F.col("settlementdate").alias("ts"), no_nan("scadavalue").alias("v"))
    hits = probes.join(readings, ["duid", "ts"]).groupBy("duid", "outage_start", "which").agg(F.max("v").alias("v"))
    wide = hits.groupBy("duid", "outage_start").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("which") == "prev", F.col("v"))).alias("mw_5min_prev"),
        F.max(F.when(F.col("which") == "next", F.col("v"))).alias("actual_mw"),
    )
    return wide.where(F.col("_n") == 2).drop("_n")


def target_at_start(outages: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Dispatch target of the binding run at each outage's start (NULL when no row; the unit is kept).

    The binding run of an interval depends on all units, so dispatch is first cut
    to the outage-start intervals (a semi join against the small outage table).
    """
    dispatch = dispatch.where(F.col("settlementdate") >= ts_lit(_earliest_start(outages)))
    starts = outages.select(F.col("outage_start").alias("settlementdate")).distinct()
    rows = D.effective_dispatch(dispatch.join(starts, "settlementdate", "left_semi"))
    hits = rows.select("duid", F.col("settlementdate").alias("outage_start"), "totalcleared")
    return outages.select("duid", "outage_start").join(hits, ["duid", "outage_start"], "left").groupBy(
        "duid", "outage_start").agg(F.max(no_nan("totalcleared")).alias("target_mw"))


def bid_at_start(outages: DataFrame, day_offers: DataFrame, bidtype: str = "ENERGY") -> DataFrame:
    """The day offer in force at each outage's start: latest offer of its trading day made by then."""
    o = outages.select("duid", "outage_start", trading_day("outage_start").alias("_td"))
    # A trading day starts four hours into the calendar day.
    first_day = _earliest_start(outages).date() - dt.timedelta(days=1)
    offers = day_offers.where((F.col("bidtype") == bidtype) & (F.col("settlementdate") >= F.lit(first_day))).select(
        "duid", F.col("settlementdate").alias("_td"), "offerdate", "rebidexplanation", "rebid_category")
    j = o.join(offers, ["duid", "_td"], "left").where(
        F.col("offerdate").isNull() | (F.col("offerdate") <= F.col("outage_start")))
    top = j.groupBy("duid", "_td").agg(F.max(F.when(F.col("offerdate").isNotNull(), F.struct(
        "offerdate", "rebidexplanation", "rebid_category"))).alias("_b"))
    bids = top.select(
        "duid",
        F.col("_b.offerdate").alias("bidofferdate"),
        F.when(F.col("_b.offerdate").isNotNull(), F.col("_td")).alias("bidsettlementdate"),
        F.col("_b.rebidexplanation").alias("rebidexplanation"),
        F.col("_b.rebid_category").alias("rebid_category"),
    )
    # units whose every offer came after the start still get a row of NULLs
    return outages.select("duid").join(bids, "duid", "left")


def _forecast_window(pasa: DataFrame, now: dt.datetime, days: int) -> DataFrame:
    return pasa.where((F.col("publish_datetime") > ts_lit(now - dt.timedelta(days=days)))
                      & (F.col("publish_datetime") <= ts_lit(now)))


def forecast_on_trading_day(outages: DataFrame, pasa: DataFrame, now: dt.datetime,
                            lookback_days: int = 1000) -> DataFrame:
    """Availability and state for the outage's trading day from the newest publication (units without one drop)."""
    o = outages.select("duid", trading_day("outage_start").alias("day"))
    rows = _forecast_window(pasa, now, lookback_days).join(o, ["duid", "day"], "left_semi")
    top = D.newest_forecast(rows, ["duid", "day"])
    return top.select("duid", F.col("pasaavailability").alias("os_pasaavail"),
                      F.col("pasaunitstate").alias("os_pasaunitstate"))


def forecast_for_today(outages: DataFrame, pasa: DataFrame, now: dt.datetime, today: dt.date,
                       lookback_days: int = 12) -> DataFrame:
    """Today's availability and state from publications of the last ``lookback_days`` (units without one drop)."""
    rows = _forecast_window(pasa, now, lookback_days).where(F.col("day") == F.lit(today)).join(
        outages.select("duid"), "duid", "left_semi")
    top = D.newest_forecast(rows, ["duid"])
    return top.select("duid", F.col("pasaavailability").alias("latest_pasaavail"),
                      F.col("pasaunitstate").alias("latest_pasaunitstate"), "latest_offer_datetime")


def expected_return(outages: DataFrame, pasa: DataFrame, now: dt.datetime, today: dt.date,
                    lookback_days: int = 12) -> DataFrame:
    """First future day the newest forecast shows each ongoing unit available again (NULL if none)."""
    ongoing = outages.where(F.col("status") == "ONGOING").select("duid", trading_day("outage_start").alias("_td"))
    rows = _forecast_window(pasa, now, lookback_days).where(F.col("day") >= F.lit(today)).join(ongoing, "duid")
    rows = rows.where(F.col("day") >= F.col("_td"))
    newest_per_day = rows.groupBy("duid", "day").agg(F.max("publish_datetime").alias("publish_datetime"))
    kept = rows.join(newest_per_day, ["duid", "day", "publish_datetime"]).where(F.col("pasaavailability") > 0)
    newest = kept.groupBy("duid").agg(F.max("publish_datetime").alias("publish_datetime"))
    first = kept.join(newest, ["duid", "publish_datetime"]).groupBy("duid").agg(F.min("day").alias("expected_return"))
    return ongoing.select("duid").join(first, "duid", "left")


def diagnostics(outages: DataFrame, readings: DataFrame, target: DataFrame, bid: DataFrame,
                at_outage: DataFrame, today_fc: DataFrame, ret: DataFrame, details: DataFrame) -> DataFrame:
    """The 19-column evidence row per outage unit.

    Inner on readings and both forecasts; left on target, bid and expected return.
    """
    base = outages.join(readings.drop("outage_start"), "duid").join(at_outage, "duid").join(today_fc, "duid")
    j = (base.join(target.drop("outage_start"), "duid", "left").join(bid, "duid", "left")
         .join(ret, "duid", "left")
         .join(details.select("duid", "max_ramp_rate", F.col("capacity").alias("registeredcapacity")), "duid", "left"))
    return j.select(
        "duid", "outage_start", "outage_end", F.col("status").alias("current_status"), "mw_5min_prev",
        "actual_mw", "target_mw", "max_ramp_rate", "registeredcapacity", "bidofferdate", "bidsettlementdate",
        "rebidexplanation", "rebid_category", "os_pasaavail", "os_pasaunitstate", "latest_pasaavail",
        "latest_pasaunitstate", "expected_return", "latest_offer_datetime",
    )


# ------------------------------------------------------------------ classification

# words in rebid text that point to a forced outage
FAULT_WORDS = ("trip", "leak", "fault", "fail", "unexpect")


def _has_any(c: F.Column, words) -> F.Column:
    out = None
    for w in words:
        t = c.contains(w)
        out = t if out is None else (out | t)
    return out


def outage_rules(ev: DataFrame) -> list[tuple[int, F.Column, str]]:
    """Ordered rules over the evidence row; the first true condition wins (NULL is not true)."""
    os_state, today_state = F.col("os_pasaunitstate"), F.col("latest_pasaunitstate")
    has_bid = F.col("bidofferdate").isNotNull()
    ramp = F.col("max_ramp_rate")
    return [
        (1, _has_any(os_state, ["UNPLAN", "FORCE"]), "Unplanned"),
        (2, os_state == "INACTIVERESERVE", "Planned"),
        (3, (F.col("mw_5min_prev") - F.col("actual_mw")) / 5 > ramp, "Unplanned"),
        (4, F.col("os_pasaavail") < 5, "Planned"),
        (5, F.col("target_mw") - F.col("actual_mw") > ramp, "Unplanned"),
        (6, has_bid & _has_any(F.lower(F.col("rebidexplanation")), FAULT_WORDS), "Unplanned"),
        (7, has_bid & _has_any(today_state, ["UNPLAN", "FORCE"]), "Unplanned"),
        (8, has_bid & today_state.contains("PLAN"), "Planned"),
        (9, F.col("target_mw") < 15, "Planned"),
    ]


def classify(ev: DataFrame, default: str = "Unclear") -> DataFrame:
    """``duid, outage_type, rule`` for every evidence row."""
    rules = outage_rules(ev)
    kind, rule = F.lit(default), F.lit(len(rules) + 1)
    for num, cond, result in reversed(rules):
        kind = F.when(cond, F.lit(result)).otherwise(kind)
        rule = F.when(cond, F.lit(num)).otherwise(rule)
    return ev.select("duid", kind.alias("outage_type"), rule.cast("int").alias("rule"))


# ------------------------------------------------------------------ report


def current_outages(status: DataFrame, types: DataFrame, ret: DataFrame, details: DataFrame,
                    now: dt.datetime) -> DataFrame:
    """Ongoing classified outages with name, capacity, type, start date, whether existing, return and region.

    An outage is new if it began at or after 10:00 of the day before, whatever the hour of ``now``.
    """
    cutoff = dt.datetime.combine(now.date() - dt.timedelta(days=1), NEW_FROM)
    j = (types.join(status.where(F.col("status") == "ONGOING"), "duid")
         .join(details, "duid", "left").join(ret, "duid", "left"))
    return j.select("duid", "name", "capacity", "outage_type", F.to_date("outage_start").alias("outage_date"),
                    (F.col("outage_start") < ts_lit(cutoff)).alias("existing"), "expected_return", "region")


def return_to_service(status: DataFrame, details: DataFrame) -> DataFrame:
    """Returning units with whole days out: ``floor(elapsed seconds / 86400) + 1``."""
    j = status.where(F.col("status") == "RETURNING").join(details, "duid", "left")
    days = F.floor(seconds_between("outage_start", "outage_end") / 86400) + 1
    return j.select("duid", "name", "capacity", "region", "outage_start", "outage_end", days.cast("long").alias("days_out"))


def report_rows(current: DataFrame, today: dt.date) -> DataFrame:
    """Days out ('New outage' at 0) and days to return ('Unknown' when missing, past, or today for a new outage)."""
    t = F.lit(today)
    out_days = F.datediff(t, F.col("outage_date"))
    back = F.col("expected_return")
    unknown = back.isNull() | (back < t) | ((back == t) & ~F.col("existing"))
    return current.select(
        "duid", "name", "outage_type",
        F.when(out_days == 0, F.lit("New outage")).otherwise(out_days.cast("string")).alias("days_out"),
        F.when(unknown, F.lit("Unknown")).otherwise(F.datediff(back, t).cast("string")).alias("return_text"),
    )


OUTAGE_TYPES = ("Planned", "Unplanned", "Unclear")


def totals(current: DataFrame, returning: DataFrame) -> DataFrame:
    """Offline MW by type and in total, and counts of ongoing, new and returning units (all rows always present)."""
    sums = [F.coalesce(F.sum(F.when(F.col("outage_type") == t, F.col("capacity"))), F.lit(0.0)).alias(t)
            for t in OUTAGE_TYPES]
    in_types = F.col("outage_type").isin(*OUTAGE_TYPES)
    agg = current.agg(
        *sums,
        F.coalesce(F.sum(F.when(in_types, F.col("capacity"))), F.lit(0.0)).alias("Total"),
        F.count(F.lit(1)).cast("double").alias("ongoing"),
        F.count(F.when(~F.col("existing"), 1)).cast("double").alias("new"),
    )
    counts = agg.unpivot([], [*OUTAGE_TYPES, "Total", "ongoing", "new"], "measure", "value")
    ret = returning.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("returning").alias("measure"), "value")
    return counts.unionByName(ret)
