"""Dispatch, bid and forecast operators used by outage detection and history.

Windows over a unit's rows go through :mod:`gridlens.operators.sequences`,
bucketed by day, so no task holds a unit's whole history.  Latest-version
lookups are grouped ``max`` aggregates over ordering structs (partial
aggregation, no sort of the group).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_start, minus_minutes, ts_lit
from gridlens.functions.numeric import no_nan
from gridlens.operators.sequences import islands, sequence_context, spread

# forecast unit states and the outage type each one implies
UNIT_STATE_TYPES = {
    "OUTAGEUNPLANFORCED": "Unplanned",
    "OUTAGEUNPLANMAINT": "Unplanned",
    "DERATINGUNPLANFORCED": "Unplanned",
    "DERATINGUNPLANMAINT": "Unplanned",
    "OUTAGEPLANBASIC": "Planned",
    "OUTAGEPLANEXTEND": "Planned",
    "DERATINGPLANBASIC": "Planned",
    "DERATINGPLANEXTEND": "Planned",
    "NODERATINGS": "Planned",
    "MOTHBALLED": "Unclear",
    "INACTIVERESERVE": "Unclear",
    "RETIRED": "Retired",
}


def unit_state_type(state) -> F.Column:
    """Outage type of a forecast unit state (exact, case-sensitive); NULL when unlisted."""
    mapping = F.create_map(*[F.lit(x) for kv in UNIT_STATE_TYPES.items() for x in kv])
    return F.try_element_at(mapping, state)


def classify_unit_states(pasa: DataFrame) -> DataFrame:
    """``pasaunitstate, outage_type, n_rows`` for every non-null state."""
    return pasa.where(F.col("pasaunitstate").isNotNull()).groupBy("pasaunitstate").agg(
        F.count(F.lit(1)).alias("n_rows")).select(
        "pasaunitstate", unit_state_type(F.col("pasaunitstate")).alias("outage_type"), "n_rows")


def effective_dispatch(dispatch: DataFrame, *keys: str) -> DataFrame:
    """Rows of the binding run: the highest intervention present at each settlementdate.

    The window partitions by settlementdate (one interval's rows, bounded by the
    number of units), and the following ``distinct`` reuses that partitioning.

    With ``keys`` it is the highest intervention of each of them, whose rows then lie in one task; rows that repeat stay.
    """
    w = Window.partitionBy(*keys, "settlementdate")
    if keys:
        w = w.orderBy(F.desc("intervention"))
    rows = spread(dispatch, *(keys or ["settlementdate"])).withColumn("_run", F.max("intervention").over(w)).where(
        F.col("intervention") == F.col("_run")).drop("_run")
    return rows if keys else rows.distinct()


def unit_dispatch(dispatch: DataFrame, units: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``duid, day, settlementdate`` and ``measures`` of the binding run: one row per interval of each of ``units``.

    Of several rows the largest value counts that is neither null nor NaN.  Only rows of ``units`` are moved, and only once: a
    unit's day lies in one task.  Another unit's row may tell which run was binding, so each unit gets a mark of the highest
    intervention at the few intervals that have several.
    """
    units = units.select("duid")
    several = dispatch.groupBy("settlementdate").agg(F.max("intervention").alias("intervention"), F.min("intervention").alias("_lowest")).where(
        F.col("intervention") > F.col("_lowest")).drop("_lowest")
    own = dispatch.join(units, "duid", "left_semi").select("duid", "settlementdate", "intervention", *measures, F.lit(True).alias("_own"))
    rows = own.unionByName(several.crossJoin(units), allowMissingColumns=True).withColumn("day", F.to_date("settlementdate"))
    # The same order as in effective_dispatch, so that rows are sorted only once and need no hash table.
    w = Window.partitionBy("duid", "day", "settlementdate").orderBy(F.desc("intervention"))
    every = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return effective_dispatch(rows, "duid", "day").select(
        "duid", "day", "settlementdate", *[F.max(no_nan(m)).over(every).alias(m) for m in measures],
        F.max("_own").over(every).alias("_own"), F.row_number().over(w).alias("_n")).where(F.col("_own") & (F.col("_n") == 1)).drop("_own", "_n")


def window_rows(dispatch: DataFrame, units: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Effective dispatch rows of ``units`` with ``start < settlementdate <= end``."""
    scoped = dispatch.where((F.col("settlementdate") > ts_lit(start)) & (F.col("settlementdate") <= ts_lit(end)))
    return effective_dispatch(scoped).join(units.select("duid"), "duid", "left_semi")


# total row order of a unit's dispatch rows: time, then the measures (nulls first), so that
# revised rows sharing an interval always come in the same order
def dispatch_order() -> list:
    return [F.col("settlementdate"), F.col("initialmw").asc_nulls_first(),
            F.col("totalcleared").asc_nulls_first(), F.col("availability").asc_nulls_first()]


def flag_offline(rows: DataFrame, low_mw: float = 4.0, idle_mw: float = 20.0, lookback_rows: int = 2) -> DataFrame:
    """Offline when output < ``low_mw``, or output < ``idle_mw`` while availability + target
    summed over this and the ``lookback_rows`` preceding rows is 0 (a NULL term makes the sum NULL).

    Rows of :func:`unit_dispatch` keep their ``day`` and are not moved again."""
    lags = list(range(1, lookback_rows + 1))
    x = rows.withColumn("_at", F.col("availability") + F.col("totalcleared")).withColumn("_one", F.lit(1))
    dealt = "day" in rows.columns
    ctx = sequence_context(x, ["duid"], dispatch_order(), "day" if dealt else F.to_date("settlementdate"),
                           columns=["_at", "_one"], lags=lags, dealt=dealt)
    total = F.col("_at")
    for o in lags:
        total = total + F.when(F.col(f"_one__lag{o}").isNull(), F.lit(0.0)).otherwise(F.col(f"_at__lag{o}"))
    offline = (F.col("initialmw") < low_mw) | ((F.col("initialmw") < idle_mw) & (total == 0))
    return ctx.select("duid", *(["day"] if dealt else []), "settlementdate", "initialmw", "totalcleared", "availability",
                      F.coalesce(offline, F.lit(False)).alias("offline"))


def previous_target(rows: DataFrame) -> DataFrame:
    """The preceding row's target per unit; a unit's first row takes its own output."""
    ctx = sequence_context(rows, ["duid"], dispatch_order(), F.to_date("settlementdate"),
                           columns=["totalcleared"], lags=[1])
    return ctx.select("duid", "settlementdate", F.when(F.col("_is_first"), F.col("initialmw")).otherwise(
        F.col("totalcleared__lag1")).alias("prev_target"))


def outage_spells(flags: DataFrame, interval_minutes: int = 5, per_day: int = 288) -> DataFrame:
    """Maximal runs of offline rows per unit with their length and window-edge markers."""
    runs = islands(flags, ["duid"], dispatch_order(), F.to_date("settlementdate"),
                   F.col("offline"), "settlementdate")
    span = flags.groupBy("duid").agg(F.min("settlementdate").alias("min_sd"), F.max("settlementdate").alias("max_sd"),
                                     F.count(F.lit(1)).alias("total_dis"))
    n = F.col("n_rows")
    to = F.col("first") + F.make_dt_interval(F.lit(0), F.lit(0), ((n - 1) * interval_minutes).cast("int"))
    return runs.join(span, "duid").select(
        "duid",
        F.col("first").alias("outage_from"),
        to.alias("outage_to"),
        n.alias("length_dis"),
        (n / per_day).alias("length_days"),
        F.year(minus_minutes("first", 1)).alias("start_year"),
        F.year(minus_minutes(to, 1)).alias("end_year"),
        "min_sd", "max_sd", "total_dis",
        F.col("starts_at_first").cast("int").alias("continuation"),
        F.col("ends_at_last").cast("int").alias("unfinished"),
    )


def interval_bids(interval_offers: DataFrame, day_offers: DataFrame, bidtype: str = "ENERGY") -> DataFrame:
    """Per-interval offers joined to their day offer; reason is the rebid text, else the entry type.

    The day offer of an interval offer is the one with the same unit, bid type and
    trading day and the same offer time; when the landed offer time differs from
    every day offer (it is stamped when the per-interval table was written), the
    latest day offer made at or before it is used.  The match is found on the
    distinct offers (one per unit and trading day), not on the 288 interval rows,
    and then joined back on the offer key.
    """
    keys = ["duid", "bidtype", "settlementdate"]
    day = day_offers.where(F.col("bidtype") == bidtype).dropDuplicates([*keys, "offerdate"])
    per = spread(interval_offers.where(F.col("bidtype") == bidtype), *keys, "offerdate")
    offers = per.select(*keys, "offerdate").distinct()
    cand = offers.join(day.select(*keys, F.col("offerdate").alias("_day_offerdate"), "rebidexplanation", "entrytype",
                                  "rebid_category", "rebid_event_time", "rebid_aware_time", "rebid_decision_time"),
                       keys).where(F.col("_day_offerdate") <= F.col("offerdate"))
    match = cand.groupBy(*keys, "offerdate").agg(F.max(F.struct(
        "_day_offerdate", "rebidexplanation", "entrytype", "rebid_category", "rebid_event_time", "rebid_aware_time",
        "rebid_decision_time")).alias("_d"))
    j = per.join(match, [*keys, "offerdate"])
    return j.select("duid", "interval_datetime", "offerdate", "maxavail", "pasaavailability",
                    F.coalesce("_d.rebidexplanation", "_d.entrytype").alias("reason"),
                    F.col("_d.rebid_category").alias("rebid_category"),
                    F.col("_d.rebid_event_time").alias("rebid_event_time"),
                    F.col("_d.rebid_aware_time").alias("rebid_aware_time"),
                    F.col("_d.rebid_decision_time").alias("rebid_decision_time"))


def offers_in_force(dispatch: DataFrame, day_offers: DataFrame, bidtype: str = "ENERGY") -> DataFrame:
    """The offer in force at every dispatch interval of every unit, beside the unit's target.

    An offer takes effect once it has been made and its trading day (from 04:00) has begun.  Of those in effect, the one
    for the latest trading day counts, then the latest made; it stays in force over days without offers.  Intervals
    without an offer stay, with nulls.

    Offers and intervals are merged in time order per unit and day; each day starts from the best offer of the days
    before, taken from a table with one row per unit and day.  No task holds more than one day of a unit.
    """
    targets = effective_dispatch(dispatch).groupBy("duid", "settlementdate").agg(F.max(no_nan("totalcleared")).alias("target_mw"))
    opened = F.col("settlementdate").cast("timestamp_ntz") + F.expr("INTERVAL 4 HOURS")
    offer = F.struct(F.col("settlementdate").alias("offer_day"), "offerdate", "entrytype", "rebid_category",
                     F.coalesce("rebidexplanation", "entrytype").alias("reason"))
    offers = day_offers.where(F.col("bidtype") == bidtype).select(
        "duid", F.greatest("offerdate", opened).alias("settlementdate"), F.lit(None).cast("double").alias("target_mw"),
        F.lit(False).alias("_interval"), offer.alias("_offer"))
    rows = targets.withColumn("_interval", F.lit(True)).withColumn("_offer", F.lit(None).cast(offers.schema["_offer"].dataType))
    rows = spread(rows.unionByName(offers).withColumn("_day", F.to_date("settlementdate")), "duid", "_day")
    # A range frame takes in offers made at the very time of the interval.
    so_far = Window.partitionBy("duid", "_day").orderBy("settlementdate").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("duid").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("duid", "_day").agg(F.max("_offer").alias("_best")).select("duid", "_day", F.max("_best").over(before).alias("_carried"))
    found = rows.withColumn("_offer", F.max("_offer").over(so_far)).where("_interval").join(days, ["duid", "_day"], "left")  # every day is there
    return found.withColumn("_offer", F.greatest("_offer", "_carried")).select("duid", "settlementdate", "target_mw", "_offer.*")


def bid_context(bids: DataFrame, back: int = 6, ahead: tuple[int, int] = (6, 12)) -> DataFrame:
    """Offer availability and reasons ``back`` rows before and ``ahead`` rows after each interval."""
    h, h2 = ahead
    ctx = sequence_context(bids, ["duid"], ["interval_datetime"], F.to_date("interval_datetime"),
                           columns=["maxavail", "pasaavailability", "reason", "offerdate"], lags=[back], leads=[h, h2])
    return ctx.select(
        "duid", "interval_datetime",
        F.col(f"maxavail__lag{back}").alias("maxavail_hhback"),
        F.col(f"pasaavailability__lag{back}").alias("pasaavail_hhback"),
        F.col(f"reason__lag{back}").alias("reason_hhback"),
        F.col(f"maxavail__lead{h}").alias("maxavail_hhfwd"),
        F.col(f"pasaavailability__lead{h}").alias("pasaavail_hhfwd"),
        F.col(f"reason__lead{h}").alias("reason_hhfwd"),
        F.col(f"offerdate__lead{h}").alias("offertime_hhfwd"),
        F.col(f"maxavail__lead{h2}").alias("maxavail_1hfwd"),
        F.col(f"pasaavailability__lead{h2}").alias("pasaavail_1hfwd"),
        F.col(f"reason__lead{h2}").alias("reason_1hfwd"),
        F.col(f"offerdate__lead{h2}").alias("offertime_1hfwd"),
    )


def latest_forecast_run(pasa: DataFrame) -> DataFrame:
    """Rows of each day's market-wide newest publication, with the publication's age in days."""
    newest = pasa.groupBy("day").agg(F.max("publish_datetime").alias("publish_datetime"))
    rows = pasa.join(newest, ["day", "publish_datetime"])
    midnight = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.lit(0), F.lit(0), F.lit(0))
    hours = F.timestamp_diff("HOUR", hour_start("publish_datetime"), midnight)
    return rows.select("duid", "day", "publish_datetime", "pasaavailability", "pasaunitstate",
                       (F.lit(1) + F.floor(hours / 24)).cast("long").alias("age"))


def newest_forecast(pasa: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the row with the newest publication, then newest offer, then lowest availability."""
    top = pasa.groupBy(*keys).agg(F.max(F.struct(
        "publish_datetime", "latest_offer_datetime", (-F.col("pasaavailability")).alias("_neg"),
        "pasaavailability", "pasaunitstate")).alias("_t"))
    return top.select(*keys, "_t.publish_datetime", "_t.latest_offer_datetime", "_t.pasaavailability",
                      "_t.pasaunitstate")


def latest_availability(pasa: DataFrame, units: DataFrame, today: dt.date, days: int = 15) -> DataFrame:
    """Newest offered availability per unit for each of the ``days`` days after ``today``."""
    first, last = today + dt.timedelta(days=1), today + dt.timedelta(days=days)
    scoped = pasa.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last))).join(
        units.select("duid"), "duid", "left_semi")
    top = scoped.groupBy("duid", "day").agg(F.max(F.struct(
        "latest_offer_datetime", "publish_datetime", (-F.col("pasaavailability")).alias("_neg"),
        "pasaavailability", "pasaunitstate")).alias("_t"))
    return top.select("duid", "day", "_t.pasaavailability", "_t.pasaunitstate")


def zero_day_runs(avail: DataFrame) -> DataFrame:
    """Consecutive calendar days with zero availability per unit: ``duid, outage_date, expected_return``.

    Days are grouped by ``day - row_number`` within the unit's zero days, so a run
    is broken by a missing or non-zero day and never by another unit's days.
    """
    zero = avail.where(F.col("pasaavailability") == 0)
    w = Window.partitionBy("duid").orderBy("day")
    keyed = zero.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w)))
    return keyed.groupBy("duid", "_grp").agg(F.min("day").alias("outage_date"), F.max("day").alias("expected_return")
                                             ).drop("_grp")


def scada_window(scada: DataFrame, units: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Telemetry rows of ``units`` with ``start < settlementdate <= end``."""
    return scada.where((F.col("settlementdate") > ts_lit(start)) & (F.col("settlementdate") <= ts_lit(end))).join(
        units.select("duid"), "duid", "left_semi")

