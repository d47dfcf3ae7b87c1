"""Outage queries and the outage report job.

Current outages (report moment ``now``): fleet telemetry -> islands -> latest
island per recently offline unit -> evidence -> classification -> report rows.
History (window ending at ``HISTORY_END``): effective dispatch of the fleet ->
offline flags -> spells -> forecast state of the spell's day.
Forecast outlook: newest availability per unit and day ahead -> zero-day runs.

Readings and publications after ``now`` are ignored, so a past day can be
replayed by passing another ``now``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import to_datetime_value, ts_lit
from gridlens.operators import dispatch as D
from gridlens.operators import outages as O
from gridlens.operators.fleet import unit_details
from gridlens.plans.params import HISTORY_END, HISTORY_LOOKBACK_DAYS, OUTAGE_NOW
from gridlens.session import materialize
from gridlens.sources.tables import read_table


class Outages:
    """The tables of one outage report, each built on first use.

    The outage set and its evidence are small (one row per unit in outage) and
    feed every later lookup, so each is computed once and checkpointed;
    everything else stays a lazy DataFrame.  A query that needs
    only the islands never computes the evidence.
    """

    def __init__(self, spark: SparkSession, base_dir: str, now: dt.datetime):
        self.now = to_datetime_value(now)
        self.today = self.now.date()
        self._registry = read_table(spark, base_dir, "unit_registry")
        self._scada = read_table(spark, base_dir, "unit_scada")
        self._dispatch = read_table(spark, base_dir, "dispatch_load").where(F.col("settlementdate") <= ts_lit(self.now))
        self._offers = read_table(spark, base_dir, "day_offers")
        self._pasa = read_table(spark, base_dir, "pasa_availability")

    @cached_property
    def details(self) -> DataFrame:
        # one row per registered unit from a small table: cheaper to re-read than to checkpoint
        return unit_details(self._registry, self.now)

    @cached_property
    def recent(self) -> DataFrame:
        return O.recently_offline(self._scada, self.details, self.today, self.now)

    @cached_property
    def islands(self) -> DataFrame:
        return O.offline_islands(self._scada, self.details, self.now)

    @cached_property
    def status(self) -> DataFrame:
        # only units offline in the last day can be in outage: search their 1,000-day history alone,
        # not the whole fleet's (the unit list is a semi join pushed under the telemetry scan)
        offline_units = self.details.join(self.recent, "duid", "left_semi")
        runs = O.offline_islands(self._scada, offline_units, self.now)
        return materialize(O.latest_outage_status(runs, self.recent, self.now))

    @cached_property
    def readings(self) -> DataFrame:
        return O.boundary_readings(self.status, self._scada, self.now)

    @cached_property
    def target(self) -> DataFrame:
        return O.target_at_start(self.status, self._dispatch)

    @cached_property
    def bid(self) -> DataFrame:
        return O.bid_at_start(self.status, self._offers)

    @cached_property
    def at_outage(self) -> DataFrame:
        return O.forecast_on_trading_day(self.status, self._pasa, self.now)

    @cached_property
    def today_forecast(self) -> DataFrame:
        return O.forecast_for_today(self.status, self._pasa, self.now, self.today)

    @cached_property
    def expected_return(self) -> DataFrame:
        return O.expected_return(self.status, self._pasa, self.now, self.today)

    @cached_property
    def _evidence(self) -> DataFrame:
        return materialize(O.diagnostics(self.status, self.readings, self.target, self.bid, self.at_outage,
                                         self.today_forecast, self.expected_return, self.details))

    def evidence(self) -> DataFrame:
        """The evidence row per outage unit, computed once per report."""
        return self._evidence


def build(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> Outages:
    return Outages(spark, base_dir, now)


def current_unit_details(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Current registered details of the coal fleet."""
    return unit_details(read_table(spark, base_dir, "unit_registry"), to_datetime_value(now))


def recently_offline_units(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Fleet units with a reading under 5 MW from 24 hours before the report day up to now."""
    return build(spark, base_dir, now).recent


def offline_islands(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Runs of consecutive telemetry rows under 5 MW per fleet unit over the last 1,000 days."""
    return build(spark, base_dir, now).islands


def latest_outage_status(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Latest offline island per recently offline unit, with ONGOING or RETURNING status."""
    return build(spark, base_dir, now).status


def outage_boundary_readings(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Output just before and just after each outage's first offline reading."""
    return build(spark, base_dir, now).readings


def target_at_outage(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Binding-run dispatch target at each outage's start."""
    return build(spark, base_dir, now).target


def bid_at_outage(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Energy day offer in force when each outage began."""
    return build(spark, base_dir, now).bid


def forecast_at_outage(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Forecast availability and state for each outage's trading day."""
    return build(spark, base_dir, now).at_outage


def forecast_today(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Today's forecast availability and state for each outage unit."""
    return build(spark, base_dir, now).today_forecast


def expected_return(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """First future day the newest forecast shows each ongoing unit available again."""
    return build(spark, base_dir, now).expected_return


def outage_diagnostics(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """The 19-column evidence row per outage unit."""
    return build(spark, base_dir, now).evidence()


def classify_outage(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Outage type and the rule that decided it, per outage unit with evidence."""
    return O.classify(build(spark, base_dir, now).evidence())


def _current(o: Outages, now: dt.datetime, evidence: DataFrame | None = None) -> DataFrame:
    ev = o.evidence() if evidence is None else evidence
    # the evidence row carries each unit's expected return, so the forecasts are not read again
    return O.current_outages(o.status, O.classify(ev), ev.select("duid", "expected_return"), o.details, now)


def report_current(o: Outages, now: dt.datetime) -> DataFrame:
    """The current outages of a report built with :func:`build`."""
    return _current(o, to_datetime_value(now))


def current_outages(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Ongoing fleet outages with name, capacity, type, start date, whether new, expected return and region."""
    now = to_datetime_value(now)
    return _current(build(spark, base_dir, now), now)


def return_to_service(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Units returning from outage with whole days out."""
    o = build(spark, base_dir, now)
    return O.return_to_service(o.status, o.details)


def outage_report_rows(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Report lines: days out and days to return."""
    now = to_datetime_value(now)
    return O.report_rows(_current(build(spark, base_dir, now), now), now.date())


def outage_totals(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Offline MW by type and in total, and counts of ongoing, new and returning units."""
    now = to_datetime_value(now)
    o = build(spark, base_dir, now)
    return O.totals(_current(o, now), O.return_to_service(o.status, o.details))


# ------------------------------------------------------------------ history


def _history_rows(spark: SparkSession, base_dir: str, end: dt.datetime, lookback_days: int) -> DataFrame:
    end = to_datetime_value(end)
    start = end - dt.timedelta(days=lookback_days + 1)
    fleet = unit_details(read_table(spark, base_dir, "unit_registry"), end)
    # bounded by fleet size times the window; read by several row-order passes, so computed once
    return materialize(D.window_rows(read_table(spark, base_dir, "dispatch_load"), fleet, start, end))


def effective_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispatch rows of the binding run of each interval, repeats collapsed."""
    return D.effective_dispatch(read_table(spark, base_dir, "dispatch_load"))


def flag_offline(spark: SparkSession, base_dir: str, end: dt.datetime = HISTORY_END,
                 lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """Fleet dispatch intervals flagged offline from output, availability and target."""
    return D.flag_offline(_history_rows(spark, base_dir, end, lookback_days))


def previous_target(spark: SparkSession, base_dir: str, end: dt.datetime = HISTORY_END,
                    lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """Each fleet dispatch interval's previous target (own output on a unit's first row)."""
    return D.previous_target(_history_rows(spark, base_dir, end, lookback_days))


def outage_spells(spark: SparkSession, base_dir: str, end: dt.datetime = HISTORY_END,
                  lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """Offline intervals collapsed into spells with length and window-edge markers."""
    return materialize(D.outage_spells(flag_offline(spark, base_dir, end, lookback_days)))


def interval_bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-interval energy offers joined to their day offer, with the reason."""
    return D.interval_bids(read_table(spark, base_dir, "interval_offers"), read_table(spark, base_dir, "day_offers"))


def bid_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer availability and reasons half an hour back and half and one hour ahead."""
    return D.bid_context(interval_bids(spark, base_dir))


def latest_forecast_run(spark: SparkSession, base_dir: str, end: dt.datetime = HISTORY_END,
                        lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """Each day's market-wide newest publication with its age in days."""
    end = to_datetime_value(end)
    first = (end - dt.timedelta(days=lookback_days + 1)).date()
    pasa = read_table(spark, base_dir, "pasa_availability").where(
        (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(end.date())))
    return D.latest_forecast_run(pasa)


def _recent_finished(spark: SparkSession, base_dir: str, end: dt.datetime, lookback_days: int,
                     spells: DataFrame) -> DataFrame:
    end = to_datetime_value(end)
    lo = end - dt.timedelta(days=lookback_days)
    kept = spells.where((F.col("outage_to") > ts_lit(lo)) & (F.col("outage_to") < ts_lit(end)))
    details = unit_details(read_table(spark, base_dir, "unit_registry"), end)
    pasa = read_table(spark, base_dir, "pasa_availability")
    days = kept.select(F.to_date("outage_from").alias("day")).distinct()
    runs = D.latest_forecast_run(pasa.join(days, "day", "left_semi"))
    state = runs.select("duid", "day", D.unit_state_type(F.col("pasaunitstate")).alias("outage_type"))
    j = kept.withColumn("day", F.to_date("outage_from")).join(state, ["duid", "day"], "left").join(
        details.select("duid", "region"), "duid", "left")
    return j.select("duid", "region", F.col("outage_from").alias("outage_date"),
                    F.col("outage_to").alias("expected_return"), "outage_type")


def recent_finished_outages(spark: SparkSession, base_dir: str, end: dt.datetime = HISTORY_END,
                            lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """Spells that ended within the look-back before ``end``, typed from that day's forecast state."""
    spells = outage_spells(spark, base_dir, end, lookback_days)
    return _recent_finished(spark, base_dir, end, lookback_days, spells)


def classify_unit_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast unit states mapped to outage types, with row counts."""
    return D.classify_unit_states(read_table(spark, base_dir, "pasa_availability"))


# ------------------------------------------------------------------ outlook


def latest_availability(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW,
                        days: int = 15) -> DataFrame:
    """Newest offered availability per fleet unit for each of the next ``days`` days."""
    now = to_datetime_value(now)
    fleet = unit_details(read_table(spark, base_dir, "unit_registry"), now)
    return D.latest_availability(read_table(spark, base_dir, "pasa_availability"), fleet, now.date(), days)


def planned_outage_runs(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Consecutive zero-availability forecast days per unit as planned outages."""
    now = to_datetime_value(now)
    fleet = unit_details(read_table(spark, base_dir, "unit_registry"), now)
    runs = D.zero_day_runs(latest_availability(spark, base_dir, now))
    return runs.join(fleet.select("duid", "region"), "duid", "left").select(
        "duid", "region", "outage_date", "expected_return", F.lit("Planned").alias("outage_type"))


def offline_capacity_by_day(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW) -> DataFrame:
    """Registered MW of fleet units forecast fully unavailable, per day ahead."""
    now = to_datetime_value(now)
    fleet = unit_details(read_table(spark, base_dir, "unit_registry"), now)
    j = latest_availability(spark, base_dir, now).join(fleet.select("duid", "capacity"), "duid", "left")
    zero = F.col("pasaavailability") == 0
    return j.groupBy("day").agg(
        F.coalesce(F.sum(F.when(zero, F.col("capacity"))), F.lit(0.0)).alias("offline_mw"),
        F.count(F.when(zero, 1)).alias("n_units"))


# ------------------------------------------------------------------ timeline


def _midnight(c: str) -> F.Column:
    return F.col(c).cast("timestamp_ntz")


def outage_timeline(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW,
                    history_end: dt.datetime | None = None,
                    lookback_days: int = HISTORY_LOOKBACK_DAYS, current: DataFrame | None = None) -> DataFrame:
    """Current, future planned and recently finished outages in one table (repeats kept).

    The history ends at ``history_end``, by default the midnight at which the day of ``now`` began.
    ``current`` takes the current outages of a report already computed (a job
    passes its published table) instead of detecting them again.
    """
    history_end = history_end or dt.datetime.combine(to_datetime_value(now).date(), dt.time())
    cols = ["source", "duid", "region", "outage_date", "expected_return", "outage_type"]
    current = current_outages(spark, base_dir, now) if current is None else current
    cur = current.select(
        F.lit("current").alias("source"), "duid", "region", _midnight("outage_date").alias("outage_date"),
        _midnight("expected_return").alias("expected_return"), "outage_type")
    planned = planned_outage_runs(spark, base_dir, now).select(
        F.lit("planned").alias("source"), "duid", "region", _midnight("outage_date").alias("outage_date"),
        _midnight("expected_return").alias("expected_return"), "outage_type")
    past = recent_finished_outages(spark, base_dir, history_end, lookback_days).select(
        F.lit("past").alias("source"), *cols[1:])
    return cur.unionByName(planned).unionByName(past)


def timeline_lanes(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW,
                   history_end: dt.datetime | None = None,
                   lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """The outage timeline laid out in chart lanes, bars cut sixteen days after today."""
    from gridlens.operators.timeline import timeline_lanes as lanes

    now = to_datetime_value(now)
    timeline = materialize(outage_timeline(spark, base_dir, now, history_end, lookback_days))
    return lanes(timeline, now.date())


def offers_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """The energy offer in force at every dispatch interval of every coal unit, with its reason, beside the target."""
    return D.offers_in_force(read_table(spark, base_dir, "dispatch_load"), read_table(spark, base_dir, "day_offers"))


# ---------------------------------------------------------------- SQL statements
# Plain SQL over the raw tables at the default report moment (2025-06-30 10:00);
# tests run it with DuckDB and compare rows with the queries above.

_NOW_SQL = "TIMESTAMP '2025-06-30 10:00:00'"

# current register row per unit, restricted to coal units
CURRENT_UNIT_DETAILS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM unit_registry WHERE effectivedate <= {_NOW_SQL}),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid ORDER BY effectivedate DESC, versionno DESC) AS rn
                       FROM r) WHERE rn = 1)
SELECT duid, regexp_replace(regionid, '1$', '') AS region, stationid,
       regexp_replace(trim(site_name), ' (Power Station|Power Plant)$', '') || ' ' || right(duid, 1) AS name,
       registeredcapacity AS capacity, maxrateofchangedown AS max_ramp_rate
FROM cur WHERE fuel_type = 'Coal'
"""

# fleet units with a reading under 5 MW from midnight a day before the report day up to the report moment
RECENTLY_OFFLINE_UNITS_SQL = f"""
SELECT DISTINCT s.duid FROM unit_scada s
WHERE s.duid IN (SELECT duid FROM ({CURRENT_UNIT_DETAILS_SQL}))
  AND s.settlementdate > TIMESTAMP '2025-06-29 00:00:00' AND s.settlementdate <= {_NOW_SQL}
  AND s.scadavalue < 5 AND NOT isnan(s.scadavalue)
"""

# runs of consecutive readings under 5 MW per fleet unit over the 1,000 days before the report moment
OFFLINE_ISLANDS_SQL = f"""
WITH s AS (SELECT duid, settlementdate, CASE WHEN isnan(scadavalue) THEN NULL ELSE scadavalue END AS v
           FROM unit_scada
           WHERE duid IN (SELECT duid FROM ({CURRENT_UNIT_DETAILS_SQL}))
             AND settlementdate > {_NOW_SQL} - INTERVAL 1000 DAY AND settlementdate <= {_NOW_SQL}),
g AS (SELECT *, coalesce(v < 5, false) AS off,
             sum(CASE WHEN coalesce(v < 5, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY duid ORDER BY settlementdate, v NULLS LAST ROWS UNBOUNDED PRECEDING) AS grp
      FROM s)
SELECT duid, min(settlementdate) AS first_offline, max(settlementdate) AS last_offline, count(*) AS n_rows
FROM g WHERE off GROUP BY duid, grp
"""

# each recently offline unit's latest island, ongoing when it reaches the report hour
LATEST_OUTAGE_STATUS_SQL = f"""
WITH i AS ({OFFLINE_ISLANDS_SQL}),
li AS (SELECT duid, max(first_offline) AS f FROM i WHERE duid IN (SELECT duid FROM ({RECENTLY_OFFLINE_UNITS_SQL}))
       GROUP BY duid)
SELECT i.duid, i.first_offline - INTERVAL 5 MINUTE AS outage_start,
       CASE WHEN date_trunc('hour', i.last_offline) = date_trunc('hour', {_NOW_SQL}) THEN NULL
            ELSE i.last_offline END AS outage_end,
       CASE WHEN date_trunc('hour', i.last_offline) = date_trunc('hour', {_NOW_SQL}) THEN 'ONGOING'
            ELSE 'RETURNING' END AS status
FROM i JOIN li ON li.duid = i.duid AND li.f = i.first_offline
"""

# output at the interval before and the interval after each outage's first offline reading
OUTAGE_BOUNDARY_READINGS_SQL = f"""
WITH o AS ({LATEST_OUTAGE_STATUS_SQL}),
s AS (SELECT duid, settlementdate, max(CASE WHEN isnan(scadavalue) THEN NULL ELSE scadavalue END) AS v,
             count(*) AS n
      FROM unit_scada WHERE settlementdate <= {_NOW_SQL} GROUP BY 1, 2)
SELECT o.duid, o.outage_start, a.v AS mw_5min_prev, b.v AS actual_mw
FROM o JOIN s a ON a.duid = o.duid AND a.settlementdate = o.outage_start
       JOIN s b ON b.duid = o.duid AND b.settlementdate = o.outage_start + INTERVAL 10 MINUTE
"""

# dispatch rows of the binding run: the highest intervention number present at each interval
EFFECTIVE_DISPATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM dispatch_load),
b AS (SELECT settlementdate, max(intervention) AS iv FROM d GROUP BY 1)
SELECT d.* FROM d JOIN b ON b.settlementdate = d.settlementdate AND d.intervention = b.iv
"""

# binding-run dispatch target of each outage unit at its outage start
TARGET_AT_OUTAGE_SQL = f"""
WITH o AS ({LATEST_OUTAGE_STATUS_SQL}), e AS ({EFFECTIVE_DISPATCH_SQL})
SELECT o.duid, o.outage_start, max(CASE WHEN isnan(e.totalcleared) THEN NULL ELSE e.totalcleared END) AS target_mw
FROM o LEFT JOIN e ON e.duid = o.duid AND e.settlementdate = o.outage_start
GROUP BY 1, 2
"""

_TRADING_DAY_SQL = "CAST(o.outage_start - INTERVAL 4 HOUR AS DATE)"

# day offer in force at each outage start: the latest ENERGY offer of its trading day made by then
BID_AT_OUTAGE_SQL = f"""
WITH o AS ({LATEST_OUTAGE_STATUS_SQL}),
b AS (SELECT o.duid, d.offerdate, d.settlementdate, d.rebidexplanation, d.rebid_category,
             row_number() OVER (PARTITION BY o.duid ORDER BY d.offerdate DESC) AS rn
      FROM o JOIN day_offers d ON d.duid = o.duid AND d.bidtype = 'ENERGY'
                              AND d.settlementdate = {_TRADING_DAY_SQL} AND d.offerdate <= o.outage_start)
SELECT o.duid, b.offerdate AS bidofferdate, b.settlementdate AS bidsettlementdate, b.rebidexplanation, b.rebid_category
FROM o LEFT JOIN b ON b.duid = o.duid AND b.rn = 1
"""


def _newest_forecast_sql(day: str, lookback_days: int) -> str:
    """Newest publication per outage unit for forecast day ``day`` within the look-back before the report moment."""
    return f"""
WITH o AS ({LATEST_OUTAGE_STATUS_SQL}),
p AS (SELECT o.duid, a.pasaavailability, a.pasaunitstate, a.latest_offer_datetime,
             row_number() OVER (PARTITION BY o.duid ORDER BY a.publish_datetime DESC, a.latest_offer_datetime DESC,
                                a.pasaavailability ASC) AS rn
      FROM o JOIN pasa_availability a ON a.duid = o.duid AND a.day = {day}
                                    AND a.publish_datetime > {_NOW_SQL} - INTERVAL {lookback_days} DAY
                                    AND a.publish_datetime <= {_NOW_SQL})
"""


# forecast availability and state for each outage's trading day, newest publication of 1,000 days
FORECAST_AT_OUTAGE_SQL = _newest_forecast_sql(_TRADING_DAY_SQL, 1000) + """
SELECT duid, pasaavailability AS os_pasaavail, pasaunitstate AS os_pasaunitstate FROM p WHERE rn = 1
"""

# today's forecast availability and state for each outage unit, newest publication of 12 days
FORECAST_TODAY_SQL = _newest_forecast_sql("DATE '2025-06-30'", 12) + """
SELECT duid, pasaavailability AS latest_pasaavail, pasaunitstate AS latest_pasaunitstate, latest_offer_datetime
FROM p WHERE rn = 1
"""

# first future day the newest forecast shows each ongoing unit available again
EXPECTED_RETURN_SQL = f"""
WITH o AS (SELECT * FROM ({LATEST_OUTAGE_STATUS_SQL}) WHERE status = 'ONGOING'),
a AS (SELECT o.duid, a.day, a.publish_datetime, a.pasaavailability,
             max(a.publish_datetime) OVER (PARTITION BY o.duid, a.day) AS newest
      FROM o JOIN pasa_availability a ON a.duid = o.duid
      WHERE a.publish_datetime > {_NOW_SQL} - INTERVAL 12 DAY AND a.publish_datetime <= {_NOW_SQL}
        AND a.day >= DATE '2025-06-30' AND a.day >= {_TRADING_DAY_SQL}),
pos AS (SELECT *, max(publish_datetime) OVER (PARTITION BY duid) AS top
        FROM a WHERE publish_datetime = newest AND pasaavailability > 0)
SELECT o.duid, min(pos.day) AS expected_return
FROM o LEFT JOIN pos ON pos.duid = o.duid AND pos.publish_datetime = pos.top
GROUP BY o.duid
"""

# forecast unit states mapped to outage types
CLASSIFY_UNIT_STATE_SQL = """
SELECT pasaunitstate,
       CASE WHEN pasaunitstate IN ('OUTAGEUNPLANFORCED', 'OUTAGEUNPLANMAINT', 'DERATINGUNPLANFORCED',
                                   'DERATINGUNPLANMAINT') THEN 'Unplanned'
            WHEN pasaunitstate IN ('OUTAGEPLANBASIC', 'OUTAGEPLANEXTEND', 'DERATINGPLANBASIC', 'DERATINGPLANEXTEND',
                                   'NODERATINGS') THEN 'Planned'
            WHEN pasaunitstate IN ('MOTHBALLED', 'INACTIVERESERVE') THEN 'Unclear'
            WHEN pasaunitstate = 'RETIRED' THEN 'Retired' END AS outage_type,
       count(*) AS n_rows
FROM pasa_availability WHERE pasaunitstate IS NOT NULL GROUP BY 1
"""

# ordered classification rules over each outage's evidence
CLASSIFY_OUTAGE_SQL = f"""
WITH fa AS ({FORECAST_AT_OUTAGE_SQL}), ft AS ({FORECAST_TODAY_SQL}), br AS ({OUTAGE_BOUNDARY_READINGS_SQL}),
tg AS ({TARGET_AT_OUTAGE_SQL}), bd AS ({BID_AT_OUTAGE_SQL}), ud AS ({CURRENT_UNIT_DETAILS_SQL}),
e AS (SELECT fa.duid, fa.os_pasaunitstate AS s, fa.os_pasaavail AS a, ft.latest_pasaunitstate AS ls,
             br.mw_5min_prev AS prev, br.actual_mw AS act, tg.target_mw AS tgt, ud.max_ramp_rate AS ramp,
             bd.bidofferdate AS bid, lower(bd.rebidexplanation) AS why
      FROM fa JOIN ft USING (duid) JOIN br USING (duid) LEFT JOIN tg USING (duid) LEFT JOIN bd USING (duid)
      LEFT JOIN ud USING (duid)),
r AS (SELECT duid,
             CASE WHEN s LIKE '%UNPLAN%' OR s LIKE '%FORCE%' THEN 1
                  WHEN s = 'INACTIVERESERVE' THEN 2
                  WHEN (prev - act) / 5 > ramp THEN 3
                  WHEN a < 5 THEN 4
                  WHEN tgt - act > ramp THEN 5
                  WHEN bid IS NOT NULL AND (why LIKE '%trip%' OR why LIKE '%leak%' OR why LIKE '%fault%'
                                            OR why LIKE '%fail%' OR why LIKE '%unexpect%') THEN 6
                  WHEN bid IS NOT NULL AND (ls LIKE '%UNPLAN%' OR ls LIKE '%FORCE%') THEN 7
                  WHEN bid IS NOT NULL AND ls LIKE '%PLAN%' THEN 8
                  WHEN tgt < 15 THEN 9
                  ELSE 10 END AS rule
      FROM e)
SELECT duid, CASE WHEN rule IN (2, 4, 8, 9) THEN 'Planned' WHEN rule = 10 THEN 'Unclear' ELSE 'Unplanned' END
             AS outage_type, CAST(rule AS INTEGER) AS rule
FROM r
"""

# ongoing classified outages with unit details, newness and expected return
CURRENT_OUTAGES_SQL = f"""
WITH c AS ({CLASSIFY_OUTAGE_SQL}), s AS ({LATEST_OUTAGE_STATUS_SQL}), d AS ({CURRENT_UNIT_DETAILS_SQL}),
x AS ({EXPECTED_RETURN_SQL})
SELECT c.duid, d.name, d.capacity, c.outage_type, CAST(s.outage_start AS DATE) AS outage_date,
       s.outage_start < TIMESTAMP '2025-06-29 10:00:00' AS existing, x.expected_return, d.region
FROM c JOIN s USING (duid) LEFT JOIN d USING (duid) LEFT JOIN x USING (duid)
WHERE s.status = 'ONGOING'
"""

# units back from outage with whole elapsed days out
RETURN_TO_SERVICE_SQL = f"""
WITH s AS ({LATEST_OUTAGE_STATUS_SQL}), d AS ({CURRENT_UNIT_DETAILS_SQL})
SELECT s.duid, d.name, d.capacity, d.region, s.outage_start, s.outage_end,
       CAST(floor(date_diff('second', s.outage_start, s.outage_end) / 86400) AS BIGINT) + 1 AS days_out
FROM s LEFT JOIN d USING (duid) WHERE s.status = 'RETURNING'
"""

# report lines of current outages: days out and days to return as text
OUTAGE_REPORT_ROWS_SQL = f"""
WITH c AS ({CURRENT_OUTAGES_SQL})
SELECT duid, name, outage_type,
       CASE WHEN DATE '2025-06-30' - outage_date = 0 THEN 'New outage'
            ELSE CAST(DATE '2025-06-30' - outage_date AS VARCHAR) END AS days_out,
       CASE WHEN expected_return IS NULL OR expected_return < DATE '2025-06-30'
                 OR (expected_return = DATE '2025-06-30' AND NOT existing) THEN 'Unknown'
            ELSE CAST(expected_return - DATE '2025-06-30' AS VARCHAR) END AS return_text
FROM c
"""

# offline megawatts by type and in total, and counts of ongoing, new and returning units
OUTAGE_TOTALS_SQL = f"""
WITH c AS ({CURRENT_OUTAGES_SQL}), r AS ({RETURN_TO_SERVICE_SQL}),
m AS (SELECT * FROM (VALUES ('Planned'), ('Unplanned'), ('Unclear')) t(measure))
SELECT m.measure, coalesce((SELECT sum(capacity) FROM c WHERE c.outage_type = m.measure), 0.0) AS value FROM m
UNION ALL SELECT 'Total', coalesce((SELECT sum(capacity) FROM c WHERE outage_type IN ('Planned', 'Unplanned', 'Unclear')), 0.0)
UNION ALL SELECT 'ongoing', CAST((SELECT count(*) FROM c) AS DOUBLE)
UNION ALL SELECT 'new', CAST((SELECT count(*) FROM c WHERE NOT existing) AS DOUBLE)
UNION ALL SELECT 'returning', CAST((SELECT count(*) FROM r) AS DOUBLE)
"""

# binding-run dispatch rows of the coal fleet (register as of 2025-06-30 00:00) over the history window
_HISTORY_ROWS_SQL = f"""
SELECT e.duid, e.settlementdate, e.initialmw, e.totalcleared, e.availability
FROM ({EFFECTIVE_DISPATCH_SQL}) e
WHERE e.duid IN (SELECT duid FROM ({CURRENT_UNIT_DETAILS_SQL.replace(_NOW_SQL, "TIMESTAMP '2025-06-30 00:00:00'")}))
  AND e.settlementdate > TIMESTAMP '2025-06-14 00:00:00' AND e.settlementdate <= TIMESTAMP '2025-06-30 00:00:00'
"""

# offline flag per dispatch row: output under 4 MW, or under 20 MW with no availability or target over three rows
FLAG_OFFLINE_SQL = f"""
WITH r AS ({_HISTORY_ROWS_SQL})
SELECT duid, settlementdate, initialmw, totalcleared, availability,
       coalesce(initialmw < 4 OR (initialmw < 20 AND
         CASE WHEN count(*) OVER w = count(availability + totalcleared) OVER w
              THEN sum(availability + totalcleared) OVER w END = 0), false) AS offline
FROM r
WINDOW w AS (PARTITION BY duid ORDER BY settlementdate, initialmw NULLS FIRST, totalcleared NULLS FIRST, availability NULLS FIRST
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

# previous row's target, or the row's own output for a unit's first row
PREVIOUS_TARGET_SQL = f"""
WITH r AS ({_HISTORY_ROWS_SQL})
SELECT duid, settlementdate,
       CASE WHEN row_number() OVER w = 1 THEN initialmw ELSE lag(totalcleared) OVER w END AS prev_target
FROM r WINDOW w AS (PARTITION BY duid ORDER BY settlementdate, initialmw NULLS FIRST, totalcleared NULLS FIRST, availability NULLS FIRST)
"""

# offline dispatch rows collapsed into spells
OUTAGE_SPELLS_SQL = f"""
WITH f AS ({FLAG_OFFLINE_SQL}),
g AS (SELECT *, sum(CASE WHEN offline THEN 0 ELSE 1 END) OVER (PARTITION BY duid ORDER BY settlementdate, initialmw NULLS FIRST, totalcleared NULLS FIRST, availability NULLS FIRST
                                                               ROWS UNBOUNDED PRECEDING) AS grp,
             row_number() OVER (PARTITION BY duid ORDER BY settlementdate, initialmw NULLS FIRST, totalcleared NULLS FIRST, availability NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY duid) AS cnt,
             min(settlementdate) OVER (PARTITION BY duid) AS min_sd,
             max(settlementdate) OVER (PARTITION BY duid) AS max_sd
      FROM f),
s AS (SELECT duid, min(settlementdate) AS outage_from, count(*) AS n, min(rn) AS first_rn, max(rn) AS last_rn,
             any_value(cnt) AS cnt, any_value(min_sd) AS min_sd, any_value(max_sd) AS max_sd
      FROM g WHERE offline GROUP BY duid, grp),
t AS (SELECT *, outage_from + INTERVAL 5 MINUTE * (n - 1) AS outage_to FROM s)
SELECT duid, outage_from, outage_to, n AS length_dis, n / 288.0 AS length_days,
       CAST(year(outage_from - INTERVAL 1 MINUTE) AS INTEGER) AS start_year,
       CAST(year(outage_to - INTERVAL 1 MINUTE) AS INTEGER) AS end_year,
       min_sd, max_sd, cnt AS total_dis, CAST(first_rn = 1 AS INTEGER) AS continuation,
       CAST(last_rn = cnt AS INTEGER) AS unfinished
FROM t
"""

# per-interval ENERGY offers joined to their day offer, with the reason for the offer: the day offer of an
# interval offer is the latest one of its unit and trading day made at or before the interval offer's time
INTERVAL_BIDS_SQL = """
WITH i AS (SELECT * FROM interval_offers WHERE bidtype = 'ENERGY'),
d AS (SELECT DISTINCT * FROM day_offers WHERE bidtype = 'ENERGY'),
o AS (SELECT DISTINCT duid, bidtype, settlementdate, offerdate FROM i),
m AS (SELECT o.*, d.rebidexplanation, d.entrytype, d.rebid_category, d.rebid_event_time, d.rebid_aware_time,
             d.rebid_decision_time,
             row_number() OVER (PARTITION BY o.duid, o.bidtype, o.settlementdate, o.offerdate
                                ORDER BY d.offerdate DESC) AS rn
      FROM o JOIN d ON d.duid = o.duid AND d.bidtype = o.bidtype AND d.settlementdate = o.settlementdate
                   AND d.offerdate <= o.offerdate)
SELECT i.duid, i.interval_datetime, i.offerdate, i.maxavail, i.pasaavailability,
       coalesce(m.rebidexplanation, m.entrytype) AS reason, m.rebid_category, m.rebid_event_time,
       m.rebid_aware_time, m.rebid_decision_time
FROM i JOIN m ON m.duid = i.duid AND m.bidtype = i.bidtype AND m.settlementdate = i.settlementdate
             AND m.offerdate = i.offerdate AND m.rn = 1
"""

# offer values half an hour back, half an hour forward and an hour forward (6 and 12 rows)
BID_CONTEXT_SQL = f"""
WITH b AS ({INTERVAL_BIDS_SQL})
SELECT duid, interval_datetime,
       lag(maxavail, 6) OVER w AS maxavail_hhback, lag(pasaavailability, 6) OVER w AS pasaavail_hhback,
       lag(reason, 6) OVER w AS reason_hhback,
       lead(maxavail, 6) OVER w AS maxavail_hhfwd, lead(pasaavailability, 6) OVER w AS pasaavail_hhfwd,
       lead(reason, 6) OVER w AS reason_hhfwd, lead(offerdate, 6) OVER w AS offertime_hhfwd,
       lead(maxavail, 12) OVER w AS maxavail_1hfwd, lead(pasaavailability, 12) OVER w AS pasaavail_1hfwd,
       lead(reason, 12) OVER w AS reason_1hfwd, lead(offerdate, 12) OVER w AS offertime_1hfwd
FROM b WINDOW w AS (PARTITION BY duid ORDER BY interval_datetime)
"""

# the market-wide newest publication of each forecast day from 14 to 30 June 2025, with its age in days
LATEST_FORECAST_RUN_SQL = """
WITH a AS (SELECT * FROM pasa_availability WHERE day BETWEEN DATE '2025-06-14' AND DATE '2025-06-30'),
n AS (SELECT day, max(publish_datetime) AS p FROM a GROUP BY day)
SELECT a.duid, a.day, a.publish_datetime, a.pasaavailability, a.pasaunitstate,
       CAST(1 + floor(date_diff('hour', date_trunc('hour', a.publish_datetime), CAST(a.day AS TIMESTAMP)) / 24)
            AS BIGINT) AS age
FROM a JOIN n ON n.day = a.day AND n.p = a.publish_datetime
"""

_STATE_TYPE_SQL = CLASSIFY_UNIT_STATE_SQL.split("AS outage_type")[0].split("SELECT pasaunitstate,")[1]

# spells that ended in the 15 days before 30 June 2025, typed from that day's newest forecast state
RECENT_FINISHED_OUTAGES_SQL = f"""
WITH s AS ({OUTAGE_SPELLS_SQL}), d AS ({CURRENT_UNIT_DETAILS_SQL}), f AS ({LATEST_FORECAST_RUN_SQL})
SELECT s.duid, d.region, s.outage_from AS outage_date, s.outage_to AS expected_return,
       {_STATE_TYPE_SQL.replace("pasaunitstate", "f.pasaunitstate")} AS outage_type
FROM s LEFT JOIN d USING (duid)
LEFT JOIN f ON f.duid = s.duid AND f.day = CAST(s.outage_from AS DATE)
WHERE s.outage_to > TIMESTAMP '2025-06-15 00:00:00' AND s.outage_to < TIMESTAMP '2025-06-30 00:00:00'
"""

# newest offered availability per fleet unit for each of the 15 days after 30 June 2025
LATEST_AVAILABILITY_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY duid, day ORDER BY latest_offer_datetime DESC,
                                         publish_datetime DESC, pasaavailability ASC) AS rn
           FROM pasa_availability
           WHERE duid IN (SELECT duid FROM ({CURRENT_UNIT_DETAILS_SQL}))
             AND day BETWEEN DATE '2025-07-01' AND DATE '2025-07-15')
SELECT duid, day, pasaavailability, pasaunitstate FROM a WHERE rn = 1
"""

# consecutive zero-availability forecast days per unit as planned outages
PLANNED_OUTAGE_RUNS_SQL = f"""
WITH l AS ({LATEST_AVAILABILITY_SQL}), d AS ({CURRENT_UNIT_DETAILS_SQL}),
z AS (SELECT duid, day, day - CAST(row_number() OVER (PARTITION BY duid ORDER BY day) AS INTEGER) AS g
      FROM l WHERE pasaavailability = 0)
SELECT z.duid, any_value(d.region) AS region, min(z.day) AS outage_date, max(z.day) AS expected_return,
       'Planned' AS outage_type
FROM z LEFT JOIN d USING (duid) GROUP BY z.duid, z.g
"""

# registered megawatts of fleet units forecast fully unavailable, per day ahead
OFFLINE_CAPACITY_BY_DAY_SQL = f"""
WITH l AS ({LATEST_AVAILABILITY_SQL}), d AS ({CURRENT_UNIT_DETAILS_SQL})
SELECT l.day, coalesce(sum(CASE WHEN l.pasaavailability = 0 THEN d.capacity END), 0.0) AS offline_mw,
       count(CASE WHEN l.pasaavailability = 0 THEN 1 END) AS n_units
FROM l LEFT JOIN d USING (duid) GROUP BY l.day
"""

# current, planned and recently finished outages in one table
OUTAGE_TIMELINE_SQL = f"""
SELECT 'current' AS source, duid, region, CAST(outage_date AS TIMESTAMP) AS outage_date,
       CAST(expected_return AS TIMESTAMP) AS expected_return, outage_type FROM ({CURRENT_OUTAGES_SQL})
UNION ALL
SELECT 'planned', duid, region, CAST(outage_date AS TIMESTAMP), CAST(expected_return AS TIMESTAMP), outage_type
FROM ({PLANNED_OUTAGE_RUNS_SQL})
UNION ALL
SELECT 'past', duid, region, outage_date, expected_return, outage_type FROM ({RECENT_FINISHED_OUTAGES_SQL})
"""

# the evidence row per outage unit, from the seven evidence lookups and the unit details
OUTAGE_DIAGNOSTICS_SQL = f"""
WITH s AS ({LATEST_OUTAGE_STATUS_SQL}), br AS ({OUTAGE_BOUNDARY_READINGS_SQL}), fa AS ({FORECAST_AT_OUTAGE_SQL}),
ft AS ({FORECAST_TODAY_SQL}), tg AS ({TARGET_AT_OUTAGE_SQL}), bd AS ({BID_AT_OUTAGE_SQL}),
x AS ({EXPECTED_RETURN_SQL}), ud AS ({CURRENT_UNIT_DETAILS_SQL})
SELECT br.duid, s.outage_start, s.outage_end, s.status AS current_status, br.mw_5min_prev, br.actual_mw,
       tg.target_mw, ud.max_ramp_rate, ud.capacity AS registeredcapacity, bd.bidofferdate, bd.bidsettlementdate,
       bd.rebidexplanation, bd.rebid_category, fa.os_pasaavail, fa.os_pasaunitstate, ft.latest_pasaavail,
       ft.latest_pasaunitstate, x.expected_return, ft.latest_offer_datetime
FROM br JOIN fa USING (duid) JOIN ft USING (duid) JOIN s USING (duid)
LEFT JOIN tg USING (duid) LEFT JOIN bd USING (duid) LEFT JOIN x USING (duid) LEFT JOIN ud USING (duid)
"""

# the outage timeline in chart lanes, bars cut at 16 July 2025 (sixteen days after the report day)
TIMELINE_LANES_SQL = f"""
WITH t AS ({OUTAGE_TIMELINE_SQL}),
l AS (SELECT *, CASE WHEN expected_return IS NULL THEN NULL
                     ELSE least(CAST(expected_return AS DATE), DATE '2025-07-16') END AS bar_end
      FROM t)
SELECT source, duid, region, outage_date, expected_return, outage_type,
       CAST(count(*) OVER () - row_number() OVER (ORDER BY region NULLS FIRST, duid NULLS FIRST,
            outage_date NULLS FIRST, expected_return NULLS FIRST, outage_type NULLS FIRST, source NULLS FIRST) + 1
            AS INTEGER) AS lane,
       CAST(dense_rank() OVER (ORDER BY duid DESC NULLS LAST) AS INTEGER) AS unit_lane,
       bar_end, CAST(date_diff('day', CAST(outage_date AS DATE), bar_end) AS INTEGER) AS width_days
FROM l
"""

# the latest energy offer that was made and whose trading day had begun, per dispatch interval
OFFERS_IN_FORCE_SQL = f"""
WITH i AS (SELECT duid, settlementdate, max(CASE WHEN isnan(totalcleared) THEN NULL ELSE totalcleared END) AS target_mw
           FROM ({EFFECTIVE_DISPATCH_SQL}) GROUP BY 1, 2),
o AS (SELECT i.duid, i.settlementdate, d.settlementdate AS offer_day, d.offerdate, d.entrytype, d.rebid_category,
             coalesce(d.rebidexplanation, d.entrytype) AS reason,
             row_number() OVER (PARTITION BY i.duid, i.settlementdate ORDER BY d.settlementdate DESC, d.offerdate DESC) AS place
      FROM i JOIN day_offers d ON d.duid = i.duid AND d.bidtype = 'ENERGY' AND d.offerdate <= i.settlementdate
                              AND d.settlementdate <= CAST(i.settlementdate - INTERVAL 4 HOUR AS DATE))
SELECT i.duid, i.settlementdate, i.target_mw, o.offer_day, o.offerdate, o.entrytype, o.rebid_category, o.reason
FROM i LEFT JOIN o ON o.duid = i.duid AND o.settlementdate = i.settlementdate AND o.place = 1
"""
