"""Jobs: read sources, write their tables, and return their headline result.

Every job writes under ``root`` (default: the session's work folder, i.e. the
cluster's shared ``spark.checkpoint.dir``).  Intermediate results that several
outputs share are written once and read back, which cuts the lineage: a lost
executor recomputes from the written table, not from the raw facts.  Report
tables are keyed by report date and replaced with dynamic partition overwrite,
so rerunning a job, or restarting a stopped one, gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import interval_day, to_date_value, to_datetime_value, ts_lit
from gridlens.functions.numeric import no_nan
from gridlens.operators import archive as A
from gridlens.operators import buildout as B
from gridlens.operators import day_shapes as D
from gridlens.operators import flexibility as X
from gridlens.operators import notices as N
from gridlens.operators import outages as O
from gridlens.operators import retail as R
from gridlens.operators.report import order_notices, order_outages, order_regions
from gridlens.plans import buildout as buildout_plans
from gridlens.plans import flexibility as flexibility_plans
from gridlens.plans import notices as notice_plans
from gridlens.plans import outages as outage_plans
from gridlens.plans import prices as price_plans
from gridlens.plans import retail as retail_plans
from gridlens.plans.buildout import INSTALLS_CUTOFF, RATES_FROM, RATES_TO
from gridlens.plans.params import HISTORY_END, HISTORY_LOOKBACK_DAYS, OUTAGE_NOW, PRICE_AS_OF
from gridlens.session import materialize, source_root
from gridlens.sources.sinks import finish_replacement, path_exists, publish, replace_partitions
from gridlens.sources.files import read_price_feed, trading_rows, write_plan_collection
from gridlens.sources.tables import read_table

ONE_DAY = dt.timedelta(days=1)


def _root(spark: SparkSession, root: str | None, base_dir: str) -> str:
    return (root or source_root(spark, base_dir)).rstrip("/")


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ prices


def missing_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute intervals absent from the dispatch records between each region's first and last reading."""
    return A.missing_intervals(read_table(spark, base_dir, "region_dispatch"))


def fold_into_archive(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str],
                      time_col: str) -> DataFrame:
    """Fold ``incoming`` into the archive at ``path``: one row per key, the incoming row winning.

    The archive is partitioned by the month of ``time_col``; only the months the
    new rows touch are read, merged and rewritten (staged first, then swapped in
    with dynamic partition overwrite), so a rerun with the same rows leaves the
    archive unchanged and a stopped run can simply be run again.
    """
    cols = incoming.columns
    incoming = incoming.withColumn("month", F.date_format(time_col, "yyyy-MM"))
    # The first load folds into an empty archive, so repeats within one feed go as well.
    existing = incoming.limit(0)
    finish_replacement(spark, path, "month")
    if path_exists(spark, path):
        touched = incoming.select("month").distinct()
        existing = spark.read.parquet(path).join(touched, "month", "left_semi").select(*cols, "month")
    replace_partitions(spark, A.merge_by_key(existing, incoming, keys), path, "month")
    return spark.read.parquet(path).select(*cols)


def merge_price_archive(spark: SparkSession, series: DataFrame, path: str) -> DataFrame:
    """Fold the clean series into the archive at ``path`` by (settlementdate, region); newest wins."""
    return fold_into_archive(spark, series.select("settlementdate", "region", "price", "demand"), path,
                             ["settlementdate", "region"], "settlementdate")


def fold_price_feed(spark: SparkSession, feed_path: str, archive_path: str) -> DataFrame:
    """Fold a positional three-column price feed into its archive, one row per time, the feed winning.

    Rows whose time does not parse are left out rather than archived under a null key.
    """
    feed = read_price_feed(spark, feed_path).where(F.col("datestamp").isNotNull())
    return fold_into_archive(spark, feed, archive_path, ["datestamp"], "datestamp")


def fold_trading_rows(spark: SparkSession, rows: DataFrame, archive_path: str) -> DataFrame:
    """Fold rows of daily trading files (file date, time of day, price, demand) into their archive.

    Each row's time is the file date plus its time of day, early hours on the next
    day; one row per time is kept, the incoming one winning.
    """
    stamped = trading_rows(rows).where(F.col("datestamp").isNotNull()).select("datestamp", "price", "demand")
    return fold_into_archive(spark, stamped, archive_path, ["datestamp"], "datestamp")


def _price_job(spark: SparkSession, base_dir: str, as_of: dt.date, root: str) -> dict[str, DataFrame]:
    report_date = as_of - ONE_DAY
    archive = merge_price_archive(spark, price_plans.load_series(spark, base_dir), f"{root}/price_archive")
    out = {"price_archive": publish(archive, root, "price_archive", report_date)}
    out["missing_intervals"] = publish(missing_intervals(spark, base_dir), root, "missing_intervals", report_date)
    out["price_summary"] = publish(price_plans.summary_from_series(spark, out["price_archive"], as_of), root,
                                   "price_summary", report_date)
    return out


def daily_price_report(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF,
                       root: str | None = None) -> DataFrame:
    """The daily price job: merge dispatch into the archive, check gaps, summarise, publish.

    Publishes ``price_archive``, ``missing_intervals`` and ``price_summary`` for
    the report date (the day before ``as_of``) and returns the summary.
    """
    return _price_job(spark, base_dir, to_date_value(as_of), _root(spark, root, base_dir))["price_summary"]


def west_north_price_report(spark: SparkSession, west: DataFrame, north: DataFrame, root: str,
                            as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Period prices, peak demand and missing half hours of the western and northern markets.

    Both feeds have ``datestamp, price, demand``.  The northern feed arrives late, so its periods are counted from the
    date of its last reading.  Publishes the missing half hours and the summary for the report date (the day before
    ``as_of``) and returns the summary.  A market without readings gives no rows.
    """
    as_of, report_date = to_date_value(as_of), to_date_value(as_of) - ONE_DAY
    last = north.agg(F.to_date(F.max("datestamp"))).first()[0]
    markets = [("WEST", west, as_of, True)] + ([("NORTH", north, last, False)] if last else [])
    parts = [price_plans.half_hourly_summary(spark, feed, market, day, equal) for market, feed, day, equal in markets]
    readings = [feed.select(F.lit(market).alias("market"), F.lit(day).alias("as_of"), "datestamp") for market, feed, day, _ in markets]
    readings = functools.reduce(DataFrame.unionByName, readings).distinct()
    gaps = publish(A.missing_times(readings, "market", "datestamp", 30), root, "west_north_gaps", report_date)
    counts = readings.select("market", "as_of").distinct().join(gaps.groupBy("market").count(), "market", "left").select(
        "market", F.lit("gaps").alias("measure"), "as_of", F.coalesce("count", F.lit(0)).cast("double").alias("value"))
    return publish(functools.reduce(DataFrame.unionByName, [*parts, counts]), root, "west_north_price_report", report_date)


# ------------------------------------------------------------------ outages


def _outage_job(spark: SparkSession, base_dir: str, now: dt.datetime, root: str) -> dict[str, DataFrame]:
    day = now.date()
    o = outage_plans.build(spark, base_dir, now)
    # the per-unit status drives every lookup: write it once and read it back
    status = publish(o.status, root, "outage_status", day)
    pasa = read_table(spark, base_dir, "pasa_availability")
    scada = read_table(spark, base_dir, "unit_scada")
    dispatch = read_table(spark, base_dir, "dispatch_load").where(F.col("settlementdate") <= ts_lit(now))
    o.status = status
    o.expected_return = O.expected_return(status, pasa, now, day)
    o.readings = O.boundary_readings(status, scada, now)
    o.target = O.target_at_start(status, dispatch)
    o.bid = O.bid_at_start(status, read_table(spark, base_dir, "day_offers"))
    o.at_outage = O.forecast_on_trading_day(status, pasa, now)
    o.today_forecast = O.forecast_for_today(status, pasa, now, day)
    evidence = publish(o.evidence(), root, "outage_evidence", day)
    ret = evidence.select("duid", "expected_return")
    out = {"outage_evidence": evidence}
    current = out["current_outages"] = publish(
        order_outages(O.current_outages(status, O.classify(evidence), ret, o.details, now)), root, "current_outages",
        day)
    returning = out["return_to_service"] = publish(O.return_to_service(status, o.details), root,
                                                   "return_to_service", day)
    out["outage_report_rows"] = publish(O.report_rows(current, day), root, "outage_report_rows", day)
    out["outage_totals"] = publish(O.totals(current, returning), root, "outage_totals", day)
    return out


def current_outage_report(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW,
                          root: str | None = None) -> DataFrame:
    """The outage job: detect, gather evidence, classify, write report rows, totals and returning units.

    Publishes the evidence rows, ``current_outages``, ``outage_report_rows``,
    ``outage_totals`` and ``return_to_service`` for the report day; returns the
    current outages.
    """
    return _outage_job(spark, base_dir, to_datetime_value(now), _root(spark, root, base_dir))["current_outages"]


def outage_history(spark: SparkSession, base_dir: str, end: dt.datetime = HISTORY_END,
                   lookback_days: int = HISTORY_LOOKBACK_DAYS) -> DataFrame:
    """Past outage spells with bid context at their first interval and that day's forecast (39 columns)."""
    from gridlens.operators import dispatch as D
    from gridlens.operators.fleet import unit_details

    end = to_datetime_value(end)
    start = end - dt.timedelta(days=lookback_days + 1)
    registry = read_table(spark, base_dir, "unit_registry")
    fleet = unit_details(registry, end)
    rows = materialize(D.window_rows(read_table(spark, base_dir, "dispatch_load"), fleet, start, end))
    spells = materialize(D.outage_spells(D.flag_offline(rows)))
    first = spells.select("duid", F.col("outage_from").alias("settlementdate"))
    # Revised rows can share an interval: the largest value of each measure counts, so that a spell stays one row.
    key = ["duid", "settlementdate"]
    single = rows.groupBy(*key).agg(*[F.max(no_nan(m)).alias(m) for m in ("initialmw", "totalcleared", "availability")])
    at_first = single.join(first, key, "left_semi")
    prev = D.previous_target(single).join(first, key, "left_semi")
    bids = materialize(D.interval_bids(read_table(spark, base_dir, "interval_offers"),
                                       read_table(spark, base_dir, "day_offers")).where(
        (F.col("interval_datetime") > ts_lit(start - ONE_DAY)) & (F.col("interval_datetime") <= ts_lit(end + ONE_DAY))))
    context = D.bid_context(bids).join(bids.select("duid", "interval_datetime", "maxavail", "pasaavailability",
                                                   "offerdate", "reason", "rebid_category", "rebid_event_time",
                                                   "rebid_aware_time", "rebid_decision_time"),
                                       ["duid", "interval_datetime"])
    pasa = read_table(spark, base_dir, "pasa_availability")
    days = spells.select(F.to_date("outage_from").alias("day")).distinct()
    forecast = D.latest_forecast_run(pasa.join(days, "day", "left_semi"))
    current = fleet.select("duid", "stationid", F.col("region").alias("regionid"))
    j = (spells.join(current, "duid", "left")
         .join(at_first.select("duid", F.col("settlementdate").alias("outage_from"), "initialmw"), ["duid", "outage_from"], "left")
         .join(prev.select("duid", F.col("settlementdate").alias("outage_from"), F.col("prev_target").alias("targetmw")),
               ["duid", "outage_from"], "left")
         .join(context.withColumnRenamed("interval_datetime", "outage_from"), ["duid", "outage_from"], "left")
         .withColumn("_day", F.to_date("outage_from"))
         .join(forecast.select("duid", F.col("day").alias("_day"), F.col("pasaavailability").alias("mtpasa_avail"),
                               "pasaunitstate", F.col("age").alias("mtpasa_age"),
                               F.col("publish_datetime").alias("mtpasa_offerdate")),
               ["duid", "_day"], "left")
         .drop("_day"))
    return j.select(
        "duid", "stationid", "regionid", "outage_from", "outage_to", "start_year", "end_year", "length_dis",
        "length_days", "initialmw", "targetmw", "maxavail", "pasaavailability", "offerdate", "reason",
        "rebid_category", "rebid_event_time", "rebid_aware_time", "rebid_decision_time",
        "maxavail_hhback", "pasaavail_hhback", "reason_hhback", "maxavail_hhfwd", "pasaavail_hhfwd", "reason_hhfwd",
        "maxavail_1hfwd", "pasaavail_1hfwd", "reason_1hfwd", "offertime_hhfwd", "offertime_1hfwd",
        "mtpasa_avail", "pasaunitstate", "mtpasa_age", "mtpasa_offerdate", "min_sd", "max_sd", "total_dis",
        "continuation", "unfinished")


# ------------------------------------------------------------------ notices


def lor_notice_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Select actual reserve notices, save them ordered by time and region, and write quarterly counts."""
    root = _root(spark, root, base_dir)
    actual = N.actual_notices(read_table(spark, base_dir, "market_notices"))
    order_notices(actual).write.mode("overwrite").parquet(f"{root}/lor_notices")
    saved = spark.read.parquet(f"{root}/lor_notices")
    counts = N.quarterly_counts(saved)
    counts.write.mode("overwrite").parquet(f"{root}/lor_quarterly_counts")
    return spark.read.parquet(f"{root}/lor_quarterly_counts")


def notice_tag_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge notice batches as a set union, drop incomplete rows, tag and write the tag table as Parquet.

    An existing tag table is treated as an earlier batch, so rerunning with the
    same notices leaves it unchanged.
    """
    root = _root(spark, root, base_dir)
    path = f"{root}/notice_tags"
    incoming = read_table(spark, base_dir, "market_notices")
    cols = incoming.columns
    tagged = N.tag_table(incoming)
    if path_exists(spark, path):
        tagged = tagged.join(spark.read.parquet(path).select(*cols), cols, "left_anti")
    # Only new rows are appended, so a run that stops halfway loses no earlier batch.
    tagged.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def notice_browser(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write every notice under each topic it concerns, one folder per topic, and return the table."""
    path = f"{_root(spark, root, base_dir)}/notice_browser"
    topics = N.notice_topics(read_table(spark, base_dir, "market_notices"))
    topics.write.mode("overwrite").partitionBy("topic").parquet(path)
    return spark.read.schema(topics.schema).parquet(path).select(*topics.columns)


# ------------------------------------------------------------------ flexibility and build-out


def unit_flexibility_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Compute ramps and hourly and monthly output, write them, and return the per-unit ramp profile."""
    root = _root(spark, root, base_dir)
    readings = X.daily_readings(read_table(spark, base_dir, "unit_scada"))
    ramps = _written(spark, X.ramp_rates(readings), f"{root}/flexibility/ramp_rates")
    # monthly means roll up from the hourly table, so the telemetry is aggregated twice, not three times
    hourly_rows = _written(spark, X.hourly_output(readings, with_rows=True), f"{root}/flexibility/hourly_rows")
    hourly = hourly_rows.drop("n_rows")
    hourly.write.mode("overwrite").parquet(f"{root}/flexibility/resample_output")
    seasonal = _written(spark, X.seasonal_change(X.monthly_mean_from_hourly(hourly_rows)),
                        f"{root}/flexibility/seasonal_change")
    X.hourly_change(hourly, seasonal).write.mode("overwrite").parquet(f"{root}/flexibility/hourly_change")
    return X.ramp_profile(ramps)


def daily_pattern_change(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write each coal unit's mean half-hourly output per month, and return how often its days had each typical shape."""
    root = _root(spark, root, base_dir)
    fleet = outage_plans.current_unit_details(spark, base_dir).select("duid")
    readings = X.daily_readings(read_table(spark, base_dir, "unit_scada").join(fleet, "duid", "left_semi"), interval_day("settlementdate"))
    half_hours = materialize(D.half_hour_output(readings))
    D.monthly_half_hours(half_hours).write.mode("overwrite").parquet(f"{root}/flexibility/half_hourly_output")
    return D.shape_shares(D.day_profiles(half_hours))


def export_unit_history(spark: SparkSession, base_dir: str, since: dt.date = dt.date(2000, 1, 1),
                        root: str | None = None) -> DataFrame:
    """Write each unit's readings since ``since`` to its own folder in one pass, and return them.

    The rows are rebalanced on the unit before the write: adaptive execution
    packs small units together and splits a unit with a large share of the rows
    over several tasks, so every folder gets a few files of the advisory
    partition size instead of one tiny file per unit and day.
    """
    root = _root(spark, root, base_dir)
    path = f"{root}/unit_history"
    rows = read_table(spark, base_dir, "unit_scada").where(F.col("settlementdate") >= F.lit(since).cast("timestamp_ntz"))
    rows.hint("rebalance", "duid").write.mode("overwrite").partitionBy("duid").parquet(path)
    return spark.read.schema("settlementdate timestamp_ntz, scadavalue double, duid string").parquet(path).select(
        "duid", "settlementdate", "scadavalue")


def buildout_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keep operating solar and wind, write installs by period and annual capacity, return build-out rates."""
    root = _root(spark, root, base_dir)
    operating = _written(spark, B.operating_projects(read_table(spark, base_dir, "generation_projects")),
                         f"{root}/buildout/operating_projects")
    B.installs_by_period(operating, INSTALLS_CUTOFF).write.mode("overwrite").parquet(f"{root}/buildout/installs_by_period")
    B.annual_capacity(operating).write.mode("overwrite").parquet(f"{root}/buildout/annual_capacity")
    return B.buildout_rates(operating, RATES_FROM, RATES_TO)


ROOFTOP_CUTOFFS = (dt.date(2022, 5, 1), dt.date(2022, 9, 1))


def rooftop_solar_report(spark: SparkSession, base_dir: str, upto: dt.date = RATES_TO, root: str | None = None) -> DataFrame:
    """Write the yearly megawatts of three technologies and return rooftop solar's figures per period."""
    projects = read_table(spark, base_dir, "generation_projects")
    systems = B.rooftop_systems(projects, upto)
    B.yearly_megawatts(systems, B.operating_projects(projects)).write.mode("overwrite").parquet(
        f"{_root(spark, root, base_dir)}/buildout/yearly_megawatts")
    return B.rooftop_periods(systems, ROOFTOP_CUTOFFS, upto)


def plan_comparison_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Collect landed plans, write the plan collection as JSON, and compare simple plans with the benchmark."""
    root = _root(spark, root, base_dir)
    plans = _written(spark, R.residential_electricity(read_table(spark, base_dir, "plan_responses")), f"{root}/retail/plans")
    write_plan_collection(R.plan_outlines(plans), f"{root}/retail/plan_outlines")
    dmo = read_table(spark, base_dir, "dmo_prices")
    bench = R.benchmark_prices(dmo)
    zoned = R.assign_zone(R.plan_outlines(plans), dmo)
    bills = _written(spark, R.estimate_bills(R.simple_tariff_plans(plans), zoned, bench), f"{root}/retail/bills")
    R.above_benchmark(bills).write.mode("overwrite").parquet(f"{root}/retail/plans_above_benchmark")
    return bills


# ------------------------------------------------------------------ entry point

PRICE_TABLES = ("price_summary", "price_archive", "missing_intervals")
OUTAGE_TABLES = ("current_outages", "outage_report_rows", "outage_totals", "return_to_service", "outage_timeline")


def daily_run(spark: SparkSession, base_dir: str, reports: tuple[str, ...] = ("prices", "outages"),
              as_of: dt.date = PRICE_AS_OF, now: dt.datetime = OUTAGE_NOW, root: str | None = None) -> DataFrame:
    """Run the price report, the outage report or both, and list the tables written with their row counts."""
    root = _root(spark, root, base_dir)
    tables: dict[str, DataFrame] = {}
    if "prices" in reports:
        tables.update(_price_job(spark, base_dir, to_date_value(as_of), root))
    if "outages" in reports:
        now = to_datetime_value(now)
        tables.update(_outage_job(spark, base_dir, now, root))
        timeline = outage_plans.outage_timeline(spark, base_dir, now, current=tables["current_outages"])
        tables["outage_timeline"] = publish(timeline, root, "outage_timeline", now.date())
    names = [n for n in (*PRICE_TABLES, *OUTAGE_TABLES) if n in tables]
    # one count per written table: a handful of scalars reach the driver
    rows = [(n, tables[n].count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, n_rows long")


def write_report_tables(spark: SparkSession, base_dir: str, as_of: dt.date = PRICE_AS_OF,
                        now: dt.datetime = OUTAGE_NOW, root: str | None = None) -> DataFrame:
    """Publish the five headline report tables (price summary, daily prices, gaps, current outages, totals)."""
    as_of, now = to_date_value(as_of), to_datetime_value(now)
    root = _root(spark, root, base_dir)
    day = as_of - ONE_DAY
    # one detection of the current outages feeds both outage tables
    report = outage_plans.build(spark, base_dir, now)
    current = materialize(order_outages(outage_plans.report_current(report, now)))
    tables = {
        "price_summary": order_regions(price_plans.summary_from_series(
            spark, price_plans.load_series(spark, base_dir), as_of), ["measure"]),
        "daily_prices": price_plans.daily_prices(spark, base_dir, as_of),
        "missing_intervals": missing_intervals(spark, base_dir),
        "current_outages": current,
        "outage_totals": O.totals(current, O.return_to_service(report.status, report.details)),
    }
    rows = [(name, publish(df, root, name, day).count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, n_rows long")


# SQL statement of missing_intervals: 5-minute grid points between each region's first and last
# non-intervention reading that have no such reading
MISSING_INTERVALS_SQL = """
WITH r AS (SELECT DISTINCT regionid, settlementdate FROM region_dispatch WHERE intervention = 0),
b AS (SELECT regionid, min(settlementdate) AS lo, max(settlementdate) AS hi FROM r GROUP BY 1),
g AS (SELECT regionid, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS settlementdate FROM b)
SELECT g.regionid, g.settlementdate FROM g ANTI JOIN r USING (regionid, settlementdate)
"""


# ---------------------------------------------------------------- SQL statements of the jobs' results
# Each job returns the rows of one query and writes others; its result is stated by that query's SQL.

DAILY_PRICE_REPORT_SQL = price_plans.PRICE_SUMMARY_SQL
CURRENT_OUTAGE_REPORT_SQL = outage_plans.CURRENT_OUTAGES_SQL
LOR_NOTICE_REPORT_SQL = notice_plans.QUARTERLY_NOTICE_COUNTS_SQL
UNIT_FLEXIBILITY_REPORT_SQL = flexibility_plans.UNIT_RAMP_PROFILE_SQL
BUILDOUT_REPORT_SQL = buildout_plans.BUILDOUT_RATES_SQL
PLAN_COMPARISON_REPORT_SQL = retail_plans.ESTIMATE_ANNUAL_BILL_SQL

# every telemetry row since 2000, repeats kept
EXPORT_UNIT_HISTORY_SQL = """
SELECT duid, settlementdate, scadavalue FROM unit_scada WHERE settlementdate >= TIMESTAMP '2000-01-01 00:00:00'
"""

# distinct complete notices with their four tags
NOTICE_TAG_TABLE_SQL = f"""
WITH n AS (SELECT DISTINCT * FROM market_notices
           WHERE noticeid IS NOT NULL AND effectivedate IS NOT NULL AND typeid IS NOT NULL
             AND externalreference IS NOT NULL AND reason IS NOT NULL)
SELECT n.noticeid, n.effectivedate, n.typeid, n.externalreference, n.reason, t.action, t.level, d.direction_tag,
       r.region_tag
FROM n JOIN ({notice_plans.TAG_LOR_SQL}) t USING (noticeid) JOIN ({notice_plans.TAG_DIRECTION_SQL}) d USING (noticeid)
JOIN ({notice_plans.TAG_REGION_SQL}) r USING (noticeid)
"""

# the tables of a daily run with both reports and their row counts
DAILY_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})" for name, sql in (
        ("price_summary", price_plans.PRICE_SUMMARY_SQL), ("price_archive", price_plans.PRICE_SERIES_SQL),
        ("missing_intervals", MISSING_INTERVALS_SQL), ("current_outages", outage_plans.CURRENT_OUTAGES_SQL),
        ("outage_report_rows", outage_plans.OUTAGE_REPORT_ROWS_SQL),
        ("outage_totals", outage_plans.OUTAGE_TOTALS_SQL), ("return_to_service", outage_plans.RETURN_TO_SERVICE_SQL),
        ("outage_timeline", outage_plans.OUTAGE_TIMELINE_SQL)))

# the five headline report tables and their row counts
WRITE_REPORT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})" for name, sql in (
        ("price_summary", price_plans.PRICE_SUMMARY_SQL), ("daily_prices", price_plans.DAILY_PRICES_SQL),
        ("missing_intervals", MISSING_INTERVALS_SQL), ("current_outages", outage_plans.CURRENT_OUTAGES_SQL),
        ("outage_totals", outage_plans.OUTAGE_TOTALS_SQL)))
