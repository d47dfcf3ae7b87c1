"""Explicit schemas for the market tables and a reader that applies them.

Every table is read with a fixed ``StructType`` so that a changed or partial
file fails loudly instead of silently re-typing columns, and so that Parquet
column pruning and predicate pushdown work from the first operator on.
Timestamps are zone-less (``timestamp_ntz``) and label the *end* of an interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_DT = T.DateType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # metered unit output (MW) per interval
    "unit_scada": _schema(("settlementdate", _TS), ("duid", _S), ("scadavalue", _D)),
    # dispatch results per unit and run
    "dispatch_load": _schema(
        ("settlementdate", _TS), ("duid", _S), ("intervention", _L),
        ("initialmw", _D), ("totalcleared", _D), ("availability", _D),
    ),
    # regional price and demand per interval and run
    "region_dispatch": _schema(
        ("settlementdate", _TS), ("regionid", _S), ("intervention", _L), ("rrp", _D), ("totaldemand", _D),
    ),
    # which run was binding for each interval
    "dispatch_cases": _schema(("settlementdate", _TS), ("intervention", _L)),
    # versioned unit details
    "unit_registry": _schema(
        ("duid", _S), ("effectivedate", _TS), ("versionno", _L), ("stationid", _S), ("regionid", _S),
        ("site_name", _S), ("fuel_type", _S), ("registeredcapacity", _D), ("maxrateofchangedown", _L),
    ),
    # daily bids and rebids
    "day_offers": _schema(
        ("duid", _S), ("bidtype", _S), ("settlementdate", _DT), ("offerdate", _TS), ("entrytype", _S),
        ("rebidexplanation", _S), ("rebid_category", _S), ("rebid_event_time", _S),
        ("rebid_aware_time", _S), ("rebid_decision_time", _S),
    ),
    # per-interval offer in force for each trading day
    "interval_offers": _schema(
        ("duid", _S), ("bidtype", _S), ("settlementdate", _DT), ("offerdate", _TS),
        ("interval_datetime", _TS), ("maxavail", _D), ("pasaavailability", _D),
    ),
    # medium-term availability forecasts, republished daily
    "pasa_availability": _schema(
        ("duid", _S), ("day", _DT), ("publish_datetime", _TS), ("latest_offer_datetime", _TS),
        ("pasaavailability", _L), ("pasaunitstate", _S),
    ),
    # market notices: headline (externalreference) and body (reason)
    "market_notices": _schema(
        ("noticeid", _L), ("effectivedate", _TS), ("typeid", _S), ("externalreference", _S), ("reason", _S),
    ),
    # landed retail-plan API pages
    "plan_responses": _schema(
        ("response_id", _L), ("retailer", _S), ("page", _L), ("status", _L), ("fetched_at", _TS), ("body", _S),
    ),
    # benchmark retail offer per distribution zone, money and usage as text
    "dmo_prices": _schema(
        ("distribution_zone", _S), ("controlled_load", _B), ("dmo_price", _S), ("dmo_kw", _S),
        ("cl_kw", _S), ("cl1_usage", _S), ("cl2_usage", _S),
    ),
    # register snapshot of generation projects
    "generation_projects": _schema(
        ("project_id", _L), ("project_name", _S), ("status", _S), ("technology", _S), ("regionid", _S),
        ("capacity_mw", _D), ("solar_panels", _L), ("wind_turbines", _L), ("start_date", _DT),
        ("snapshot_date", _DT),
    ),
    # generator registers as published, one workbook per row
    "workbooks": _schema(("workbook_id", _L), ("file_name", _S), ("content", T.BinaryType())),
    # raw web pages
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read market table ``name`` from ``base_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_market_table(spark: SparkSession, base_dir: str, name: str, units=None, start=None, end=None,
                      time_col: str = "settlementdate", unit_col: str = "duid") -> DataFrame:
    """Scan market table ``name`` restricted to some units and a time range ``(start, end]``.

    ``units`` is either a Python list (pushed into the Parquet scan as an ``IN``
    filter, so row groups without those units are skipped) or a DataFrame with a
    ``unit_col`` column (a semi join; adaptive execution broadcasts it when its
    measured size is small).  ``start`` and ``end`` bound ``time_col`` and are
    pushed to the scan either way.
    """
    from gridlens.functions.calendar import ts_lit

    df = read_table(spark, base_dir, name)
    if start is not None:
        df = df.where(F.col(time_col) > ts_lit(start))
    if end is not None:
        df = df.where(F.col(time_col) <= ts_lit(end))
    if units is None:
        return df
    if isinstance(units, DataFrame):
        return df.join(units.select(unit_col).distinct(), unit_col, "left_semi").select(*df.columns)
    return df.where(F.col(unit_col).isin(list(units)))
