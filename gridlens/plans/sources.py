"""Source queries over the market tables and landed pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.fleet import unit_details
from gridlens.plans.params import OUTAGE_NOW
from gridlens.sources import pages as G
from gridlens.sources.tables import read_market_table as scan
from gridlens.sources.tables import read_table

# days of telemetry the outage scan reads before the report moment
SCAN_DAYS = 30


def read_market_table(spark: SparkSession, base_dir: str, now: dt.datetime = OUTAGE_NOW,
                      days: int = SCAN_DAYS) -> DataFrame:
    """Telemetry of the current coal fleet over the ``days`` before ``now``.

    The fleet comes from the unit register as a DataFrame (a semi join), and the
    date range is pushed into the Parquet scan.
    """
    fleet = unit_details(read_table(spark, base_dir, "unit_registry"), now).select("duid")
    return scan(spark, base_dir, "unit_scada", units=fleet, start=now - dt.timedelta(days=days), end=now)


def extract_file_links(spark: SparkSession, base_dir: str, prefix: str = "https",
                       extension: str = ".xlsx") -> DataFrame:
    """Links to ``extension`` files starting with ``prefix`` in every landed page, in page order."""
    return G.extract_file_links(read_table(spark, base_dir, "pages"), prefix, extension)


# telemetry of the coal fleet (register as of 2025-06-30 10:00) over the thirty days before that moment
READ_MARKET_TABLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM unit_registry WHERE effectivedate <= TIMESTAMP '2025-06-30 10:00:00'),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid ORDER BY effectivedate DESC, versionno DESC) AS rn
                       FROM r) WHERE rn = 1 AND fuel_type = 'Coal')
SELECT settlementdate, duid, scadavalue FROM unit_scada
WHERE duid IN (SELECT duid FROM cur)
  AND settlementdate > TIMESTAMP '2025-05-31 10:00:00' AND settlementdate <= TIMESTAMP '2025-06-30 10:00:00'
"""
