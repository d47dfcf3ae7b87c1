"""Seven-day outlook: scheduled demand and reserve per region and day, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# outlook measures shown, and their output columns
OUTLOOK_MEASURES = {"Scheduled Demand": "scheduled_demand", "Scheduled Reserve": "scheduled_reserve"}


def reserve_outlook(outlook: DataFrame) -> DataFrame:
    """First published demand and reserve per region and calendar day.

    ``outlook`` holds long rows ``(run_datetime, calendar_date, regionid, datatype,
    datavalue)``.  For each region, day and measure the value of the earliest run
    is kept (``min_by``; ties broken by the smaller value so the result does not
    depend on row order), then the two measures are pivoted into columns.  The
    pivot values are listed, so Spark plans a single aggregation with no extra
    pass to discover them.  ``day_label`` is the chart label, e.g. ``6-Dec-24``.
    """
    kept = outlook.where(F.col("datatype").isin(*OUTLOOK_MEASURES))
    first = kept.groupBy("regionid", "calendar_date", "datatype").agg(
        F.min_by("datavalue", F.struct("run_datetime", "datavalue")).alias("value"))
    wide = first.groupBy("regionid", "calendar_date").pivot("datatype", list(OUTLOOK_MEASURES)).agg(
        F.first("value"))
    for src, dst in OUTLOOK_MEASURES.items():
        wide = wide.withColumnRenamed(src, dst)
    return wide.select(
        "regionid", F.col("calendar_date").alias("day"),
        F.date_format("calendar_date", "d-MMM-yy").alias("day_label"),
        *[F.col(c).cast("double").alias(c) for c in OUTLOOK_MEASURES.values()])
