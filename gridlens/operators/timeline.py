"""Lanes of an outage timeline chart.

A timeline draws one bar per outage, sorted by region, unit and start, with the
first outage at the top.  Lane numbers are global row positions, which a plain
``row_number()`` over an unpartitioned window would compute in a single task.
Instead rows are numbered inside each (region, unit) and shifted by the running
count of the units before it; the running count is a window over the per-unit
count table, one row per unit, so no task ever holds more than one unit's
outages plus that small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# days ahead of today at which open-ended bars are cut
HORIZON_DAYS = 16


def timeline_lanes(outages: DataFrame, today: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Number outages into chart lanes and clip their ends to ``today + horizon_days``.

    ``outages`` needs ``region, duid, outage_date, expected_return`` (timestamps or
    dates).  Output adds:

    * ``lane``: the row's position counted from the bottom, so the first row in
      (region, unit, start) order gets the highest number;
    * ``unit_lane``: one number per unit, highest for the first unit by id;
    * ``bar_end``: the expected return cut at the horizon (a null return stays null);
    * ``width_days``: whole days from start to ``bar_end``.
    """
    order = ["region", "duid", "outage_date", "expected_return", "outage_type", "source"]
    order = [c for c in order if c in outages.columns]
    unit = ["region", "duid"]
    within = outages.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*unit).orderBy(*[F.col(c).asc_nulls_first() for c in order[2:]])))
    counts = within.groupBy(*unit).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *unit,
        (F.sum("_n").over(Window.orderBy(F.col("region").asc_nulls_first(), F.col("duid").asc_nulls_first())
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"))
    units = outages.select("duid").distinct().select(
        "duid", F.dense_rank().over(Window.orderBy(F.col("duid").desc_nulls_last())).alias("unit_lane"))
    horizon = F.date_add(F.lit(today), horizon_days)
    end_day = F.to_date("expected_return")
    bar_end = F.when(end_day.isNull(), F.lit(None).cast("date")).otherwise(F.least(end_day, horizon))
    o = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in unit], "_before", "_total")
    same_unit = (F.col("region").eqNullSafe(F.col("_o_region"))) & (F.col("duid").eqNullSafe(F.col("_o_duid")))
    u = units.select(F.col("duid").alias("_u_duid"), "unit_lane")
    out = (within.join(o, same_unit, "left").join(u, F.col("duid").eqNullSafe(F.col("_u_duid")), "left")
           .withColumn("lane", (F.col("_total") - F.coalesce(F.col("_before"), F.lit(0)) - F.col("_r") + 1).cast("int"))
           .withColumn("bar_end", bar_end)
           .withColumn("width_days", F.datediff("bar_end", F.to_date("outage_date"))))
    return out.select(*outages.columns, "lane", F.col("unit_lane").cast("int"), "bar_end", "width_days")
