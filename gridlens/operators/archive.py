"""Archive maintenance: set merges, keyed merges and gap detection.

* ``merge_distinct`` -- set union: a revised reading survives as a second row.
* ``merge_by_key``   -- one row per key; the higher-priority source wins, chosen
  by a grouped ``max`` over ``(priority, payload)`` so that a hot key is
  aggregated partially and never sorted as one group.
* ``missing_intervals`` -- the 5-minute grid from each region's first to last
  reading, minus the readings, built chunk-wise (see ``operators.grids``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.grids import time_grid


def merge_distinct(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def merge_by_key(archive: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union, then one row per key with the incoming row preferred over the archived one."""
    payload = [c for c in archive.columns if c not in keys]
    both = archive.select(*keys, F.lit(0).alias("_prio"), *payload).unionByName(
        incoming.select(*keys, F.lit(1).alias("_prio"), *payload))
    top = both.groupBy(*keys).agg(F.max(F.struct("_prio", *payload)).alias("_t"))
    return top.select(*keys, *[F.col(f"_t.{c}").alias(c) for c in payload])


def missing_intervals(region_dispatch: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Grid intervals with no intervention-0 row per region, between its first and last such row."""
    present = region_dispatch.where(F.col("intervention") == 0).select("regionid", "settlementdate").distinct()
    return missing_times(present, "regionid", "settlementdate", step_minutes)


def missing_times(readings: DataFrame, key: str, time_col: str, step_minutes: int) -> DataFrame:
    """``key, time_col`` of every step between each key's first and last reading that has no reading."""
    bounds = readings.groupBy(key).agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi"))
    grid = time_grid(bounds, [key], "lo", "hi", step_minutes, out=time_col)
    return grid.join(readings, [key, time_col], "left_anti")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows without any null column."""
    return df.na.drop(how="any")


def complete_batches(df: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Keep only the batches (rows sharing ``batch_cols``) in which no row has a null column.

    Used where a partial table is worse than none, such as a quote table with a
    missing quote.  The test is a per-batch aggregate joined back (a semi join),
    so each batch is judged in parallel.
    """
    cols = [c for c in df.columns if c not in batch_cols]
    any_null = F.max(F.greatest(F.lit(0), *[F.col(c).isNull().cast("int") for c in cols]))
    bad = df.groupBy(*batch_cols).agg(any_null.alias("_bad")).where(F.col("_bad") == 1)
    return df.join(bad.select(*batch_cols), list(batch_cols), "left_anti").select(*df.columns)
