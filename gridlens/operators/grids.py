"""Distributed time grids (spines) between per-key bounds.

A grid from a key's first to last time can hold millions of points (years of
5-minute intervals).  Building it as one array per key would put the whole grid
in one row and one task, so the range is cut into fixed-size chunks first: the
chunk list per key is short (one entry per ``chunk_steps`` points), the chunk
rows are spread over the cluster, and each task expands only its own chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import seconds_between


def time_grid(bounds: DataFrame, keys: Sequence[str], start: str, end: str, step_minutes: int,
              out: str = "ts", chunk_steps: int = 288) -> DataFrame:
    """Rows ``(keys..., out)`` for ``start, start + step, ...`` up to ``end`` per key.

    ``bounds`` holds one row per key with ``timestamp_ntz`` columns ``start`` and ``end``.
    """
    step_s = step_minutes * 60
    n_steps = F.floor(seconds_between(F.col(start), F.col(end)) / step_s)
    chunks = (
        bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
        .select(*keys, F.col(start).alias("_g0"), n_steps.alias("_n"))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor(F.col("_n") / chunk_steps).cast("int"))))
        .repartition(*keys, "_chunk")
    )
    first = F.col("_chunk") * chunk_steps
    last = F.least(first + (chunk_steps - 1), F.col("_n").cast("int"))
    steps = chunks.withColumn("_k", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    return steps.select(
        *keys,
        F.timestamp_add("SECOND", F.col("_k") * step_s, F.col("_g0")).alias(out),
    )


def day_grid(bounds: DataFrame, keys: Sequence[str], start: str, end: str, out: str = "day") -> DataFrame:
    """Rows ``(keys..., out)`` for every calendar date from ``start`` to ``end`` per key."""
    return bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        *keys, F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias(out)
    )
