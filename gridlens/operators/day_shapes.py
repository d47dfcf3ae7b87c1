"""Typical shapes of a unit's generation over the day, and how often each occurs.

Half-hour means reduce the telemetry to one profile per unit and day.  The profiles are grouped by k-means: a few hundred
representative profiles, weighted by the days they stand for, give starting shapes, which passes over all profiles then
settle.  Sums are taken over whole numbers and random choices follow from hashes, so a rerun gives the same shapes
whatever the partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import minus_minutes
from gridlens.session import materialize

SLOTS = 48
#: Sums over profiles and over squared distances count in whole billionths.
UNITS = 10**9
#: Shapes are settled once no value of theirs is further than this from the mean of their days.
SETTLED = 0.0005


def half_hour_output(readings: DataFrame) -> DataFrame:
    """``duid, day, slot, mw_sum, n_readings`` of every half hour with a reading; ``slot`` counts from 0 at midnight.

    ``readings`` hold one row per unit and time.  A reading belongs to the half hour in which its five minutes begin.
    Readings that are null, infinite or above a billion megawatts are left out.  If ``readings`` have a ``day``, it is that of
    the half hour, and a unit's day that lies in one task stays there.
    """
    start = minus_minutes("settlementdate", 5)
    day = F.col("day") if "day" in readings.columns else F.to_date(start)
    slot = F.hour(start) * 2 + (F.minute(start) >= 30).cast("int")
    return readings.select("duid", day.alias("day"), slot.alias("slot"), F.col("scadavalue").try_cast("decimal(18,9)").alias("mw")).where(
        F.col("mw").isNotNull()).groupBy("duid", "day", "slot").agg(F.sum("mw").alias("mw_sum"), F.count("mw").alias("n_readings"))


def monthly_half_hours(half_hours: DataFrame) -> DataFrame:
    """Mean output per unit, month and half hour of the day."""
    return half_hours.groupBy("duid", F.trunc("day", "month").alias("month"), "slot").agg(
        (F.sum("mw_sum").cast("double") / F.sum("n_readings")).alias("mean_mw"))


def day_profiles(half_hours: DataFrame, low_mw: float = 5.0) -> DataFrame:
    """``duid, day, profile``: the half-hour means of each complete day divided by the largest, which is ``low_mw`` or more."""
    means = half_hours.select("duid", "day", F.struct("slot", (F.col("mw_sum").cast("double") / F.col("n_readings")).alias("mw")).alias("_m"))
    days = means.groupBy("duid", "day").agg(F.array_sort(F.collect_list("_m")).getField("mw").alias("_mw"))
    top = F.array_max("_mw")
    return days.where((F.size("_mw") == SLOTS) & (top >= low_mw)).select(
        "duid", "day", F.transform("_mw", lambda mw: F.round(mw / top, 9)).alias("profile"))


def squared_distances(points: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """One row per point, one column per shape.  Each value depends on its own point and shape alone."""
    return np.stack([((points - shape) ** 2).sum(axis=1) for shape in shapes], axis=1)


def _nearest(shapes: np.ndarray) -> Column:
    """``shape, distance`` of the nearest shape of a profile: its position and the squared distance in whole units."""

    @F.pandas_udf("shape int, distance long")
    def nearest(profiles: pd.Series) -> pd.DataFrame:
        if profiles.empty:
            return pd.DataFrame({"shape": [], "distance": []}, dtype="int64")
        found = squared_distances(np.stack(profiles.to_numpy()), shapes)
        return pd.DataFrame({"shape": found.argmin(axis=1), "distance": np.rint(np.minimum(found.min(axis=1) * UNITS, 2.0**62)).astype("int64")})

    return nearest("profile")


def _representatives(profiles: DataFrame, rounds: int, per_round: int) -> tuple[np.ndarray, np.ndarray]:
    """Profiles spread over all of them, and the number of days nearest to each.

    Every round adds the profile furthest from those chosen, and about ``per_round`` more with a chance that grows with their
    squared distance.  It ends early once every profile is chosen, so few different profiles are all found.
    """
    first = profiles.agg(F.min("profile")).first()[0]
    if first is None:
        return np.empty((0, SLOTS)), np.empty(0)
    chosen = [first]
    for number in range(rounds):
        near = profiles.select("duid", "day", "profile", _nearest(np.array(chosen)).alias("near"))
        total, furthest = near.agg(F.sum(F.col("near.distance").cast("decimal(20,0)")), F.max(F.struct("near.distance", "profile")).getField("profile")).first()
        if not total:
            break
        chance = F.pmod(F.xxhash64("duid", "day", F.lit(number)), F.lit(2**31)) / 2**31
        drawn = near.where(chance * float(total) < per_round * F.col("near.distance")).select("profile").distinct().collect()
        chosen += sorted({tuple(furthest), *(tuple(row.profile) for row in drawn)})
    shapes = np.array(chosen)
    days = {row.shape: row["count"] for row in profiles.select(_nearest(shapes).alias("near")).groupBy("near.shape").count().collect()}
    return shapes, np.array([days.get(i, 0) for i in range(len(shapes))], float)


def starting_shapes(points: np.ndarray, weights: np.ndarray, k: int, tries: int = 40) -> np.ndarray:
    """The best of several k-means runs over weighted points, each from ``k`` spread-out points; all points if they are fewer."""
    if len(points) <= k:
        return points
    rng, best, least = np.random.default_rng(0), points[:k], np.inf
    for _ in range(tries):
        shapes = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(shapes) < k:
            pull = weights * squared_distances(points, shapes).min(axis=1)
            if not pull.sum():
                pull = np.ones(len(points))
            shapes = np.append(shapes, points[[rng.choice(len(points), p=pull / pull.sum())]], axis=0)
        for _ in range(50):
            owner = squared_distances(points, shapes).argmin(axis=1)
            means = [np.average(points[owner == i], axis=0, weights=weights[owner == i]) if weights[owner == i].sum() else shapes[i] for i in range(k)]
            if np.allclose(means, shapes, rtol=0, atol=SETTLED):
                break
            shapes = np.array(means)
        cost = (weights * squared_distances(points, shapes).min(axis=1)).sum()
        if cost < least:
            best, least = shapes, cost
    return best


def typical_shapes(profiles: DataFrame, k: int = 6, rounds: int = 6, per_round: int = 50) -> np.ndarray:
    """Up to ``k`` shapes, from flat to steep: each the mean of the days nearest to it, to within :data:`SETTLED`.

    ``profiles`` are read once per pass, so they should be stored.  Only sums per shape reach the driver.
    """
    shapes = starting_shapes(*_representatives(profiles, max(rounds, k), per_round), k)
    sums = [F.sum(F.round(F.col("profile")[i] * UNITS).cast("decimal(20,0)")).cast("double").alias(f"_{i}") for i in range(SLOTS)]
    while len(shapes):
        near = profiles.select("profile", _nearest(shapes).alias("near"))
        found = near.groupBy("near.shape").agg(
            F.count(F.lit(1)).alias("_n"), F.max(F.struct("near.distance", "profile")).alias("_furthest"), *sums).collect()
        means = {row.shape: np.array([row[f"_{i}"] for i in range(SLOTS)]) / UNITS / row["_n"] for row in found}
        moved = [means[i] for i in sorted(means)]
        furthest = max(row["_furthest"] for row in found)
        if len(moved) < k and furthest.distance:
            moved.append(np.array(furthest.profile))  # in place of a shape without days
        if len(moved) == len(shapes) and np.abs(np.array(moved) - shapes).max() <= SETTLED:
            break
        shapes = np.array(moved)
    return np.array(sorted(shapes.tolist(), key=lambda shape: (max(shape) - min(shape), shape)))


def shape_shares(profiles: DataFrame, k: int = 6) -> DataFrame:
    """``duid, month, shape, n_days, share, profile``: how many of a unit's days in a month have each typical shape.

    Shapes are numbered from 1 by rising difference between their largest and smallest value.
    """
    profiles = materialize(profiles)
    shapes = typical_shapes(profiles, k)
    if not len(shapes):
        return profiles.select("duid", F.col("day").alias("month"), F.lit(0).alias("shape"), F.lit(0).cast("long").alias("n_days"), F.lit(0.0).alias("share"), "profile")
    found = profiles.select("duid", F.trunc("day", "month").alias("month"), (_nearest(shapes)["shape"] + 1).alias("shape"))
    counts = found.groupBy("duid", "month", "shape").agg(F.count(F.lit(1)).alias("n_days"))
    share = F.col("n_days") / F.sum("n_days").over(Window.partitionBy("duid", "month"))
    return counts.select("*", share.alias("share"), F.element_at(F.lit(shapes.tolist()), F.col("shape")).alias("profile"))
