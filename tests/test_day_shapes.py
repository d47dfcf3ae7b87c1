"""Typical day shapes on telemetry made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from gridlens.operators import day_shapes as D

READINGS = "duid string, settlementdate timestamp_ntz, scadavalue double"
START = dt.datetime(2025, 1, 1)


def readings_of(duid, day, means):
    """Two readings per half hour whose mean is the given value; each is stamped at the end of its five minutes."""
    at = lambda slot, minute: START + dt.timedelta(days=day, minutes=30 * slot + minute)
    return [(duid, at(slot, minute), float(mw + change)) for slot, mw in enumerate(means) for minute, change in ((5, -1), (30, 1))]


def shares(spark, rows, k=6, parts=2):
    readings = spark.createDataFrame(rows, READINGS).repartition(parts)
    return D.shape_shares(D.day_profiles(D.half_hour_output(readings)), k).orderBy("duid", "month", "shape").collect()


def test_half_hours_count_from_the_start_of_a_reading_and_months_average_readings(spark):
    rows = [("A", START, 10.0), ("A", START + dt.timedelta(minutes=5), 20.0), ("A", START + dt.timedelta(minutes=30), 40.0),
            ("A", START + dt.timedelta(minutes=35), 7.0), ("A", START + dt.timedelta(days=1, minutes=10), 90.0),
            ("A", START + dt.timedelta(minutes=15), None), ("A", START + dt.timedelta(minutes=20), float("inf"))]
    found = D.monthly_half_hours(D.half_hour_output(spark.createDataFrame(rows, READINGS))).collect()
    assert {(str(r.month), r.slot): r.mean_mw for r in found} == {("2024-12-01", 47): 10.0, ("2025-01-01", 0): 50.0, ("2025-01-01", 1): 7.0}


def test_few_different_days_are_shapes_of_their_own_and_incomplete_days_do_not_count(spark):
    flat, steep = np.full(48, 200.0), np.linspace(20, 200, 48)
    rows = [r for day in range(20) for r in readings_of("A", day, flat * (1 + day))] + [r for day in range(30, 33) for r in readings_of("A", day, steep)]
    rows += readings_of("A", 33, flat)
    rows += readings_of("A", 34, steep[:47]) + readings_of("A", 35, flat / 50)  # a missing half hour, and a day under 5 MW
    found = shares(spark, rows)
    assert [(r.month.month, r["shape"], r.n_days, r.share) for r in found] == [(1, 1, 20, 20 / 21), (1, 2, 1, 1 / 21), (2, 1, 1, 1 / 3), (2, 2, 2, 2 / 3)]
    assert found[0].profile == [1.0] * 48 and found[1].profile == pytest.approx(steep / 200)
    assert shares(spark, rows[:5]) == []


def test_shapes_fit_as_well_as_the_best_of_many_plain_runs(spark):
    rng = np.random.default_rng(4)
    time = np.arange(48)
    kinds = [np.ones(48)] + [1 - depth * np.exp(-((time - centre) / 6.0) ** 2) for depth, centre in ((0.3, 24), (0.6, 24), (0.9, 24), (0.6, 8), (0.7, 40))]
    # most days are flat; one kind is rare
    days = [kinds[rng.choice(6, p=[0.6, 0.15, 0.1, 0.08, 0.05, 0.02])] * 300 + rng.normal(0, 4, 48) for _ in range(300)]
    rows = [r for day, means in enumerate(days) for r in readings_of("AB"[day % 2], day, means)]
    profiles = D.day_profiles(D.half_hour_output(spark.createDataFrame(rows, READINGS)))
    points = np.array([r.profile for r in profiles.collect()])
    assert len(points) == 300
    shapes = D.typical_shapes(profiles)
    distances = ((points[:, None] - shapes) ** 2).sum(axis=2)

    def plain_run(seed):
        centres = points[np.random.default_rng(seed).choice(300, 6, replace=False)]
        for _ in range(30):
            owner = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[owner == i].mean(axis=0) if (owner == i).any() else centres[i] for i in range(6)])
        return ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()

    assert distances.min(axis=1).sum() <= 1.01 * min(map(plain_run, range(200)))
    for i, shape in enumerate(shapes):
        assert np.abs(points[distances.argmin(axis=1) == i].mean(axis=0) - shape).max() <= 0.001
    spread = shapes.max(axis=1) - shapes.min(axis=1)
    assert list(spread) == sorted(spread)
    assert shares(spark, rows, parts=1) == shares(spark, rows, parts=7)
