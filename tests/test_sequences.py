"""The bucketed row-order operators equal a single per-key window, including across bucket edges."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens.operators.grids import time_grid
from gridlens.operators.sequences import islands, sequence_context


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for unit, n in (("A", 60), ("B", 500), ("C", 1), ("D", 3)):
        t = dt.datetime(2025, 1, 1)
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([5, 5, 5, 55, 600, 2000]))
            rows.append((unit, t, rnd.choice([None, -1.0, 0.0, 3.0, 10.0, 20.0])))
    return rows


def test_context_matches_single_window(spark):
    df = spark.createDataFrame(_rows(), "u string, ts timestamp_ntz, v double")
    got = sequence_context(df, ["u"], ["ts"], F.to_date("ts"), columns=["v"], lags=[1, 2, 6], leads=[1, 6, 12],
                           running=["v"])
    w = Window.partitionBy("u").orderBy("ts")
    ref = df.select(
        "u", "ts",
        *[F.lag("v", o).over(w).alias(f"v__lag{o}") for o in (1, 2, 6)],
        *[F.lead("v", o).over(w).alias(f"v__lead{o}") for o in (1, 6, 12)],
        F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("v__cum"),
        (F.row_number().over(w) == 1).alias("_is_first"),
        (F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy("u"))).alias("_is_last"),
    )
    got = got.select(*ref.columns)
    assert got.exceptAll(ref).count() == 0
    assert ref.exceptAll(got).count() == 0


def test_islands_match_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "u string, ts timestamp_ntz, v double")
    got = sorted(tuple(r) for r in islands(df, ["u"], ["ts"], F.to_date("ts"), F.col("v") < 5, "ts").collect())
    expected = []
    for unit in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == unit), key=lambda r: r[1])
        run = None
        for i, (_, t, v) in enumerate(seq):
            off = v is not None and v < 5
            if off:
                run = run or [t, t, 0, int(i == 0), 0]
                run[1], run[2] = t, run[2] + 1
                run[4] = int(i == len(seq) - 1)
            if run and (not off or i == len(seq) - 1):
                expected.append((unit, *run))
                run = None
    assert got == sorted(expected)
    # law: run lengths add up to the flagged rows
    assert sum(r[3] for r in got) == sum(1 for r in rows if r[2] is not None and r[2] < 5)


def test_time_grid_spans_chunks(spark):
    bounds = spark.createDataFrame(
        [("a", dt.datetime(2025, 1, 1, 0, 5), dt.datetime(2025, 1, 3, 0, 0)),
         ("b", dt.datetime(2025, 1, 1, 0, 2), dt.datetime(2025, 1, 1, 0, 2))],
        "k string, lo timestamp_ntz, hi timestamp_ntz")
    grid = time_grid(bounds, ["k"], "lo", "hi", 5, chunk_steps=7)
    counts = {r["k"]: r["count"] for r in grid.groupBy("k").count().collect()}
    assert counts == {"a": 2 * 288, "b": 1}
    assert grid.select("k", "ts").distinct().count() == 2 * 288 + 1
