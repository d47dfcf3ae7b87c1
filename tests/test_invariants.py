"""Invariants on generated rows: runs match a brute-force scan, sums and grids add up, merges are idempotent,
and results do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.operators import archive as A
from gridlens.operators import dispatch as D
from gridlens.operators.sequences import islands

T0 = dt.datetime(2024, 3, 30, 22, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# readings per unit: (unit, minutes after T0 on a 5-minute grid, value) with repeats, nulls and values around 5 MW
READINGS = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 60).map(lambda k: k * 5),
                              st.one_of(st.none(), st.sampled_from([0.0, 1.0, 4.9, 5.0, 6.0, 300.0]))),
                    min_size=1, max_size=40)


def _brute_islands(rows):
    """Runs of consecutive rows under 5 per unit, in (time, value with nulls last) order."""
    out = set()
    for unit in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == unit), key=lambda r: (r[1], r[2] is None, r[2] or 0.0))
        run = []
        for _, minute, value in seq + [(unit, None, None)]:
            if minute is not None and value is not None and value < 5:
                run.append(minute)
            elif run:
                out.add((unit, run[0], run[-1], len(run)))
                run = []
    return out


def _frame(spark, rows, parts):
    df = spark.createDataFrame([(u, T0 + dt.timedelta(minutes=m), v) for u, m, v in rows],
                               "duid string, settlementdate timestamp_ntz, scadavalue double")
    return df.repartition(parts)


@SETTINGS
@given(rows=READINGS, parts=st.integers(1, 5))
def test_islands_equal_brute_force_whatever_the_partitioning(spark, rows, parts):
    df = _frame(spark, rows, parts)
    got = islands(df, ["duid"], ["settlementdate", F.col("scadavalue").asc_nulls_last()], F.to_date("settlementdate"),
                  F.col("scadavalue") < 5, "settlementdate")
    found = {(r.duid, int((r.first - T0).total_seconds() // 60), int((r.last - T0).total_seconds() // 60), r.n_rows)
             for r in got.collect()}
    assert found == _brute_islands(rows)


@SETTINGS
@given(rows=READINGS)
def test_spell_lengths_sum_to_offline_rows(spark, rows):
    dispatch = spark.createDataFrame(
        [(u, T0 + dt.timedelta(minutes=m), v, v, v) for u, m, v in {(u, m): (u, m, v) for u, m, v in rows}.values()],
        "duid string, settlementdate timestamp_ntz, initialmw double, totalcleared double, availability double")
    flags = D.flag_offline(dispatch)
    offline = {r.duid: r["count"] for r in flags.where("offline").groupBy("duid").count().collect()}
    spells = {r.duid: r.n for r in D.outage_spells(flags).groupBy("duid").agg(F.sum("length_dis").alias("n")).collect()}
    assert spells == offline


@SETTINGS
@given(old=READINGS, new=READINGS)
def test_merge_by_key_is_idempotent(spark, old, new):
    a = _frame(spark, old, 1)
    b = _frame(spark, new, 1)
    once = A.merge_by_key(a, b, ["duid", "settlementdate"])
    twice = A.merge_by_key(once, b, ["duid", "settlementdate"])
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert len(rows) == len({(u, m) for u, m, _ in old + new})


# rows per key spread over several days so that neighbours cross day buckets: (key, minutes after T0, value)
SPREAD = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 3 * 24 * 12).map(lambda k: k * 5),
                            st.one_of(st.none(), st.integers(-3, 3).map(float))),
                  min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(rows=SPREAD, parts=st.integers(1, 4))
def test_sequence_context_equals_single_window_scan(spark, rows, parts):
    from gridlens.operators.sequences import sequence_context

    df = _frame(spark, rows, parts)
    ctx = sequence_context(df, ["duid"], ["settlementdate"], F.to_date("settlementdate"), columns=["scadavalue"],
                           lags=[1, 2], leads=[3], running=["scadavalue"])
    got = {(r.duid, r.settlementdate): (r.scadavalue__lag1, r.scadavalue__lag2, r.scadavalue__lead3,
                                        r.scadavalue__cum, r._is_first, r._is_last) for r in ctx.collect()}
    want = {}
    for unit in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == unit), key=lambda r: r[1])
        vals = [v for _, _, v in seq]
        total = 0.0
        for i, (_, minute, v) in enumerate(seq):
            total += v or 0.0
            want[(unit, T0 + dt.timedelta(minutes=minute))] = (
                vals[i - 1] if i >= 1 else None, vals[i - 2] if i >= 2 else None,
                vals[i + 3] if i + 3 < len(vals) else None, total, i == 0, i == len(seq) - 1)
    assert got == want
