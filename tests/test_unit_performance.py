"""Threads, offers in force, alerts, price distribution, capability and plan history on small rows made up for the tests."""

import datetime as dt
import itertools
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.functions.calendar import trading_timestamp_text
from gridlens.operators import notices as N
from gridlens.operators import reliability as reliability_operators
from gridlens.operators.capability import capability_changes, cheapest_stretches
from gridlens.operators.components import connected_components
from gridlens.operators.dispatch import offers_in_force, unit_dispatch
from gridlens.operators.plan_history import plan_changes
from gridlens.operators.prices import price_quantiles, price_summaries
from gridlens.operators.reliability import outage_years, peak_outages, whole_outages
from gridlens.plans import jobs
from gridlens.streaming.alerts import follow_outages
from tests.conftest import ts


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in roots:
                roots[node] = start
                todo += near[node]
    return roots


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(300)],  # one long chain
    [(500, i) for i in range(200)] + [(600, 601), (601, 602), (602, 600), (7, 7)],  # a star, a circle and a loop
    [(random.Random(i).randrange(400), random.Random(-i).randrange(400)) for i in range(1, 260)],
])
def test_components_equal_a_graph_walk(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.root for r in found} == {k: v for k, v in smallest_reachable(l for l in links if l[0] != l[1]).items()}


def test_notice_threads(spark):
    text = "See MARKET NOTICE  {} and market notice\n{}."
    rows = [(1, 1, "Actual LOR1", None), (2, 2, "Forecast LOR2", text.format(1, 99)), (3, 5, "Cancellation LOR2", text.format(2, 4)),
            (4, 3, "Update", text.format(3, 3)), (5, 9, "other", text.format(99, 98)), (6, 9, "LOR3", text.format(99, "1x")), (1, 1, "Actual LOR1", None)]
    notices = spark.createDataFrame([(i, dt.datetime(2025, 1, day), "t", head, reason) for i, day, head, reason in rows],
                                    "noticeid long, effectivedate timestamp_ntz, typeid string, externalreference string, reason string")
    references = N.notice_references(notices).withColumnRenamed("number", "referred")
    found = sorted(map(tuple, N.notice_threads(notices, references).collect()))
    thread = (1, 5, 6, "N/A", "LOR3")
    assert found == [(1, *thread), (2, *thread), (3, *thread), (4, *thread), (5, 5, 1, 5, "N/A", "N/A"), (6, *thread)]


def test_last_offer_stays_in_force_over_days_without_offers(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    times = [start + dt.timedelta(hours=h) for h in range(24 * 12)]
    offers = []
    for day in (0, 1, 1, 1, 2, 7, 7):
        made = start + dt.timedelta(days=day, hours=rng.randrange(-30, 50))  # some are made after their day
        offers.append(("A", "ENERGY", (start + dt.timedelta(days=day)).date(), made, "REBID", rng.choice([None, f"text {len(offers)}"]), "P"))
    offers.append(("A", "RAISEREG", start.date(), start, "DAILY", "other type", "P"))
    day_offers = spark.createDataFrame(offers, "duid string, bidtype string, settlementdate date, offerdate timestamp_ntz, entrytype string, rebidexplanation string, rebid_category string")
    rows = [(t, duid, 0, 1.0, 2.0, 3.0) for t in times for duid in "AB"] + [(times[5], "A", 0, 1.0, 9.0, 3.0)]
    dispatch = spark.createDataFrame(rows, "settlementdate timestamp_ntz, duid string, intervention long, initialmw double, totalcleared double, availability double")
    found = {(r.duid, r.settlementdate): r for r in offers_in_force(dispatch, day_offers).collect()}
    assert len(found) == 2 * len(times) and found["A", times[5]].target_mw == 9.0
    for time in times:
        valid = [o for o in offers if o[1] == "ENERGY" and o[2] <= (time - dt.timedelta(hours=4)).date() and o[3] <= time]
        best = max(valid, key=lambda o: o[2:4]) if valid else None
        row = found["A", time]
        assert (row.offer_day, row.offerdate, row.reason) == ((best[2], best[3], best[5] or best[4]) if best else (None,) * 3)
        assert found["B", time].offer_day is None


DISPATCH = "settlementdate timestamp_ntz, duid string, intervention long, initialmw double, totalcleared double, availability double"


def test_unit_dispatch_takes_one_row_of_the_binding_run(spark):
    at = lambda minutes: dt.datetime(2025, 3, 1) + dt.timedelta(minutes=minutes)
    nan = float("nan")
    rows = [(at(0), "A", 0, 7.0, 1.0, 1.0), (at(0), "B", 1, 9.0, 1.0, 1.0),  # another unit tells that A's only row was not binding
            (at(5), "A", 0, 8.0, 1.0, 1.0), (at(5), "A", 1, 2.0, None, nan), (at(5), "A", 1, nan, 3.0, None), (at(5), "A", 1, 2.0, None, nan),
            (at(10), "A", 0, 5.0, 6.0, 7.0), (at(10), "A", 0, 5.0, 6.0, 7.0), (at(10), "A", None, 99.0, 99.0, 99.0),
            (at(15), "A", None, 1.0, 1.0, 1.0), (at(20), "A", 2, None, None, None), (at(20), None, 3, 1.0, 1.0, 1.0), (at(25), "A", 2, None, nan, None)]
    units = spark.createDataFrame([("A",), ("C",)], "duid string")
    found = unit_dispatch(spark.createDataFrame(rows, DISPATCH), units, ["initialmw", "totalcleared", "availability"])
    day = at(0).date()
    assert sorted(map(tuple, found.collect())) == [
        ("A", day, at(5), 2.0, 3.0, None), ("A", day, at(10), 5.0, 6.0, 7.0), ("A", day, at(25), None, None, None)]


def test_outages_order_dispatch_by_unit_and_day_only(spark, monkeypatch):
    monkeypatch.setattr(reliability_operators, "materialize", lambda df: df)
    years = outage_years(spark.createDataFrame([], DISPATCH), spark.createDataFrame([("A",)], "duid string"))
    dealt = re.findall(r"RepartitionByExpression \[(.*?)\]", years._jdf.queryExecution().optimizedPlan().toString())
    assert dealt and all(keys.startswith("duid#") for keys in dealt)


def test_outages_are_numbered_over_stretches_of_rows(spark, monkeypatch):
    numbered, numbered_runs = [], reliability_operators.numbered_runs
    monkeypatch.setattr(reliability_operators, "numbered_runs", lambda df, *args: numbered.append(df) or numbered_runs(df, *args))
    start = dt.datetime(2025, 3, 1, 0, 5)
    rows = [(start + dt.timedelta(minutes=5 * i), "A", 0, 1.0 if 100 <= i < 400 else 50.0, 50.0, 50.0) for i in range(500)]
    years = outage_years(spark.createDataFrame(rows, DISPATCH), spark.createDataFrame([("A",)], "duid string"))
    assert whole_outages(years).collect() == [("A", rows[100][0], rows[399][0], 300)]
    assert numbered[0].count() == 4  # running and offline on the first day, offline and running on the second


def test_peak_outages_count_every_interval(spark):
    start, rng = dt.datetime(2024, 12, 31, 12), random.Random(8)
    units = [("A", "NSW", 100.0), ("B", "NSW", 60.5), ("C", "SA", 100.0), ("D", "SA", None)]
    rows, off = [], {}
    for duid, _, _ in units:
        state = False
        for i in range(200):
            state = state != (rng.random() < 0.08)
            if rng.random() < 0.95:
                off[duid, i] = state
                rows.append((start + dt.timedelta(minutes=5 * i), duid, 0, 1.0 if state else 50.0, 50.0, 50.0))
    dispatch = spark.createDataFrame(rows, "settlementdate timestamp_ntz, duid string, intervention long, initialmw double, totalcleared double, availability double")
    best = {}
    for i in range(200):
        time = start + dt.timedelta(minutes=5 * i)
        for region in ("NSW", "SA", "NEM"):
            inside = []
            for duid, where, mw in units:
                before = [off[duid, k] for k in range(i + 1) if (duid, k) in off]
                after = [off[duid, k] for k in range(i, 200) if (duid, k) in off]
                if region in (where, "NEM") and before and after and before[-1] and after[0]:
                    inside.append(mw or 0.0)
            key = (region, (time - dt.timedelta(minutes=1)).year)
            if sum(inside) > best.get(key, (0.0, None, 0))[0]:
                best[key] = (sum(inside), time, len(inside))
    found = peak_outages(dispatch, spark.createDataFrame(units, "duid string, region string, capacity double")).collect()
    assert {(r.region, r.year): (r.peak_mw, r.peak_at, r.n_units) for r in found} == best


def test_outages_are_cut_at_the_turn_of_the_year_and_joined_again(spark):
    at = lambda minutes: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)
    rows = [(at(m), "A", 0, mw, 50.0, 50.0) for m, mw in ((-10, 50.0), (-5, 1.0), (0, 1.0), (5, 1.0), (10, 50.0), (15, 50.0))]
    dispatch = spark.createDataFrame(rows, "settlementdate timestamp_ntz, duid string, intervention long, initialmw double, totalcleared double, availability double")
    years = outage_years(dispatch, spark.createDataFrame([("A",)], "duid string"))
    found = {(r.year, r.run is not None): (r["first"], r["last"], r.n_rows) for r in years.collect()}
    assert found == {(2024, False): (at(-10), at(-10), 1), (2024, True): (at(-5), at(0), 2), (2025, True): (at(5), at(5), 1), (2025, False): (at(10), at(15), 2)}
    assert whole_outages(years).collect() == [("A", at(-5), at(5), 3)]


def test_price_ranks_stay_within_a_hundredth(spark):
    rng = random.Random(1)
    rows = [(dt.datetime(2024, 12, 1) + dt.timedelta(minutes=5 * i), "NSW", round(rng.lognormvariate(4, 1), 1) if i % 9 else -20.0) for i in range(1, 20_000)]
    series = spark.createDataFrame([*rows, (dt.datetime(2025, 1, 1), "SA", None)], "settlementdate timestamp_ntz, region string, price double")
    found = price_quantiles(price_summaries(series), [0.05, 0.5, 0.99]).collect()
    assert {r.period for r in found} == {"2024-12", "2025-01", "2025-02", "2024", "2025", "all"} and {r.region for r in found} == {"NSW"}
    for r in found:
        prices = [p for time, _, p in rows if r.period == "all" or str(time - dt.timedelta(minutes=5)).startswith(r.period)]
        assert r.n == len(prices) and r.price in prices
        assert sum(p < r.price for p in prices) <= (r.q + 0.01) * r.n and sum(p <= r.price for p in prices) >= (r.q - 0.01) * r.n


def test_stretches_cost_least_of_all_divisions():
    rng = np.random.default_rng(2)
    for _ in range(30):
        values, price = rng.choice([300.0, 310.0, 400.0], 9), rng.choice([10.0, 3000.0, 20_000.0])
        cost = lambda firsts: sum(((p - p.mean()) ** 2).sum() + price for p in np.split(values, firsts[1:]))
        every = [(0, *cuts) for n in range(9) for cuts in itertools.combinations(range(1, 9), n)]
        least = min(map(cost, every))
        firsts = cheapest_stretches(values, price)
        assert cost(firsts) == pytest.approx(least)
        assert len(firsts) == min(len(f) for f in every if cost(f) < least + 1e-6)


def test_a_lasting_derating_is_a_stretch_and_a_short_one_is_not(spark):
    peaks = [400.0] * 30 + [250.0] * 30 + [400.0] * 10 + [395.0] * 10 + [0.0, None, float("nan")]
    rows = [(dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=i), "A", p) for i, p in enumerate(peaks)] + [(dt.datetime(2025, 1, 2), "A", 300.0)]
    scada = spark.createDataFrame(rows, "settlementdate timestamp_ntz, duid string, scadavalue double")
    found = capability_changes(scada, spark.createDataFrame([("A", 420.0), ("B", 1.0)], "duid string, capacity double")).orderBy("from_day").collect()
    assert [(r.n_days, r.level_mw, r.change_mw) for r in found] == [(30, 400.0, None), (30, 250.0, -150.0), (20, 397.5, 147.5)]


def test_plan_changes(spark):
    old = {"planId": 1, "a": {"b": [1.50, {"c": None}]}, "d": "x", "e": [], "f": True, "g": 1}
    new = {"g": 1.0, "planId": 2, "a": {"b": [1.5, {"c": 100.0}, 1e-7]}, "e": {}, "f": False}
    rows = [("r", 1, 1, json.dumps(old)), ("r", 2, 1, json.dumps(new)), ("r", 1, 2, "{}"), ("r", 2, 3, '{"z": 1}'), ("r", 3, 1, json.dumps(new)), ("r", 3, 3, '{"z": 1}')]
    found = plan_changes(spark.createDataFrame(rows, "retailer string, list long, pos int, plan string")).collect()
    assert sorted((r[1:] for r in map(tuple, found)), key=str) == sorted([
        (2, 1, "changed", "a.b[1].c", None, "100"), (2, 1, "changed", "a.b[2]", None, "0.0000001"), (2, 1, "changed", "d", "x", None),
        (2, 1, "changed", "e", "[]", "{}"), (2, 1, "changed", "f", "true", "false"), (2, 2, "withdrawn", None, None, None), (2, 3, "added", None, None, None)], key=str)


def test_alerts_follow_late_and_revised_readings_over_restarts(spark, tmp_path):
    schema = "settlementdate timestamp_ntz, duid string, scadavalue double"
    units = spark.createDataFrame([("A", "Unit A", "NSW")], "duid string, name string, region string")
    arrive = lambda name, rows: spark.createDataFrame([(ts(t), duid, mw) for t, duid, mw in rows], schema).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
    follow = lambda: sorted(tuple(r)[1:4] for r in follow_outages(spark, f"{tmp_path}/in/*", units, f"{tmp_path}/out", files_per_batch=1).collect())
    arrive("1", [("2025-01-01 10:00", "A", 50.0), ("2025-01-01 11:00", "A", 0.0), ("2025-01-05 09:00", "A", 60.0), ("2025-01-05 09:00", "B", 0.0)])
    first = [(ts("2025-01-01 11:00"), "out", 50.0), (ts("2025-01-05 09:00"), "back", 60.0)]
    assert follow() == first
    arrive("2", [("2025-01-03 08:00", "A", 70.0), ("2025-01-01 11:00", "A", 0.0)])  # late: the unit came back earlier
    assert follow() == [first[0], (ts("2025-01-03 08:00"), "back", 70.0)]
    arrive("3", [("2025-01-01 11:00", "A", 55.0), ("2025-01-01 12:00", "A", None)])  # revised: it was never out
    assert follow() == [] == follow()


def test_history_has_one_row_per_spell_with_its_values(spark, tmp_path):
    start = dt.datetime(2025, 6, 20, 8)
    at = lambda i: start + dt.timedelta(minutes=5 * i)
    output = [300.0] * 5 + [0.0] * 4 + [300.0] * 3
    dispatch = [(at(i), "A1", 0, mw, mw + 1, 350.0) for i, mw in enumerate(output)] + [(at(5), "A1", 0, 1.0, 2.0, 350.0)]  # a revised row
    tables = {
        "dispatch_load": (dispatch, "settlementdate timestamp_ntz, duid string, intervention long, initialmw double, totalcleared double, availability double"),
        "unit_registry": ([("A1", dt.datetime(2020, 1, 1), 1, "S", "NSW1", "A Power Station", "Coal", 400.0, 5)],
                          "duid string, effectivedate timestamp_ntz, versionno long, stationid string, regionid string, site_name string, fuel_type string, registeredcapacity double, maxrateofchangedown long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    from gridlens.sources.tables import SCHEMAS
    for name in ("day_offers", "interval_offers", "pasa_availability"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    (row,) = jobs.outage_history(spark, str(tmp_path)).collect()
    assert (row.duid, row.regionid, row.outage_from, row.initialmw, row.targetmw) == ("A1", "NSW", at(5), 1.0, 301.0)


def test_unreadable_times_give_null(spark):
    texts = ["04:29", "04:30:15", "0430", "", None, "25:00", "1:2:3:4", "12:xx", "12:30:xx"]
    rows = spark.createDataFrame([(i, dt.date(2025, 1, 1), t) for i, t in enumerate(texts)], "i int, day date, t string")
    found = [r[0] for r in rows.orderBy("i").select(trading_timestamp_text("day", F.col("t"))).collect()]
    assert found == [ts("2025-01-02 04:29"), ts("2025-01-01 04:30:15")] + [None] * 7
