"""Publishing, archives, the outage timeline and the outage classifier on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridlens.operators.outages import boundary_readings, classify
from gridlens.operators.retail import load_profile
from gridlens.plans.jobs import fold_into_archive, notice_tag_table
from gridlens.plans.outages import outage_timeline
from gridlens.plans.prices import price_summary, smoothed_price_report
from gridlens.sources.sinks import publish
from gridlens.sources.tables import read_table

DAY = dt.date(2025, 6, 30)


@pytest.fixture
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_an_empty_table_replaces_the_earlier_one_of_its_date(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "id int, name string")
    for day in (DAY, DAY - dt.timedelta(days=1)):
        publish(rows, str(tmp_path), "gaps", day)
    assert publish(rows.limit(0), str(tmp_path), "gaps", DAY).count() == 0
    left = spark.read.parquet(str(tmp_path / "reports" / "gaps"))
    assert [r["report_date"] for r in left.collect()] == [DAY - dt.timedelta(days=1)]


def test_archive_holds_one_row_per_time_from_the_first_load(spark, tmp_path):
    times = [dt.datetime(2025, m, 1, 5) for m in (1, 2, 3) for _ in range(2)]
    feed = spark.createDataFrame([(t, float(i)) for i, t in enumerate(times)], "datestamp timestamp_ntz, price double")
    path = str(tmp_path / "archive")
    first = sorted(fold_into_archive(spark, feed, path, ["datestamp"], "datestamp").collect())
    assert [r["price"] for r in first] == [1.0, 3.0, 5.0]
    new = feed.where("price = 2")
    again = sorted(fold_into_archive(spark, new, path, ["datestamp"], "datestamp").collect())
    assert [r["price"] for r in again] == [1.0, 2.0, 5.0]


def test_tag_table_grows_by_new_notices_only(spark, tables, tmp_path):
    counts = {notice_tag_table(spark, tables, root=str(tmp_path)).count() for _ in range(2)}
    assert len(counts) == 1


def test_smoothing_keeps_the_plain_report(spark, tables):
    report = smoothed_price_report(spark, tables).collect()
    plain = {(r["measure"], r["region"]): r["value"] for r in price_summary(spark, tables).collect()}
    assert {(r["measure"], r["region"]): r["value"] for r in report} == plain
    assert any(r["value"] != r["smoothed_value"] for r in report)


def test_past_outages_end_by_the_midnight_before_now(spark, tables):
    now = dt.datetime(2025, 6, 29, 15)
    past = outage_timeline(spark, tables, now).where("source = 'past'")
    assert past.where(F.col("expected_return") > F.lit(dt.datetime(2025, 6, 29)).cast("timestamp_ntz")).count() == 0


def test_evidence_scan_has_a_lower_time_bound(spark, tables, capsys):
    outages = spark.createDataFrame([("U1", dt.datetime(2025, 6, 20, 4))], "duid string, outage_start timestamp_ntz")
    boundary_readings(outages, read_table(spark, tables, "unit_scada"), dt.datetime(2025, 6, 30, 10)).explain()
    assert "GreaterThanOrEqual(settlementdate,2025-06-20T04:00" in capsys.readouterr().out


def test_profile_of_the_wrong_length_leaves_a_trace(spark):
    usage = spark.createDataFrame([("a", [1.0] * 48), ("b", [1.0] * 47)], "distributor string, usage array<double>")
    rows = load_profile(usage)
    assert rows.where("distributor = 'a'").count() == 48
    assert [r["usage"] for r in rows.where("distributor = 'b'").collect()] == [None]


NEUTRAL = "change in plant conditions"
CASES = [  # state at outage, before, after, target, ramp, availability, bid text, state today, rule, result
    ("DERATINGUNPLANFORCED", 7.0, 0.0, 2.0, 57, 150, NEUTRAL, None, 1, "Unplanned"),
    ("INACTIVERESERVE", 7.0, 0.0, 2.0, 57, 150, NEUTRAL, None, 2, "Planned"),
    ("OUTAGEPLANBASIC", 171.5, 0.0, 166.5, 25, 0, NEUTRAL, None, 3, "Unplanned"),
    ("OUTAGEPLANBASIC", 94.8, 0.0, 70.0, 20, 0, NEUTRAL, None, 4, "Planned"),
    ("DERATINGPLANBASIC", 91.8, 0.0, 90.0, 70, 10, NEUTRAL, "OUTAGEPLANBASIC", 5, "Unplanned"),
    ("NODERATINGS", 67.2, 0.0, 57.2, 140, 660, "Unexpected plant limits", None, 6, "Unplanned"),
    ("NODERATINGS", 20.0, 0.0, 18.0, 140, 660, NEUTRAL, "OUTAGEUNPLANFORCED", 7, "Unplanned"),
    ("NODERATINGS", 20.75, 0.5, 5.75, 79, 355, NEUTRAL, "OUTAGEPLANBASIC", 8, "Planned"),
    ("NODERATINGS", 14.7, 0.0, 9.7, 57, 280, NEUTRAL, None, 9, "Planned"),
    ("NODERATINGS", 30.0, 0.0, 20.0, 57, 280, NEUTRAL, None, 10, "Unclear"),
    ("NODERATINGS", 30.0, 0.0, 20.0, 57, 280, "no bid", "OUTAGEPLANBASIC", 10, "Unclear"),
    (None, None, None, None, None, None, None, None, 10, "Unclear"),
]


@pytest.mark.parametrize("case", CASES, ids=[f"{i}-rule-{c[8]}" for i, c in enumerate(CASES)])
def test_outage_classifier_rules(spark, case):
    state, before, after, target, ramp, available, text, today, rule, result = case
    bid = None if text == "no bid" else dt.datetime(2025, 6, 1)
    row = ("U1", state, before, after, target, ramp, available, bid, text, today or state)
    schema = ("duid string, os_pasaunitstate string, mw_5min_prev double, actual_mw double, target_mw double, max_ramp_rate long, "
              "os_pasaavail long, bidofferdate timestamp_ntz, rebidexplanation string, latest_pasaunitstate string")
    assert [tuple(r) for r in classify(spark.createDataFrame([row], schema)).collect()] == [("U1", result, rule)]
