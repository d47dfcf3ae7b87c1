"""File readers, page extraction, timeline lanes, profiles, outlook and rooftop solar on small made-up inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridlens.functions.calendar import trading_timestamp_text
from gridlens.operators.outlook import reserve_outlook
from gridlens.operators.retail import load_profile
from gridlens.operators.timeline import timeline_lanes
from gridlens.sources import files as S
from gridlens.sources.pages import FILE_LINKS_SQL, extract_file_links, extract_futures_quotes, futures_table
from tests.oracle import assert_same_rows

PAGES = "page_id long, url string, html string"


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_file_links_order_quotes_and_case(spark):
    # made-up pages for the test
    html = ("<a href=\"https://x.org/a.xlsx\">a</a><a href='https://x.org/b.xlsx'>b</a>"
            "<a href=\"http://x.org/c.xlsx\">c</a><a href=\"https://x.org/d.XLSX\">d</a>"
            "<a data-href=\"https://x.org/e.xlsx\">e</a><a href = \"https://x.org/a.xlsx\">again</a>"
            "<a href=\"/rel/f.xlsx\">f</a>")
    pages = spark.createDataFrame([(1, "u", html), (2, "v", None), (3, "w", "<p>none</p>")], PAGES)
    got = [tuple(r) for r in extract_file_links(pages).orderBy("page_id", "pos").collect()]
    assert got == [(1, 1, "https://x.org/a.xlsx"), (1, 2, "https://x.org/b.xlsx"), (1, 3, "https://x.org/a.xlsx")]


def test_file_links_match_sql(spark, tmp_path):
    # made-up pages for the test
    rows = [(1, "u", "<a href='https://a/x.xlsx'>x</a> <a href=\"https://a/y.xlsx\">"), (2, "v", None),
            (3, "w", "<a href=\"https://a/z.csv\"><a href=\"https://a/z.xlsx\">")]
    folder = str(tmp_path / "pages")
    os.makedirs(folder)
    df = spark.createDataFrame(rows, PAGES)
    df.toPandas().to_parquet(os.path.join(folder, "pages.parquet"))
    assert assert_same_rows(extract_file_links(df), FILE_LINKS_SQL, folder) == 3


def test_futures_first_row_per_instrument_wins(spark):
    # made-up futures pages for the test
    def tr(*cells):
        return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    html = ("<table><tr><th>h</th></tr>" + tr(" CY26 ", "1", "101.5") + tr("CY27", "2", "1,102.25")
            + tr("CY26", "3", "999") + tr("CY28", "9", "1") + tr("CY27") + tr("CY26x", "5") + "</table>")
    pages = spark.createDataFrame([(1, "https://f/dataset/N", html), (2, "https://f/dataset/Z", html),
                                   (3, "https://f/dataset/V/", tr("CY26", "n/a"))], PAGES)
    got = {(r.region, r.instrument): r.quote for r in extract_futures_quotes(pages, dt.date(2025, 7, 1)).collect()}
    assert got == {("NSW", "CY26"): 101.5, ("NSW", "CY27"): 1102.25, ("VIC", "CY26"): None}


def test_a_futures_table_with_a_gap_is_not_published(spark):
    # made-up futures pages for the test
    page = lambda letter, last: (ord(letter), f"https://f/dataset/{letter}", f"<tr><td>CY26</td><td>50</td></tr><tr><td>CY27</td><td>{last}</td></tr>")
    table = lambda *pages: futures_table(spark.createDataFrame(pages, PAGES), dt.date(2025, 7, 1)).collect()
    whole = [page(letter, "60") for letter in "NQSV"]
    assert sorted(map(tuple, table(*whole)))[0] == ("NSW", "CY26", 50.0, dt.date(2025, 7, 1)) and len(table(*whole)) == 8
    assert table(*whole[:3], page("V", "n/a")) == [] == table(*whole[:3])


def test_trading_timestamp_rolls_early_hours(spark):
    rows = [(dt.date(2024, 10, 9), "04:30:00"), (dt.date(2024, 10, 9), "04:29"), (dt.date(2024, 10, 9), "00:00"),
            (dt.date(2024, 10, 9), "23:30:00"), (dt.date(2024, 12, 31), "01:00"), (dt.date(2024, 10, 9), "25:00"),
            (dt.date(2024, 10, 9), None)]
    df = spark.createDataFrame(rows, "d date, t string").select(trading_timestamp_text("d", "t").alias("ts"))
    assert [r.ts for r in df.collect()] == [
        dt.datetime(2024, 10, 9, 4, 30), dt.datetime(2024, 10, 10, 4, 29), dt.datetime(2024, 10, 10, 0, 0),
        dt.datetime(2024, 10, 9, 23, 30), dt.datetime(2025, 1, 1, 1, 0), None, None]


def test_series_csv_names_types_and_unit(spark, tmp_path):
    folder = tmp_path / "series"
    folder.mkdir()
    _write(folder / "AB1.csv", "settlementdate,scadavalue,extra\n2024-01-01 00:05:00,10.5,x\n2024-01-01 00:10:00,bad,y\n")
    _write(folder / "CD2.csv", "settlementdate,scadavalue,extra\n2024-01-01 00:05:00,7,z\n")
    got = S.read_series_csv(spark, str(folder), {"settlementdate": "timestamp_ntz", "scadavalue": "double"})
    assert got.columns == ["duid", "settlementdate", "scadavalue"]
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [("AB1", dt.datetime(2024, 1, 1, 0, 5), 10.5), ("AB1", dt.datetime(2024, 1, 1, 0, 10), None),
                    ("CD2", dt.datetime(2024, 1, 1, 0, 5), 7.0)]
    tab = tmp_path / "tab"
    tab.mkdir()
    _write(tab / "EF3.tsv", "settlementdate\tscadavalue\n2024-01-01 00:05:00\t1.25\n")
    one = S.read_series_csv(spark, str(tab), {"scadavalue": "double"}, sep="\t").collect()
    assert [tuple(r) for r in one] == [("EF3", 1.25)]


def test_price_feed_by_position(spark, tmp_path):
    path = _write(tmp_path / "feed.csv", "When,Cost,Load\n09-Oct-2024 10:30,55.5,1200\n09-Oct-2024 23:05,x,1\n")
    got = [tuple(r) for r in S.read_price_feed(spark, str(path)).collect()]
    assert got == [(dt.datetime(2024, 10, 9, 10, 30), 55.5, 1200.0), (dt.datetime(2024, 10, 9, 23, 5), None, 1.0)]


def test_backfill_single_file_rule(spark, tmp_path):
    nem = tmp_path / "nem"
    nem.mkdir()
    _write(nem / "a.csv", "DateStamp,Price\n2024-01-01 00:05:00,1\n")
    assert S.read_backfill_folder(spark, str(nem), "NEM").count() == 1
    _write(nem / "b.csv", "DateStamp,Price\n2024-01-01 00:10:00,2\n")
    with pytest.raises(ValueError):
        S.read_backfill_folder(spark, str(nem), "NEM")
    assert S.read_backfill_folder(spark, str(nem), "DKIS").count() == 2


def test_latest_snapshot_by_name(spark, tmp_path):
    folder = tmp_path / "snap"
    folder.mkdir()
    _write(folder / "map_2024-07-01.csv", "duid,v\nA,new\n")
    _write(folder / "map_2023-12-31.csv", "duid,v\nA,old\n")
    _write(folder / "notes.txt", "ignore")
    got = S.read_latest_snapshot(spark, str(folder), glob="map_*.csv").collect()
    assert [(r.duid, r.v, r.snapshot_date) for r in got] == [("A", "new", dt.date(2024, 7, 1))]


def test_first_n_files_in_listing_order(spark):
    links = spark.createDataFrame([(1, 2, "https://h/t_250629.xlsx"), (1, 1, "https://h/t_250630.xlsx"),
                                   (2, 1, "https://h/t_250628.xlsx"), (1, 3, "https://h/t_bad.xlsx")],
                                  "page_id long, pos int, url string")
    got = [(r.url[-11:], r.file_date) for r in S.first_n_files(links, 3).collect()]
    assert got == [("250630.xlsx", dt.date(2025, 6, 30)), ("250629.xlsx", dt.date(2025, 6, 29)),
                   ("/t_bad.xlsx", None)]


def test_timeline_lanes_numbering_and_clip(spark):
    t = dt.datetime
    rows = [("NSW", "B1", t(2025, 6, 1), t(2025, 6, 3)), ("NSW", "A1", t(2025, 6, 5), None),
            ("NSW", "A1", t(2025, 6, 2), t(2025, 9, 1)), ("QLD", "C1", t(2025, 6, 20), t(2025, 6, 20)),
            (None, "D1", t(2025, 6, 10), t(2025, 6, 12))]
    df = spark.createDataFrame(rows, "region string, duid string, outage_date timestamp_ntz, "
                                     "expected_return timestamp_ntz")
    got = {(r.duid, r.outage_date.day): (r.lane, r.unit_lane, r.bar_end, r.width_days)
           for r in timeline_lanes(df, dt.date(2025, 6, 30)).collect()}
    assert got == {
        ("D1", 10): (5, 1, dt.date(2025, 6, 12), 2),
        ("A1", 2): (4, 4, dt.date(2025, 7, 16), 44),
        ("A1", 5): (3, 4, None, None),
        ("B1", 1): (2, 3, dt.date(2025, 6, 3), 2),
        ("C1", 20): (1, 2, dt.date(2025, 6, 20), 0),
    }


def test_load_profile_hours(spark):
    usage = spark.createDataFrame([("Z", [float(i) for i in range(48)]), ("short", [1.0, 2.0])],
                                  "distributor string, usage array<double>")
    short, *rows = load_profile(usage).orderBy("slot").collect()  # nulls first
    assert short.distributor == "short" and set(short[1:]) == {None}
    assert len(rows) == 48 and {r.distributor for r in rows} == {"Z"}
    assert (rows[0].time_start, rows[0].time_end, rows[0].end_hour) == ("00:00:00", "00:30:00", 0.5)
    assert (rows[47].time_start, rows[47].time_end, rows[47].end_hour, rows[47].usage) == ("23:30:00", "00:00:00",
                                                                                            24.0, 47.0)


def test_reserve_outlook_first_run_and_pivot(spark):
    t = dt.datetime
    rows = [(t(2024, 12, 5, 18), dt.date(2024, 12, 6), "NSW1", "Scheduled Demand", 2.0),
            (t(2024, 12, 5, 6), dt.date(2024, 12, 6), "NSW1", "Scheduled Demand", 1.0),
            (t(2024, 12, 5, 6), dt.date(2024, 12, 6), "NSW1", "Scheduled Reserve", 5.0),
            (t(2024, 12, 5, 6), dt.date(2024, 12, 6), "NSW1", "Other", 9.0),
            (t(2024, 12, 5, 6), dt.date(2024, 12, 7), "SA1", "Scheduled Reserve", 3.0)]
    df = spark.createDataFrame(rows, "run_datetime timestamp_ntz, calendar_date date, regionid string, "
                                     "datatype string, datavalue double")
    got = sorted(tuple(r) for r in reserve_outlook(df).collect())
    assert got == [("NSW1", dt.date(2024, 12, 6), "6-Dec-24", 1.0, 5.0), ("SA1", dt.date(2024, 12, 7), "7-Dec-24",
                                                                         None, 3.0)]


def test_read_market_table_filters(spark, data_dir):
    from gridlens.sources.tables import read_market_table

    base = os.path.join(data_dir, "sf0.001")
    start, end = dt.datetime(2025, 6, 29), dt.datetime(2025, 6, 30)
    some = [r.duid for r in spark.read.parquet(f"{base}/unit_scada.parquet").select("duid").distinct().limit(2).collect()]
    df = read_market_table(spark, base, "unit_scada", units=some, start=start, end=end)
    rows = df.agg(F.min("settlementdate"), F.max("settlementdate"), F.countDistinct("duid")).first()
    assert rows[0] > start and rows[1] <= end and rows[2] <= 2
    as_frame = read_market_table(spark, base, "unit_scada", units=spark.createDataFrame([(d,) for d in some], "duid string"),
                                 start=start, end=end)
    assert as_frame.count() == df.count()


def test_attach_region_last_entry_wins(spark):
    from gridlens.operators.fleet import attach_region

    units = spark.createDataFrame([("A",), ("B",), ("C",)], "duid string")
    unit_map = spark.createDataFrame([("A", "NSW", 1), ("B", "QLD", 2), ("A", "VIC", 3), ("B", None, 1)],
                                     "duid string, region string, line long")
    got = {r.duid: r.region for r in attach_region(units, unit_map, "line").collect()}
    assert got == {"A": "VIC", "B": "QLD", "C": None}


def test_incomplete_rows_and_batches(spark):
    from gridlens.operators.archive import complete_batches, drop_incomplete

    df = spark.createDataFrame([("t1", "N", 1.0), ("t1", "Q", None), ("t2", "N", 2.0), ("t2", "Q", 3.0)],
                               "batch string, region string, quote double")
    assert drop_incomplete(df).count() == 3
    assert sorted(r.region for r in complete_batches(df, ["batch"]).collect()) == ["N", "Q"]
    assert {r.batch for r in complete_batches(df, ["batch"]).collect()} == {"t2"}


def test_plan_collection_round_trip(spark, tmp_path):
    schema = "plan_id string, distributors array<string>, contract struct<pricingModel: string>"
    plans = spark.createDataFrame([("p1", ["Ausgrid", "Energex"], ("SINGLE_RATE",)), ("p2", [], None)], schema)
    S.write_plan_collection(plans, str(tmp_path / "plans"))
    back = S.read_plan_collection(spark, str(tmp_path / "plans"), schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in plans.collect())


def test_plan_pages_stop_at_gap_failure_or_empty(spark):
    import json

    from gridlens.operators.retail import explode_plan_pages

    # made-up landed plan pages for the test
    def body(*ids):
        return json.dumps({"data": {"plans": [{"planId": i, "brand": "b"} for i in ids]}})

    t = dt.datetime(2025, 1, 1)
    rows = [(1, "gap", 1, 200, t, body("a")), (2, "gap", 2, 200, t, body("b", "c")), (3, "gap", 4, 200, t, body("d")),
            (4, "nofirst", 2, 200, t, body("e")),
            (5, "fails", 1, 200, t, body("f")), (6, "fails", 2, 500, t, "oops"), (7, "fails", 3, 200, t, body("g")),
            (8, "retried", 1, 503, t, "busy"), (9, "retried", 1, 200, t + dt.timedelta(hours=1), body("h")),
            (10, "empty", 1, 200, t, body()), (11, "empty", 2, 200, t, body("i"))]
    df = spark.createDataFrame(rows, "response_id long, retailer string, page long, status long, "
                                     "fetched_at timestamp_ntz, body string")
    got = sorted((r.retailer, r.page, r.pos, r.plan.planId) for r in explode_plan_pages(df).collect())
    assert got == [("fails", 1, 1, "f"), ("gap", 1, 1, "a"), ("gap", 2, 1, "b"), ("gap", 2, 2, "c"),
                   ("retried", 1, 1, "h")]


def test_an_archive_keeps_its_months_when_a_merge_stops_halfway(spark, tmp_path, monkeypatch):
    from gridlens.plans.jobs import fold_into_archive
    from gridlens.sources import sinks

    path = f"{tmp_path}/archive"
    fold = lambda *rows: fold_into_archive(spark, spark.createDataFrame(rows, "t timestamp_ntz, price double"), path, ["t"], "t")
    may, june, late = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2)
    fold((may, 1.0), (june, 2.0))

    def stop(rows, target, partition_col):
        os.rename(f"{target}/month=2025-06", f"{tmp_path}/lost")  # the old month is gone, the new one not there yet
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_put_partitions", stop)
        with pytest.raises(InterruptedError):
            fold((late, 3.0))
    assert sorted(map(tuple, fold((may, 4.0)).collect())) == [(may, 4.0), (june, 2.0), (late, 3.0)]
