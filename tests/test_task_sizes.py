"""Work on large tables is dealt over all shuffle partitions, and streams read only the days that a batch touches."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from gridlens.operators import dispatch as D
from gridlens.operators import fleet, sequences
from gridlens.sources.tables import SCHEMAS
from gridlens.streaming.alerts import follow_outages

AT = dt.datetime(2025, 6, 1, 10, 0)


def _table(spark, name, **values):
    return spark.createDataFrame([tuple(values.get(f.name) for f in SCHEMAS[name].fields)], SCHEMAS[name])


def _dispatch(spark):
    return _table(spark, "dispatch_load", settlementdate=AT, duid="A1", intervention=0, initialmw=1.0, totalcleared=1.0, availability=1.0)


def _offers(spark):
    return _table(spark, "day_offers", duid="A1", bidtype="ENERGY", settlementdate=AT.date(), offerdate=AT, entrytype="DAILY")


def _bids(spark):
    offers = _table(spark, "interval_offers", duid="A1", bidtype="ENERGY", settlementdate=AT.date(), offerdate=AT, interval_datetime=AT, maxavail=1.0)
    return D.interval_bids(offers, _offers(spark))


def test_ownership_sums_telemetry_before_joining_it(spark):
    register = spark.createDataFrame([("r.xlsx", 1, 1, "A1", "Owner", "NSW1", 10.0)],
                                     "file_name string, workbook_id long, row_no long, duid string, owner string, region string, capacity_mw double")
    owners = fleet.ownership(register, _table(spark, "unit_scada", settlementdate=AT, duid="A1", scadavalue=6.0))
    assert "LeftSemi" not in owners._jdf.queryExecution().optimizedPlan().toString()
    assert owners.select("energy_mwh", F.col("n_units")).collect() == [(6.0, 1)]


@pytest.fixture
def landed(spark, tmp_path, monkeypatch):
    """A reader of one-row tables from files, which are large beside the bytes that one task is given."""
    monkeypatch.setattr(sequences, "TASK_BYTES", 50)

    def read(table):
        table.write.parquet(path := str(tmp_path / uuid.uuid4().hex))
        return spark.read.schema(table.schema).parquet(path)

    return read


def test_larger_dispatch_tables_get_more_tasks(spark, landed):
    least = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = D.effective_dispatch(landed(_dispatch(spark)))
    assert rows.rdd.getNumPartitions() > least
    assert D.flag_offline(rows).rdd.getNumPartitions() > least


def test_a_later_batch_leaves_kept_readings_as_they_are(spark, tmp_path):
    units = spark.createDataFrame([("A1", "Unit 1", "NSW")], "duid string, name string, region string")
    found = []
    for number, mw in enumerate((6.0, 1.0)):
        time = AT + dt.timedelta(minutes=5 * number)
        _table(spark, "unit_scada", settlementdate=time, duid="A1", scadavalue=mw).write.parquet(str(tmp_path / "landed" / str(number)))
        alerts = follow_outages(spark, str(tmp_path / "landed" / "*"), units, str(tmp_path / "state")).collect()
        found.append(set((tmp_path / "state" / "readings").glob("day=*/*.parquet")))
    assert found[0] and found[0] < found[1]
    assert alerts == [("A1", time, "out", 6.0, "Unit 1", "NSW")]
