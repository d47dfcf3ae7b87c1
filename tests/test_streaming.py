"""Streaming fold of dispatch files into the archive: late rows kept, replays change nothing."""

import datetime as dt

from gridlens.sources.tables import SCHEMAS
from gridlens.streaming.ingest import ingest_increments

SCHEMA = SCHEMAS["region_dispatch"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_fold_is_a_set_union_and_replay_safe(spark, tmp_path):
    t = dt.datetime(2025, 6, 1, 0, 5)
    src = tmp_path / "landed"
    first = [(t, "NSW1", 0, 50.0, 7000.0), (t, "NSW1", 0, 50.0, 7000.0), (t, "SA1", 0, None, 1500.0)]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(str(src / "b1"))
    archive, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    got = ingest_increments(spark, str(src / "*"), archive, ckpt, SCHEMA)
    assert len(_rows(got)) == 2
    # a late row a year old, a revised price for an existing key and a repeat of an archived row
    late = [(t - dt.timedelta(days=365), "VIC1", 0, 30.0, 4000.0), (t, "NSW1", 0, 55.0, 7000.0),
            (t, "SA1", 0, None, 1500.0)]
    spark.createDataFrame(late, SCHEMA).coalesce(1).write.parquet(str(src / "b2"))
    got = ingest_increments(spark, str(src / "*"), archive, ckpt, SCHEMA)
    expected = _rows(spark.createDataFrame(first + late, SCHEMA).distinct())
    assert _rows(got) == expected
    # a restart with nothing new, then a replay of every file under a fresh checkpoint
    assert _rows(ingest_increments(spark, str(src / "*"), archive, ckpt, SCHEMA)) == expected
    assert _rows(ingest_increments(spark, str(src / "*"), archive, str(tmp_path / "ckpt2"), SCHEMA)) == expected


def test_tables_landed_as_folders_are_folded_too(spark, tmp_path):
    row = (dt.datetime(2025, 6, 1, 0, 5), "NSW1", 0, 50.0, 7000.0)
    fold = lambda: _rows(ingest_increments(
        spark, str(tmp_path / "landed"), str(tmp_path / "archive"), str(tmp_path / "progress"), SCHEMA, glob="region_dispatch*.parquet"))
    other = spark.createDataFrame([("x",)], "name string")
    other.write.parquet(str(tmp_path / "landed" / "other.parquet"))
    assert fold() == []
    spark.createDataFrame([row], SCHEMA).write.parquet(str(tmp_path / "landed" / "region_dispatch.parquet"))
    assert fold() == [row]
