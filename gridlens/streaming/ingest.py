"""Fold arriving dispatch files into an archive, idempotently.

Files landing in a folder are read as a file stream with an explicit schema and
processed with ``trigger(availableNow=True)``: every run takes whatever has
arrived since the last run, in as many micro-batches as needed, and stops.

Each micro-batch is reduced to its distinct rows and anti-joined (null-safe, on
every column) against the archive partitions it touches, so only rows the
archive lacks are appended.  That makes the fold idempotent:

* a batch replayed after a crash between the append and the checkpoint commit
  finds its rows already present and appends nothing;
* a file delivered twice, or overlapping files, add nothing new;
* there is no watermark: a row is never dropped for being late, whatever its age,
  because the anti-join is against the archive, not against streaming state.

Revisions (same key, other values) are different rows and both stay, so the
archive equals the set of distinct rows ever received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources.sinks import path_exists


def _null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        t = left[c].eqNullSafe(right[c])
        cond = t if cond is None else cond & t
    return cond


def ingest_increments(
    spark: SparkSession,
    source_dir: str,
    archive_path: str,
    checkpoint_path: str,
    schema: T.StructType,
    time_col: str = "settlementdate",
    glob: str | None = None,
) -> DataFrame:
    """Fold every file that has arrived in ``source_dir`` into the archive; return the archive.

    The archive is Parquet partitioned by the month of ``time_col``.  Pass the
    same ``checkpoint_path`` on every run so each file is taken once; rerunning
    after a stop resumes where the last committed batch ended.  ``glob`` picks
    entries of ``source_dir`` by name: single files, or folders with all their files.
    """
    cols = [f.name for f in schema.fields]
    stream = spark.readStream.schema(schema).parquet(f"{source_dir.rstrip('/')}/{glob}" if glob else source_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().withColumn("month", F.date_format(time_col, "yyyy-MM"))
        if path_exists(spark, archive_path):
            touched = rows.select("month").distinct()
            existing = spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.StringType())])
                                         ).parquet(archive_path).join(touched, "month", "left_semi")
            rows = rows.join(existing, _null_safe_match(rows, existing, [*cols, "month"]), "left_anti")
        rows.write.mode("append").partitionBy("month").parquet(archive_path)

    query = (stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_archive(spark, archive_path, schema)


def read_archive(spark: SparkSession, archive_path: str, schema: T.StructType) -> DataFrame:
    """Every row of the archive; none before the first file has arrived."""
    if not path_exists(spark, archive_path):
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields]
    full = T.StructType([*schema.fields, T.StructField("month", T.StringType())])
    return spark.read.schema(full).parquet(archive_path).select(*cols)
