"""Writers: report tables per report date, merged archives, and Hadoop file-system helpers.

Report tables live under ``<root>/reports/<name>/report_date=YYYY-MM-DD`` and
are written with dynamic partition overwrite, so publishing a report date again
replaces exactly that date and nothing else: a rerun, or a restart after a
failure, leaves the same tables.

Archives are partitioned by a coarse time column.  A merge rewrites only the
partitions the incoming rows touch, and it never overwrites a path that the
same plan is reading: the merged partitions are staged first, then copied over.
A merge that stopped while copying is finished by the next one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.session import work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def input_bytes(df: DataFrame) -> int:
    """About how large the files are that ``df`` is read from: of more than a hundred files, a hundred or so are looked up."""
    files = df.inputFiles()
    some = files[::len(files) // 100 + 1]
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in some]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths) * len(files) // max(len(some), 1)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging only; never a caller's path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def report_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/reports/{name}"


def publish(df: DataFrame, root: str, name: str, report_date: dt.date) -> DataFrame:
    """Write ``df`` as report table ``name`` for ``report_date``, replacing that date only.

    Returns the published rows read back (lineage starts at the written table).
    """
    # The date's own folder is overwritten: a table without rows then replaces an earlier one too.
    df.write.mode("overwrite").parquet(f"{report_path(root, name)}/report_date={report_date.isoformat()}")
    return read_report(df.sparkSession, root, name, report_date, df.schema)


def read_report(spark: SparkSession, root: str, name: str, report_date: dt.date,
                schema: T.StructType | None = None) -> DataFrame:
    """Rows of report table ``name`` for ``report_date`` (partition-pruned read)."""
    path = report_path(root, name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("report_date", T.StringType())]))
    return reader.parquet(path).where(F.col("report_date") == report_date.isoformat()).drop("report_date")


def _stage_path(spark: SparkSession, path: str) -> str:
    return work_path(spark, f"_replacing/{hashlib.sha1(path.rstrip('/').encode()).hexdigest()}")


def _put_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def replace_partitions(spark: SparkSession, merged: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions of ``path`` present in ``merged`` (staged first, since ``merged`` may read ``path``).

    The staged rows stay until all partitions are in place.  A job that stops in between leaves them for
    :func:`finish_replacement`, which has to run before ``path`` is merged with anything else.
    """
    stage = _stage_path(spark, path)
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(stage)
    # with the schema given, a table without rows (and so without files) can be read back too
    _put_partitions(spark.read.schema(merged.schema).parquet(stage), path, partition_col)
    remove_own(spark, stage)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType | str, partition_col: str, values: Iterable) -> DataFrame:
    """Rows of the table at ``path`` in the partitions of these values; only their folders are listed and read."""
    folders = [folder for value in values if path_exists(spark, folder := f"{path}/{partition_col}={value}")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def finish_replacement(spark: SparkSession, path: str, partition_col: str) -> None:
    """Put the partitions in place that a stopped :func:`replace_partitions` had staged in full; otherwise do nothing."""
    stage = _stage_path(spark, path)
    fs, folders = _fs(spark, f"{stage}/{partition_col}=*")
    if not path_exists(spark, f"{stage}/_SUCCESS") or not len(fs.globStatus(folders)):
        return
    fields = spark.read.parquet(stage).schema.fields
    # read as text, the partition values keep their folder names
    schema = T.StructType([T.StructField(partition_col, T.StringType()) if f.name == partition_col else f for f in fields])
    _put_partitions(spark.read.schema(schema).parquet(stage), path, partition_col)
