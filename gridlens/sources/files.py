"""Readers for landed files: unit series, price feeds, backfill folders and snapshots.

Every reader hands the folder or glob to Spark's file sources, so the files are
listed once and read in parallel by the executors; only file *names* (never
rows) reach the driver, and only where the choice of file is the point (the
newest snapshot, the one-file rule of a backfill folder).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import trading_timestamp_text

# file-name pattern of a unit series: the unit id, a number where a long series is split, and the extension
SERIES_NAME = r"^(.+?)(?:\.\d+)?\.(?:csv|tsv|txt)$"

# time format of the western price feed, e.g. 09-Oct-2024 10:30
FEED_TIME_FORMAT = "dd-MMM-yyyy HH:mm"

# markets whose backfill folder must hold exactly one file; other markets take every file
SINGLE_FILE_MARKETS = ("NEM", "WEM")


def _typed(c: Column, dtype: str) -> Column:
    """Cast text to ``dtype``; unparsable values become null instead of failing the job."""
    if dtype.startswith("timestamp"):
        return F.try_to_timestamp(c).cast("timestamp_ntz")
    return c.try_cast(dtype)


def read_series_csv(spark: SparkSession, path: str, columns: Mapping[str, str], sep: str = ",",
                    unit_col: str = "duid") -> DataFrame:
    """Read comma- or tab-separated unit series with a header row.

    ``columns`` maps the header names to keep onto Spark types; other columns are
    dropped before any parsing.  The unit id is the file name without its
    extension (from the file source's hidden ``_metadata`` column), so one scan
    covers a whole folder of per-unit files.
    """
    raw = spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    name = F.regexp_extract(F.col("_metadata.file_name"), SERIES_NAME, 1)
    return raw.select(name.alias(unit_col), *[_typed(F.col(f"`{c}`"), t).alias(c) for c, t in columns.items()])


def read_price_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a three-column price feed by position: time, price, demand.

    The header names are ignored (the feed renames them between releases); the
    time text looks like ``09-Oct-2024 10:30``.
    """
    raw = spark.read.option("header", True).csv(path)
    first3 = raw.columns[:3]
    if len(first3) != 3:
        raise ValueError(f"price feed {path} has {len(raw.columns)} columns, expected 3")
    t, p, d = (F.col(f"`{c}`") for c in first3)
    return raw.select(
        F.try_to_timestamp(F.trim(t), F.lit(FEED_TIME_FORMAT)).cast("timestamp_ntz").alias("datestamp"),
        p.try_cast("double").alias("price"),
        d.try_cast("double").alias("demand"))


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Paths of the files in ``folder`` matching ``glob``, one row each (contents are not read)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
            .select(F.col("path"), F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name")))


def read_backfill_folder(spark: SparkSession, folder: str, market: str) -> DataFrame:
    """Load a manual backfill folder of CSV files with a header row.

    For the NEM and WEM the folder must hold exactly one file (the span to
    patch); for the third market every file in it is read.  A wrong file count
    raises instead of silently merging stale files.
    """
    df = spark.read.option("header", True).csv(folder).withColumn("source_file", F.col("_metadata.file_name"))
    if market.upper() in SINGLE_FILE_MARKETS:
        files = df.inputFiles()
        if len(files) != 1:
            raise ValueError(f"{market} backfill folder {folder} must hold exactly one file, found {len(files)}")
    return df


def latest_file(spark: SparkSession, folder: str, glob: str = "*") -> str:
    """The path in ``folder`` whose file name sorts last (one value reaches the driver)."""
    row = list_files(spark, folder, glob).agg(F.max_by("path", "file_name").alias("path")).first()
    if row is None or row["path"] is None:
        raise FileNotFoundError(f"no file matching {glob} in {folder}")
    return row["path"]


def read_latest_snapshot(spark: SparkSession, folder: str, glob: str = "*.csv",
                         date_pattern: str = r"(\d{4}-\d{2}-\d{2})", date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read the snapshot file whose name sorts last and add the snapshot date taken from its name."""
    path = latest_file(spark, folder, glob)
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    day = F.try_to_timestamp(F.regexp_extract(F.col("_metadata.file_name"), date_pattern, 1), F.lit(date_format))
    return df.withColumn("snapshot_date", F.to_date(day))


def dated_links(links: DataFrame, suffix: str = r"(\d{6})\.xlsx$", date_format: str = "yyMMdd") -> DataFrame:
    """Add ``file_date`` to each link from the date in its name suffix (``...YYMMDD.xlsx``)."""
    stamp = F.regexp_extract("url", suffix, 1)
    return links.withColumn("file_date", F.to_date(F.try_to_timestamp(stamp, F.lit(date_format))))


def first_n_files(links: DataFrame, n: int) -> DataFrame:
    """The first ``n`` links in listing order (page, then position), each dated from its name.

    A top-N by listing order is the feature here: a daily run fetches only the
    newest few files a listing page offers.
    """
    return dated_links(links.orderBy("page_id", "pos").limit(n))


def trading_rows(rows: DataFrame, file_date: str = "file_date", time_text: str = "time_of_day") -> DataFrame:
    """Give rows of a daily trading file a timestamp: file date plus time, early hours on the next day."""
    return rows.withColumn("datestamp", trading_timestamp_text(file_date, time_text))


def write_plan_collection(plans: DataFrame, path: str) -> None:
    """Write plans (nested columns kept) as a JSON-lines collection, replacing an earlier one."""
    plans.write.mode("overwrite").json(path)


def read_plan_collection(spark: SparkSession, path: str, schema, multiline: bool = False) -> DataFrame:
    """Read a JSON collection of nested plans with an explicit schema.

    ``multiline`` reads files that each hold one JSON document (an array or an
    object spread over lines); JSON-lines files are split across tasks.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)
