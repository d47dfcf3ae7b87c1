"""Outage alerts while telemetry files arrive: when units drop out and come back, and by how many megawatts.

Readings are kept per day.  A batch sums up each unit's day that it brings readings for: the first and the last value, and the
alerts in between.  This small table gives the alerts of those days, and of each unit's next day with readings, whose first
reading is compared with an earlier one.  Late and revised readings of any age so add, move or withdraw alerts, and a batch
that is processed twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.sources.sinks import finish_replacement, replace_partitions
from gridlens.sources.tables import SCHEMAS
from gridlens.streaming.generation import keep_readings, kept_readings

READING = "struct<settlementdate: timestamp_ntz, scadavalue: double>"
DAYS_SCHEMA = f"duid string, first {READING}, last {READING}, alerts array<struct<alert_time: timestamp_ntz, event: string, mw: double>>, day date"
ALERT_SCHEMA = "duid string, alert_time timestamp_ntz, event string, mw double, day date"


def alert(time: Column, now: Column, before: Column, low_mw: float) -> Column:
    """The alert of a reading whose unit's previous value is ``before`` (NULL if there is none); NULL if it gives none."""
    event = F.when((now < low_mw) & (before.isNull() | (before >= low_mw)), "out").when((now >= low_mw) & (before < low_mw), "back")
    return F.when(event.isNotNull(), F.struct(time.alias("alert_time"), event.alias("event"), F.when(now >= low_mw, now).otherwise(before).alias("mw")))


def unit_days(readings: DataFrame, low_mw: float) -> DataFrame:
    """``duid, first, last, alerts, day``: a unit's first and last reading of a day, and the alerts after the first one.

    ``readings`` hold whole days, one row per unit and time.
    """
    order = Window.partitionBy("duid", "day").orderBy("settlementdate")
    reading, before = F.struct("settlementdate", "scadavalue"), F.col("_before")
    rows = readings.where(F.col("scadavalue").isNotNull()).withColumn("_before", F.lag("scadavalue").over(order))
    later = F.when(before.isNotNull(), alert(F.col("settlementdate"), F.col("scadavalue"), before, low_mw))
    return rows.groupBy("duid", "day").agg(F.min(reading).alias("first"), F.max(reading).alias("last"), F.collect_list(later).alias("alerts")).select(
        "duid", "first", "last", "alerts", "day")


def follow_outages(
    spark: SparkSession, source_dir: str, units: DataFrame, root: str, low_mw: float = 5.0, files_per_batch: int = 1000
) -> DataFrame:
    """Take every telemetry file that has arrived in ``source_dir`` since the last run; return all alerts as they stand.

    ``units`` has ``duid, name, region``.  The alerts table under ``root`` is brought up to date with every batch, so it can
    be read while the stream runs.  Readings and the stream's progress are kept there too; pass the same folder every time.
    """
    readings_path, days_path, alerts_path = (f"{root}/{name}" for name in ("readings", "unit_days", "alerts"))

    def update(batch: DataFrame, batch_id: int) -> None:
        days = keep_readings(batch.join(units.select("duid"), "duid", "left_semi"), readings_path)
        finish_replacement(spark, days_path, "day")
        found = unit_days(kept_readings(spark, readings_path, days), low_mw)
        replace_partitions(spark, found.hint("rebalance", "day"), days_path, "day")

        order = Window.partitionBy("duid").orderBy("day")  # one row per unit and day
        known = spark.read.schema(DAYS_SCHEMA).parquet(days_path)
        known = known.withColumn("_before", F.lag("last.scadavalue").over(order)).withColumn("next_day", F.lead("day").over(order))
        touched = spark.createDataFrame([(day,) for day in days], "day date")
        following = known.join(F.broadcast(touched), "day", "left_semi").where(F.col("next_day").isNotNull()).select("next_day").distinct()
        changed = sorted({*days, *(row.next_day for row in following.collect())})
        opening = F.array_compact(F.array(alert(F.col("first.settlementdate"), F.col("first.scadavalue"), F.col("_before"), low_mw)))
        events = known.join(F.broadcast(spark.createDataFrame([(day,) for day in changed], "day date")), "day", "left_semi").select(
            "duid", F.inline(F.concat(opening, "alerts")), "day")
        # An empty row per day replaces the alerts of a day that has none any more.
        blank = spark.createDataFrame([(day,) for day in changed], "day date").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in events.schema.fields[:-1]], "day")
        replace_partitions(spark, events.union(blank).hint("rebalance", "day"), alerts_path, "day")

    stream = spark.readStream.schema(SCHEMAS["unit_scada"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(alerts_path).where(F.col("duid").isNotNull())
    return alerts.join(units.select("duid", "name", "region"), "duid").select("duid", "alert_time", "event", "mw", "name", "region")
