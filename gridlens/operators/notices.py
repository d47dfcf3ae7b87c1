"""Market-notice selection, tagging and quarterly counts.

Tagging is pure column expressions (ordered ``CASE WHEN`` chains), so a notice
table of any size is tagged in one narrow pass; counting uses a grouped
aggregate with partial aggregation, then a small quarter x level spine for the
zero fill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.text import contains_any, first_match
from gridlens.operators.components import connected_components

RESERVE_TYPE = "RESERVE NOTICE"
LEVELS = ["LRC", "LOR1", "LOR2", "LOR3"]

# region named in a headline: region code, "<code> Region", "<code>1", or full name
HEADLINE_REGIONS = [
    ("NSW", ("nsw region", "nsw1", "new south wales")),
    ("QLD", ("qld region", "qld1", "queensland")),
    ("SA", ("sa region", "sa1", "south australia")),
    ("VIC", ("vic region", "vic1", "victoria")),
    ("TAS", ("tas region", "tas1", "tasmania")),
]

# reserve level in a headline (selection rules)
HEADLINE_LEVELS = [
    ("LRC", ("lrc", "low reserve condition")),
    ("LOR1", ("lor1", "lor 1")),
    ("LOR2", ("lor2", "lor 2")),
    ("LOR3", ("lor3", "lor 3")),
]

# action tag of a headline, in priority order
ACTION_TAGS = [
    ("Amendment", ("amend",)),
    ("Revision", ("revis",)),
    ("Update", ("upadte", "update")),
    ("Correction", ("correction",)),
    ("Cancellation", ("cancellation",)),
    ("Actual", ("actual",)),
    ("Forecast", ("forecast",)),
]

# level tag of a headline (tagging rules)
LEVEL_TAGS = [
    ("LRC", ("lrc", "lack of reserve condition")),
    ("LOR1", ("lor1", "lor 1")),
    ("LOR2", ("lor2", "lor 2")),
    ("LOR3", ("lor3", "lor 3")),
]

# direction tag of a headline
DIRECTION_TAGS = [
    ("Cancellation", ("cancellation",)),
    ("Update", ("update",)),
    ("Possible Intervention", ("possible intervention",)),
    ("Direction", ("direction",)),
]

# first region mentioned in a notice body (unanchored substrings)
BODY_REGIONS = [
    ("Inter-regional", ("inter regional", "inter-regional")),
    ("SA", ("sa", "south australia")),
    ("VIC", ("vic", "victoria")),
    ("NSW", ("nsw", "new south wales")),
    ("QLD", ("qld", "queensland")),
    ("TAS", ("tas", "tasmania")),
]

ACTUAL_EXCLUDES = ("cancellation", "correction")
FORECAST_EXCLUDES = ("cancellation", "correction", "update", "upadte", "revis", "amend")


def distinct_notices(notices: DataFrame) -> DataFrame:
    """Exact repeats collapse to one row."""
    return notices.distinct()


def _with_region_level(df: DataFrame) -> DataFrame:
    head = F.col("externalreference")
    return df.select("noticeid", "effectivedate",
                     first_match(head, HEADLINE_REGIONS).alias("region"),
                     first_match(head, HEADLINE_LEVELS).alias("level"),
                     "externalreference")


def actual_notices(notices: DataFrame) -> DataFrame:
    """Reserve notices declaring an actual shortfall, with region and level from the headline."""
    head = F.col("externalreference")
    keep = ((F.col("typeid") == RESERVE_TYPE) & F.lower(head).rlike(r"^\s*actual")
            & ~contains_any(head, ACTUAL_EXCLUDES))
    return _with_region_level(distinct_notices(notices).where(keep)).dropDuplicates(["noticeid"])


def forecast_notices(notices: DataFrame) -> DataFrame:
    """Reserve notices forecasting a shortfall, without cancellations, corrections, updates, revisions, amendments."""
    head = F.col("externalreference")
    keep = ((F.col("typeid") == RESERVE_TYPE) & contains_any(head, ["forecast"])
            & ~contains_any(head, FORECAST_EXCLUDES))
    return _with_region_level(distinct_notices(notices).where(keep)).dropDuplicates(["noticeid"])


def tag_lor(notices: DataFrame) -> DataFrame:
    head = F.col("externalreference")
    return notices.select("noticeid", first_match(head, ACTION_TAGS, "N/A").alias("action"),
                          first_match(head, LEVEL_TAGS, "N/A").alias("level")).dropDuplicates(["noticeid"])


def tag_direction(notices: DataFrame) -> DataFrame:
    return notices.select("noticeid", first_match(F.col("externalreference"), DIRECTION_TAGS, "N/A").alias(
        "direction_tag")).dropDuplicates(["noticeid"])


def tag_region(notices: DataFrame) -> DataFrame:
    return notices.select("noticeid", first_match(F.col("reason"), BODY_REGIONS, "N/A").alias(
        "region_tag")).dropDuplicates(["noticeid"])


# topics of the notice browser besides reserve shortfalls, by text in the headline
TOPICS = {
    "MSL": ("minimum system load", "msl"),
    "RERT": ("reliability and emergency reserve trader", "rert"),
    "PSS": ("power system security", "system strength"),
}
TOPIC_ACTIONS = [("Cancellation", ("cancellation",)), ("Forecast", ("forecast",)), ("Direction", ("direction",))]


def notice_topics(notices: DataFrame) -> DataFrame:
    """One row per notice and topic it concerns, with the action and region that the topic's tags give."""
    head = F.col("externalreference")
    general = first_match(head, TOPIC_ACTIONS, "N/A")
    actions = {"MSL": general, "RERT": general, "PSS": first_match(head, DIRECTION_TAGS, "N/A")}
    found = [F.when(first_match(head, LEVEL_TAGS, "N/A") != "N/A",
                    F.struct(F.lit("LOR").alias("topic"), first_match(head, ACTION_TAGS, "N/A").alias("action")))]
    found += [F.when(contains_any(head, words), F.struct(F.lit(topic).alias("topic"), actions[topic].alias("action")))
              for topic, words in TOPICS.items()]
    rows = notices.dropDuplicates(["noticeid"]).select(
        "noticeid", "effectivedate", first_match(F.col("reason"), BODY_REGIONS, "N/A").alias("region"),
        F.explode(F.array_compact(F.array(*found))).alias("t"))
    return rows.select("noticeid", "t.topic", "effectivedate", "t.action", "region")


def notice_references(notices: DataFrame) -> DataFrame:
    """``noticeid, number``: every notice number that a notice's text refers to, as text; repeats count once."""
    numbers = F.regexp_extract_all("reason", F.lit(r"(?i)market notice\s+([0-9]+)"), F.lit(1))
    return notices.select("noticeid", F.explode(numbers).alias("number")).distinct()


def notice_threads(notices: DataFrame, references: DataFrame) -> DataFrame:
    """The thread of every notice and the thread's latest notice with its action and level.

    ``references`` holds ``noticeid, referred``.  Notices that refer to each other, over any number of steps, form one
    thread, named by its smallest number.  References to notices that are not in the table link nothing.
    """
    notices = notices.where(F.col("noticeid").isNotNull()).dropDuplicates(["noticeid"])
    known = notices.select(F.col("noticeid").alias("b"))
    links = references.select(F.col("noticeid").alias("a"), F.col("referred").cast("long").alias("b")).join(known, "b", "left_semi")
    roots = connected_components(links).select(F.col("id").alias("noticeid"), F.col("root").alias("thread_id"))
    placed = notices.select("noticeid", "effectivedate").join(roots, "noticeid", "left").withColumn(
        "thread_id", F.coalesce("thread_id", "noticeid"))
    threads = placed.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("thread_size"), F.max(F.struct("effectivedate", "noticeid"))["noticeid"].alias("last_noticeid"))
    tags = tag_lor(notices).select(
        F.col("noticeid").alias("last_noticeid"), F.col("action").alias("last_action"), F.col("level").alias("last_level"))
    return placed.join(threads.join(tags, "last_noticeid"), "thread_id").select(
        "noticeid", "thread_id", "thread_size", "last_noticeid", "last_action", "last_level")


def tag_table(notices: DataFrame) -> DataFrame:
    """Distinct complete notices with all four tags."""
    complete = notices.distinct().na.drop(how="any")
    head, body = F.col("externalreference"), F.col("reason")
    return complete.select(
        "noticeid", "effectivedate", "typeid", "externalreference", "reason",
        first_match(head, ACTION_TAGS, "N/A").alias("action"),
        first_match(head, LEVEL_TAGS, "N/A").alias("level"),
        first_match(head, DIRECTION_TAGS, "N/A").alias("direction_tag"),
        first_match(body, BODY_REGIONS, "N/A").alias("region_tag"),
    )


def quarter_spine(first: F.Column, last: F.Column) -> F.Column:
    """Array of quarter starts from the quarter of ``first`` to that of ``last``."""
    return F.sequence(F.trunc(first, "quarter"), F.trunc(last, "quarter"), F.expr("INTERVAL 3 MONTHS"))


def quarterly_counts(actual: DataFrame, levels=LEVELS) -> DataFrame:
    """Notices per quarter and level over the full quarter range, zero-filled."""
    rated = actual.where(F.col("level").isNotNull()).withColumn("quarter", F.trunc(F.to_date("effectivedate"), "quarter"))
    counts = rated.groupBy("quarter", "level").agg(F.count(F.lit(1)).alias("n"))
    spine = rated.agg(F.min("quarter").alias("lo"), F.max("quarter").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(quarter_spine(F.col("lo"), F.col("hi"))).alias("quarter"),
        F.array(*[F.lit(x) for x in levels]).alias("_levels"),
    ).select("quarter", F.explode("_levels").alias("level"))
    return spine.join(counts, ["quarter", "level"], "left").select(
        "quarter", "level", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def located_counts(actual: DataFrame, forecast: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Quarterly counts of actual and forecast notices with a region, in ``[start, end)``, zero-filled."""
    def scoped(df: DataFrame, kind: str) -> DataFrame:
        return df.where(F.col("region").isNotNull()
                        & (F.col("effectivedate") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("effectivedate") < F.lit(end).cast("timestamp_ntz"))).select(
            F.trunc(F.to_date("effectivedate"), "quarter").alias("quarter"), F.lit(kind).alias("kind"))
    both = scoped(actual, "actual").unionByName(scoped(forecast, "forecast"))
    counts = both.groupBy("quarter", "kind").agg(F.count(F.lit(1)).alias("n"))
    last_day = end - dt.timedelta(days=1)
    spine = actual.sparkSession.range(1).select(
        F.explode(quarter_spine(F.lit(start), F.lit(last_day))).alias("quarter"),
        F.array(F.lit("actual"), F.lit("forecast")).alias("_k"),
    ).select("quarter", F.explode("_k").alias("kind"))
    return spine.join(counts, ["quarter", "kind"], "left").select(
        "quarter", "kind", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def stacked(counts: DataFrame, levels=LEVELS) -> DataFrame:
    """Lower and upper cumulative bounds of level counts within each quarter."""
    order = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col("level"))
    w = Window.partitionBy("quarter").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    ceiling = F.sum("n").over(w)
    return counts.select("quarter", "level", (ceiling - F.col("n")).cast("long").alias("floor"),
                         ceiling.cast("long").alias("ceiling"))
