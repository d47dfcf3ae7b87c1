"""Helpers shared by the text operators: saved tables, size-checked joins and running totals without a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import fresh_work_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows up to which a side of a join may be broadcast; the rows joined this way hold a few numbers each.
BROADCAST_ROWS = 500_000
#: Parts into which a group is cut for running totals.
ORDER_PARTS = 1024


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back, so that later steps and retries reuse it."""
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcast if it has at most ``limit`` rows; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def rows_with_id(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is among the rows of ``keys``; null matches null.

    Up to ``BROADCAST_ROWS`` ids go to the documents, so that the texts need no shuffle.
    """
    keys = small(saved(keys.select(F.col("doc_id").alias("_key")).distinct(), "kept-ids"))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_key"]), "left_semi")


def smallest_hashes(rows: DataFrame, count: int) -> DataFrame:
    """``order`` of a bounded sample: the ``count`` smallest distinct values, to choose texts by without sorting texts."""
    return F.broadcast(saved(rows.select("order").distinct().orderBy("order").limit(count), "sampled-hashes"))


def seeded_order(doc_id: Column, seed: int, parts: int = ORDER_PARTS) -> tuple[Column, Column]:
    """Part and hash by which :func:`with_running_start` orders documents."""
    order = F.xxhash64(F.lit(seed), doc_id)
    return F.pmod(order, F.lit(parts)).alias("part"), order.alias("order")


def with_running_start(rows: DataFrame, group: str, amount: Column, seed: int, parts: int = ORDER_PARTS) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the rows of the same group that come earlier in a seeded order.

    The order is by a hash of ``doc_id``.  A group is cut into ``parts`` by that hash; running sums are taken per part
    and shifted by the totals of the parts before, so a group with a third of all rows is spread over many tasks.
    ``rows`` is read twice and should be a saved table.
    """
    part, order = seeded_order(F.col("doc_id"), seed, parts)
    rows = rows.withColumn("_order", order).withColumn("_part", part).withColumn("_amount", amount)
    before = Window.partitionBy("_group").orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_cut")).agg(F.sum("_amount").alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .drop("_total")
    )
    inside = Window.partitionBy(group, "_part").orderBy("_order", "doc_id", "_amount").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(offsets, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_cut")))
        .withColumn("start", F.col("_offset") + F.col("_inside"))
        .drop("_order", "_part", "_amount", "_group", "_cut", "_offset", "_inside")
    )
