"""Sharding along a Hilbert curve over document metadata.

Each metadata dimension is cut into equally filled bins.  Documents are sorted by the place of their cell on a Hilbert
curve and the order is cut into runs of equal row counts.  Neighbours on the curve are neighbours in every dimension, so a
shard covers a small box and filters on any of the dimensions skip most files by their column statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.common import saved, small, with_running_start

SHARDS = 24
BITS = 4


def hilbert_index(axes: list[str], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with the given whole coordinates, each below ``2 ** bits``.

    Coordinates are first turned cell by cell from the coarsest to the finest level (reflections and exchanges with the
    first axis), then Gray decoded, and their bits are interleaved.
    """
    n = len(axes)
    turns = ", ".join(f"named_struct('q', {1 << b}L, 'i', {i})" for b in range(bits - 1, 0, -1) for i in range(n))
    start = f"array({', '.join(f'cast({a} AS bigint)' for a in axes)})"
    turned = (
        f"aggregate(array({turns}), {start}, (x, s) -> transform(x, (v, j) -> CASE "
        "WHEN (x[s.i] & s.q) != 0 THEN IF(j = 0, v ^ (s.q - 1), v) "
        "WHEN j = 0 OR j = s.i THEN v ^ ((x[0] ^ x[s.i]) & (s.q - 1)) ELSE v END))"
        if bits > 1 else start
    )
    gray = f"transform({turned}, (v, j) -> v)"
    summed = f"transform(array({gray}), x -> transform(x, (v, j) -> aggregate(slice(x, 1, j + 1), 0L, (a, b) -> a ^ b)))[0]"
    levels = ", ".join(f"{1 << b}L" for b in range(bits - 1, 0, -1))
    flip = f"aggregate(array({levels}), 0L, (t, q) -> IF((x[{n - 1}] & q) != 0, t ^ (q - 1), t))" if bits > 1 else "0L"
    places = ", ".join(f"named_struct('b', {b}, 'i', {i})" for b in range(bits - 1, -1, -1) for i in range(n))
    joined = f"aggregate(array({places}), 0L, (h, p) -> h * 2 + (shiftright(x[p.i] ^ t, p.b) & 1))"
    return F.expr(f"transform(array({summed}), x -> transform(array({flip}), t -> {joined})[0])[0]")


def _value_bins(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """Bin of each value of a column with few values: values in order, cut by the rows before them; null last."""
    before = Window.orderBy(F.col(column).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)  # one row per value
    counts = rows.groupBy(column).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    share = F.coalesce(F.sum("n").over(before), F.lit(0)) / total
    return counts.select(F.col(column).alias("_value"), F.floor(share * (1 << bits)).cast("int").alias(f"{column}_bin"))


def shard_rows(
    rows: DataFrame, values: list[str], measures: list[str], shards: int = SHARDS, bits: int = BITS, seed: int = 29
) -> DataFrame:
    """Add ``cell`` (place on the curve), ``shard`` and ``slot`` (place inside the shard, from 0) to a saved table.

    ``values`` are columns with few distinct values, ``measures`` numeric ones.  Shard sizes differ by one row at most.
    Rows of one cell are ordered by a hash of ``doc_id``, so a cell with a third of all rows is split over many tasks.
    """
    for column in values:
        bins = small(saved(_value_bins(rows, column, bits), "value-bins"))
        rows = rows.join(bins, rows[column].eqNullSafe(bins["_value"]), "left").drop("_value")
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    for column in measures:
        bounds = rows.agg(F.percentile_approx(column, cuts, 1000)).first()[0] or []
        above = reduce(lambda a, b: a + b, [(F.col(column) > b).cast("int") for b in bounds], F.lit(0))
        rows = rows.withColumn(f"{column}_bin", F.coalesce(above, F.lit(0)))
    axes = [f"{c}_bin" for c in values + measures]
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)  # one row per cell, a bounded number
    cells = rows.groupBy(*axes).agg(F.count("*").alias("_n")).withColumn("cell", hilbert_index(axes, bits))
    cells = saved(cells.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))), "curve-cells")
    total = cells.agg(F.sum("_n")).first()[0] or 0
    rows = saved(rows.join(small(cells.drop("_n")), axes), "curve-rows")
    rank = F.col("_first") + F.col("start")
    placed = with_running_start(rows, "cell", F.lit(1), seed).withColumn("_rank", rank)
    placed = placed.withColumn("shard", F.floor(F.col("_rank") * shards / total).cast("int") if total else F.lit(0))
    slot = F.col("_rank") - F.floor((F.col("shard").cast("long") * total + shards - 1) / shards)
    return placed.withColumn("slot", slot.cast("long")).drop("_rank", "_first", "start", *axes)


def shard_documents(docs: DataFrame, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, lang, size, text_crc32, cell, shard, slot``.

    The dimensions are source, language and text size.  ``size`` is the text's UTF-8 bytes plus 8; a null text counts as
    empty; null sources and languages are values of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(saved(rows, "shard-input"), ["source", "lang"], ["size"], shards, bits)


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with ``cell``, ``shard`` and ``slot``, all other columns kept.

    The plan is made without the texts.  Equal rows are interchangeable, so one of each is sent to its places in the plan:
    every text moves at most once, copies not at all.  Columns of ``docs`` named like the new ones are replaced.
    """
    row = F.xxhash64(*[docs[c] for c in docs.columns])
    text = F.coalesce(docs["text"], F.lit(""))
    light = docs.select(row.alias("doc_id"), "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"))
    plan = saved(shard_rows(saved(light, "shard-input"), ["source", "lang"], ["size"], shards), "shard-plan")
    plan = plan.select(F.col("doc_id").alias("row"), "cell", "shard", "slot")
    single = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), row.alias("row")).dropDuplicates(["row"])
    kept = [c for c in docs.columns if c not in ("cell", "shard", "slot")]
    return single.join(plan, "row").select(*[F.col("document").getField(c).alias(c) for c in kept], "cell", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, files_per_shard: int = 8) -> None:
    """Write the documents to one folder per shard, rows in curve order within each file.

    A shard's run is cut by slot into ``files_per_shard`` files, so that no task writes a whole shard.
    """
    size = docs.count() // (shards * files_per_shard) + 1
    rows = sharded_documents(docs, shards)
    piece = F.floor(rows["slot"] / size)
    rows = rows.repartition(shards * files_per_shard, "shard", piece).sortWithinPartitions("shard", "slot")
    rows.write.partitionBy("shard").parquet(path)
