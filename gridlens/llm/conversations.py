"""Chat formatting with collapse of cumulative snapshots.

Chat logs often hold one conversation many times, each snapshot one or more turns longer.  Every turn gets a hash of the
conversation up to it; a conversation whose last hash occurs as an earlier turn's hash elsewhere is a prefix of a longer
one and goes.  Equal conversations collapse to the smallest id.  The rest is rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _without_marks(text: Column) -> Column:
    """The text with a space inside every beginning of a template mark; nothing is taken out, so no new mark can form."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Distinct turns in order, each with the running hash of the conversation up to it.

    The running hash combines two 64-bit hashes of position, role and text.  Repeated rows count once; turns with equal
    numbers are ordered by role and text; null roles and texts differ from empty ones.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn"), F.col("role"), F.col("text"))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(order))
    # Nulls are skipped by the hash function, so their pattern is hashed as well.
    parts = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    first, second = F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts)
    return rows.withColumn("prefix_a", F.bit_xor(first).over(upto)).withColumn("prefix_b", F.bit_xor(second).over(upto))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of the conversations that are no prefix of another one, one for each set of equals."""
    prefixes = turn_prefixes(turns).select("conv_id", "place", "prefix_a", "prefix_b")
    last = Window.partitionBy("conv_id")
    prefixes = prefixes.withColumn("n_turns", F.max("place").over(last))
    whole = prefixes.where(F.col("place") == F.col("n_turns")).groupBy("prefix_a", "prefix_b", "n_turns").agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.where(F.col("place") < F.col("n_turns")).select("prefix_a", "prefix_b", F.col("place").alias("n_turns")).distinct()
    return whole.join(inner, ["prefix_a", "prefix_b", "n_turns"], "left_anti").select("conv_id", "n_turns")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text``: the maximal conversations in chat template form.

    A null role is written as ``user``, a null text as empty.  Template marks inside a role or text are broken up and line
    breaks in a role become spaces, so that a turn cannot open another one.  Rows without ``conv_id`` form one conversation.
    """
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "_kept")
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    rows = rows.join(kept, rows["conv_id"].eqNullSafe(kept["_kept"]))
    role = _without_marks(F.translate(F.coalesce("role", F.lit("user")), "\r\n", "  "))
    line = F.concat(F.lit(START), role, F.lit("\n"), _without_marks(F.coalesce("text", F.lit(""))), F.lit(END + "\n"))
    # Sorting needs the original columns: two turns may share a number.
    turn = F.struct(F.col("turn"), F.col("role"), F.col("text"), line.alias("line"))
    return (
        rows.groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.array_join(F.col("turns.line"), "").alias("text"))
    )
