"""Connected components of a link table, found by joins and aggregates only.

In every round each node hangs itself below the smallest neighbour, chains are followed to their ends by doubling, and the
links move to the ends.  Links inside one component vanish, so few rounds are needed even for long chains, and no
component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import materialize


def _ends(parents: DataFrame) -> DataFrame:
    """``id, root`` with every root followed until it hangs below no other; each pass doubles the way."""
    while True:
        above = parents.select(F.col("id").alias("root"), F.col("root").alias("_above"))
        higher = parents.join(above, "root", "left")
        if higher.where(F.col("_above").isNotNull()).isEmpty():
            return parents
        parents = materialize(higher.select("id", F.coalesce("_above", "root").alias("root")))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` for every node of the links ``a, b``: the smallest node that links lead to, in either direction."""
    tidy = lambda rows: materialize(
        rows.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = tidy(links)
    roots = links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("id"), F.col("a").alias("root"))
    while not links.isEmpty():
        hung = _ends(materialize(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))))
        moved = lambda rows, column: rows.join(
            hung.select(F.col("id").alias(column), F.col("root").alias("_to")), column, "left").withColumn(
            column, F.coalesce("_to", column)).drop("_to")
        roots = materialize(moved(roots, "root"))
        links = tidy(moved(moved(links, "a"), "b"))
    return roots.select("id", "root")
