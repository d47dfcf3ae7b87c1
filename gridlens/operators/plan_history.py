"""What changed between successive lists of retail plans: plans added or withdrawn, and every changed detail."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_details(value: object, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and text of every value inside a parsed plan; null counts as absent, empty lists and objects as values."""
    if isinstance(value, dict) and value:
        for key, inner in value.items():
            yield from plan_details(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list) and value:
        for place, inner in enumerate(value):
            yield from plan_details(inner, f"{path}[{place}]")
    elif isinstance(value, Decimal):
        text = f"{value:f}"
        text = text.rstrip("0").rstrip(".") if "." in text else text
        yield path, "0" if text == "-0" else text
    elif value is not None:
        yield path, value if isinstance(value, str) else json.dumps(value)


def _details(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for plan in batch.to_dict("records"):
            parsed = json.loads(plan.pop("plan") or "null", parse_float=Decimal, parse_int=Decimal)
            parsed = {k: v for k, v in parsed.items() if k != "planId"} if isinstance(parsed, dict) else parsed
            rows += [(*plan.values(), path, text) for path, text in [(None, None), *plan_details(parsed)]]
        yield pd.DataFrame(rows, columns=["retailer", "list", "pos", "path", "value"])


def plan_changes(plans: DataFrame) -> DataFrame:
    """One row per difference between a retailer's list of plans and the list before it.

    ``plans`` has ``retailer, list`` (numbered without gaps), ``pos`` (the plan's place, which identifies it across lists)
    and ``plan``, its JSON text.  Output: ``retailer, list, pos, change, path, old_value, new_value``.  A plan on one side
    only is ``added`` or ``withdrawn``, without a path; otherwise every value that differs, or is there on one side only,
    gives a row ``changed``.  The plan's id is not compared.
    """
    # Every plan also has a row without a path, which tells whether the plan is there at all.
    details = plans.select("retailer", F.col("list").cast("long").alias("list"), F.col("pos").cast("int").alias("pos"), "plan").mapInPandas(
        _details, "retailer string, list long, pos int, path string, value string")
    last = plans.groupBy("retailer").agg(F.max("list").alias("_last"), F.min("list").alias("_first"))
    side = lambda name: F.max(F.when(F.col("_new") == (name == "new"), F.struct("value"))).alias(name)
    # A value counts as new in its own list and as old in the next one.
    both = details.withColumn("_new", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "list", F.col("list") + F.when(F.col("_new"), 0).otherwise(1))
    compared = both.join(last, "retailer").where((F.col("list") > F.col("_first")) & (F.col("list") <= F.col("_last"))).groupBy(
        "retailer", "list", "pos", "path").agg(side("old"), side("new"))
    there = compared.where(F.col("path").isNull()).select(
        "retailer", "list", "pos", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed").alias("change"))
    rows = compared.join(there, ["retailer", "list", "pos"])
    whole = F.col("path").isNull() & (F.col("change") != "changed")
    detail = F.col("path").isNotNull() & (F.col("change") == "changed") & ~F.col("old").eqNullSafe(F.col("new"))
    return rows.where(whole | detail).select(
        "retailer", "list", "pos", "change", "path", F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))
