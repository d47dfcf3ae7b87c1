"""When the output a unit can reach changed for longer: stretches of days with one level each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import interval_day
from gridlens.functions.numeric import no_nan


def cheapest_stretches(values: np.ndarray, price: float) -> list[int]:
    """First positions of the stretches with the lowest cost: squared distances from stretch means, plus ``price`` each.

    The best division up to every position follows from the best ones before it.  Of equally cheap divisions the one with
    fewer stretches counts.
    """
    values = values - values.mean()
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values**2))
    cost, count, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        lengths = end - np.arange(end)
        inside = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / lengths
        total = cost[:end] + np.maximum(inside, 0) + price
        equal = np.flatnonzero(total <= total.min() + 1e-9 * (1 + squares[-1]))
        start[end] = equal[count[equal].argmin()]
        cost[end], count[end] = total[start[end]], count[start[end]] + 1
    firsts, end = [], len(values)
    while end:
        end = start[end]
        firsts.append(int(end))
    return firsts[::-1]


def _stretches(share: float):
    def divide(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.sort_values("day", ignore_index=True)
        firsts = cheapest_stretches(unit["peak"].to_numpy(), share * unit["capacity"].iloc[0] ** 2)
        parts = [unit.iloc[a:b] for a, b in zip(firsts, [*firsts[1:], len(unit)])]
        levels = [part["peak"].mean() for part in parts]
        return pd.DataFrame({
            "duid": unit["duid"].iloc[0], "from_day": [p["day"].iloc[0] for p in parts], "to_day": [p["day"].iloc[-1] for p in parts],
            "n_days": [len(p) for p in parts], "level_mw": levels, "change_mw": [None, *np.diff(levels)],
        })

    return divide


def capability_changes(scada: DataFrame, units: DataFrame, low_mw: float = 5.0, price_share: float = 0.09) -> DataFrame:
    """Stretches of days over which a unit's daily peaks keep to one level, with the change from the stretch before.

    ``units`` has ``duid, capacity``.  Days with a peak under ``low_mw`` are left out.  A further stretch must save more
    than ``price_share`` of the squared capacity, so a small change has to last longer than a large one.  The telemetry is
    reduced to one row per unit and day first; a unit's days then fit one task.
    """
    peaks = scada.join(units.select("duid"), "duid", "left_semi").groupBy("duid", interval_day("settlementdate").alias("day")).agg(
        F.max(no_nan("scadavalue")).alias("peak")).where(F.col("peak") >= low_mw)
    rows = peaks.join(units.select("duid", F.coalesce("capacity", F.lit(0.0)).alias("capacity")), "duid")
    return rows.groupBy("duid").applyInPandas(
        _stretches(price_share), "duid string, from_day date, to_day date, n_days long, level_mw double, change_mw double")
