"""Numeric expressions: NaN handling, exact sums, rounding and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type used inside sums.  Prices and demands carry at most five
# decimals, so casting is exact and decimal addition makes every sum independent
# of partitioning and task order.
SUM_DECIMAL = "decimal(20,5)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_nan(c: Column | str) -> Column:
    """The value, with NaN turned into SQL NULL (Spark orders NaN above every number)."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def exact(c: Column | str) -> Column:
    """Cast a double measure to the fixed-point sum type."""
    return col_of(c).cast(SUM_DECIMAL)


def round2(c: Column | str) -> Column:
    """Round to 2 decimals with halves to even on the scaled value (``rint(x*100)/100``)."""
    return (F.rint(col_of(c).cast("double") * 100) / 100).cast("double")


def parse_money(c: Column | str) -> Column:
    """Parse money or usage text such as ``"$1,827"``, ``"3,911"`` or ``".67"``.

    '$' and ',' are removed and the text trimmed; empty, null or unparsable text
    gives NULL.
    """
    cleaned = F.trim(F.regexp_replace(col_of(c), r"[$,]", ""))
    return F.when(cleaned == "", F.lit(None).cast("double")).otherwise(cleaned.try_cast("double"))
