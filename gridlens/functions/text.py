"""Ordered keyword rules over text columns.

A rule list is ``[(label, (pattern, ...)), ...]``; the first rule with any
pattern found in the text gives the label.  Matching is case-insensitive
substring search, compiled to one ``CASE WHEN`` chain of ``contains`` tests on
the lower-cased text, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Sequence[tuple[str, Sequence[str]]]


def contains_any(text: Column, patterns: Sequence[str]) -> Column:
    """True when the lower-cased ``text`` contains any of ``patterns`` (NULL text gives NULL)."""
    low = F.lower(text)
    out = None
    for p in patterns:
        t = low.contains(p.lower())
        out = t if out is None else (out | t)
    return out if out is not None else F.lit(False)


def first_match(text: Column, rules: Rules, default: str | None = None) -> Column:
    """Label of the first rule with a pattern in ``text``; ``default`` when none (or when text is NULL)."""
    out = F.lit(default).cast("string")
    for label, patterns in reversed(list(rules)):
        out = F.when(contains_any(text, patterns), F.lit(label)).otherwise(out)
    return out
