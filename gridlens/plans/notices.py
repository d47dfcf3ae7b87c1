"""Reserve-notice queries and the notice jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import notices as N
from gridlens.sources.tables import read_table

LOCATED_FROM = dt.date(2023, 7, 1)
LOCATED_TO = dt.date(2025, 7, 1)


def _notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_notices")


def actual_lor_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reserve notices declaring an actual shortfall, with region and level."""
    return N.actual_notices(_notices(spark, base_dir))


def forecast_lor_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reserve notices forecasting a shortfall (no cancellations, corrections, updates, revisions, amendments)."""
    return N.forecast_notices(_notices(spark, base_dir))


def tag_lor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action and reserve-level tags of every notice headline."""
    return N.tag_lor(_notices(spark, base_dir))


def tag_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direction tag of every notice headline."""
    return N.tag_direction(_notices(spark, base_dir))


def tag_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """First region named in every notice body."""
    return N.tag_region(_notices(spark, base_dir))


def quarterly_notice_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual reserve notices per quarter and level, zero-filled over the quarter range."""
    return N.quarterly_counts(actual_lor_notices(spark, base_dir))


def located_notice_counts(spark: SparkSession, base_dir: str, start: dt.date = LOCATED_FROM,
                          end: dt.date = LOCATED_TO) -> DataFrame:
    """Quarterly counts of actual and forecast notices naming a region, within ``[start, end)``."""
    notices = _notices(spark, base_dir)
    return N.located_counts(N.actual_notices(notices), N.forecast_notices(notices), start, end)


def stacked_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative level bounds within each quarter, for stacked charts."""
    return N.stacked(quarterly_notice_counts(spark, base_dir))


# ---------------------------------------------------------------- SQL statements
# Plain SQL over the raw market_notices table; tests run it with DuckDB and compare rows.


def _first_rule_sql(text: str, rules: list[tuple[str, list[str]]], default: str | None) -> str:
    """CASE expression giving the label of the first rule whose substrings occur in ``text`` (lower-cased)."""
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({text}, '{p}')" for p in pats) + f" THEN '{label}'" for label, pats in rules)
    tail = f" ELSE '{default}'" if default is not None else ""
    return f"CASE {whens}{tail} END"


_REGION_RULES_SQL = [(r, [f"{r.lower()} region", f"{r.lower()}1", full]) for r, full in (
    ("NSW", "new south wales"), ("QLD", "queensland"), ("SA", "south australia"), ("VIC", "victoria"),
    ("TAS", "tasmania"))]
_LEVEL_RULES_SQL = [("LRC", ["lrc", "low reserve condition"]),
                    *[(f"LOR{k}", [f"lor{k}", f"lor {k}"]) for k in (1, 2, 3)]]


def _reserve_notices_sql(where: str) -> str:
    return f"""
WITH n AS (SELECT DISTINCT *, lower(externalreference) AS l FROM market_notices WHERE typeid = 'RESERVE NOTICE')
SELECT noticeid, effectivedate, {_first_rule_sql("l", _REGION_RULES_SQL, None)} AS region,
       {_first_rule_sql("l", _LEVEL_RULES_SQL, None)} AS level, externalreference
FROM n WHERE {where}
"""


# reserve notices declaring an actual shortfall
ACTUAL_LOR_NOTICES_SQL = _reserve_notices_sql(
    "starts_with(ltrim(l), 'actual') AND NOT contains(l, 'cancellation') AND NOT contains(l, 'correction')")

# reserve notices forecasting a shortfall, without cancellations, corrections, updates, revisions or amendments
FORECAST_LOR_NOTICES_SQL = _reserve_notices_sql(
    "contains(l, 'forecast') AND " + " AND ".join(
        f"NOT contains(l, '{w}')" for w in ("cancellation", "correction", "update", "upadte", "revis", "amend")))

# action and reserve level of every notice headline
TAG_LOR_SQL = f"""
WITH n AS (SELECT DISTINCT noticeid, lower(externalreference) AS l FROM market_notices)
SELECT noticeid,
       {_first_rule_sql("l", [("Amendment", ["amend"]), ("Revision", ["revis"]), ("Update", ["upadte", "update"]),
                              ("Correction", ["correction"]), ("Cancellation", ["cancellation"]),
                              ("Actual", ["actual"]), ("Forecast", ["forecast"])], "N/A")} AS action,
       {_first_rule_sql("l", [("LRC", ["lrc", "lack of reserve condition"]),
                              *[(f"LOR{k}", [f"lor{k}", f"lor {k}"]) for k in (1, 2, 3)]], "N/A")} AS level
FROM n
"""

# intervention wording of every notice headline
TAG_DIRECTION_SQL = f"""
WITH n AS (SELECT DISTINCT noticeid, lower(externalreference) AS l FROM market_notices)
SELECT noticeid,
       {_first_rule_sql("l", [("Cancellation", ["cancellation"]), ("Update", ["update"]),
                              ("Possible Intervention", ["possible intervention"]), ("Direction", ["direction"])],
                        "N/A")} AS direction_tag
FROM n
"""

# first region named in every notice body
TAG_REGION_SQL = f"""
WITH n AS (SELECT DISTINCT noticeid, lower(reason) AS l FROM market_notices)
SELECT noticeid,
       coalesce({_first_rule_sql("l", [("Inter-regional", ["inter regional", "inter-regional"]),
                                       ("SA", ["sa", "south australia"]), ("VIC", ["vic", "victoria"]),
                                       ("NSW", ["nsw", "new south wales"]), ("QLD", ["qld", "queensland"]),
                                       ("TAS", ["tas", "tasmania"])], "N/A")}, 'N/A') AS region_tag
FROM n
"""

# actual reserve notices per quarter and level, zero-filled over the quarters they span
QUARTERLY_NOTICE_COUNTS_SQL = f"""
WITH a AS ({ACTUAL_LOR_NOTICES_SQL}),
q AS (SELECT CAST(date_trunc('quarter', effectivedate) AS DATE) AS quarter, level FROM a WHERE level IS NOT NULL),
b AS (SELECT min(quarter) AS lo, max(quarter) AS hi FROM q),
spine AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 3 MONTH)) AS DATE)
                 AS quarter FROM b),
lv AS (SELECT * FROM (VALUES ('LRC'), ('LOR1'), ('LOR2'), ('LOR3')) t(level))
SELECT s.quarter, lv.level, count(q.level) AS n
FROM spine s CROSS JOIN lv LEFT JOIN q ON q.quarter = s.quarter AND q.level = lv.level
GROUP BY 1, 2
"""

# actual and forecast reserve notices naming a region, per quarter from July 2023 to June 2025
LOCATED_NOTICE_COUNTS_SQL = f"""
WITH a AS (SELECT 'actual' AS kind, effectivedate, region FROM ({ACTUAL_LOR_NOTICES_SQL})
           UNION ALL SELECT 'forecast', effectivedate, region FROM ({FORECAST_LOR_NOTICES_SQL})),
k AS (SELECT kind, CAST(date_trunc('quarter', effectivedate) AS DATE) AS quarter FROM a
      WHERE region IS NOT NULL AND effectivedate >= TIMESTAMP '2023-07-01 00:00:00'
        AND effectivedate < TIMESTAMP '2025-07-01 00:00:00'),
spine AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-04-01', INTERVAL 3 MONTH)) AS DATE)
                 AS quarter),
kinds AS (SELECT * FROM (VALUES ('actual'), ('forecast')) t(kind))
SELECT s.quarter, kinds.kind, count(k.kind) AS n
FROM spine s CROSS JOIN kinds LEFT JOIN k ON k.quarter = s.quarter AND k.kind = kinds.kind
GROUP BY 1, 2
"""

# cumulative level bounds within each quarter, for stacking
STACKED_COUNTS_SQL = f"""
WITH q AS ({QUARTERLY_NOTICE_COUNTS_SQL}),
o AS (SELECT *, CASE level WHEN 'LRC' THEN 0 WHEN 'LOR1' THEN 1 WHEN 'LOR2' THEN 2 ELSE 3 END AS ord FROM q)
SELECT quarter, level, sum(n) OVER w - n AS floor, sum(n) OVER w AS ceiling
FROM o WINDOW w AS (PARTITION BY quarter ORDER BY ord ROWS UNBOUNDED PRECEDING)
"""

# every notice under each topic it concerns
NOTICE_BROWSER_SQL = f"""
WITH n AS (SELECT DISTINCT noticeid, effectivedate, lower(externalreference) AS l FROM market_notices),
t AS (SELECT noticeid, 'LOR' AS topic, action FROM ({TAG_LOR_SQL}) WHERE level <> 'N/A'
      UNION ALL
      SELECT noticeid, topic, CASE WHEN contains(l, 'cancellation') THEN 'Cancellation' WHEN contains(l, 'forecast') THEN 'Forecast'
                                   WHEN contains(l, 'direction') THEN 'Direction' ELSE 'N/A' END
      FROM n JOIN (VALUES ('MSL', 'minimum system load|msl'), ('RERT', 'reliability and emergency reserve trader|rert')) w(topic, words)
      ON regexp_matches(l, words)
      UNION ALL
      SELECT noticeid, 'PSS', direction_tag FROM n JOIN ({TAG_DIRECTION_SQL}) USING (noticeid)
      WHERE regexp_matches(l, 'power system security|system strength'))
SELECT noticeid, topic, effectivedate, action, region_tag AS region FROM t JOIN n USING (noticeid) JOIN ({TAG_REGION_SQL}) USING (noticeid)
"""
