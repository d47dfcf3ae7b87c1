"""Values taken from landed web pages: file links and futures quotes.

Pages arrive as rows ``(page_id, url, html)``.  Extraction is regular
expressions on the JVM (``regexp_extract_all`` + ``posexplode``), so each page is
handled inside one task with no Python in the loop and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.archive import complete_batches

# an href attribute and its double- or single-quoted value (group 1, quotes included)
HREF = r"""(?:^|[^\w-])href\s*=\s*("[^"]*"|'[^']*')"""

# a table row, and the cells within one row (group 1 is the cell's inner markup)
TABLE_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
TABLE_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"

# futures dataset letter at the end of a page address -> region
FUTURES_REGIONS = {"N": "NSW", "Q": "QLD", "S": "SA", "V": "VIC"}


def extract_file_links(pages: DataFrame, prefix: str = "https", extension: str = ".xlsx") -> DataFrame:
    """Every href value in each page that starts with ``prefix`` and ends with ``extension``.

    Both tests are case-sensitive.  ``pos`` numbers the kept links of a page from
    1 in order of appearance; pages with null html give no rows.
    """
    values = F.transform(F.regexp_extract_all("html", F.lit(HREF), 1),
                         lambda q: F.substring(q, 2, F.length(q) - 2))
    kept = F.filter(values, lambda v: v.startswith(prefix) & v.endswith(extension))
    return pages.select("page_id", F.posexplode(kept).alias("pos", "url")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("pos"), "url")


def _cell_text(cell):
    """Visible text of a cell: tags removed, entities for spaces decoded, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(cell, r"<[^>]*>", ""), "&nbsp;", " "))


def _instruments(as_of: dt.date) -> list[str]:
    """Calendar-year contracts of the next two years, such as ``CY26``."""
    return [f"CY{(as_of.year + k) % 100:02d}" for k in (1, 2)]


def extract_futures_quotes(pages: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar-year futures quotes per region from table markup.

    A row qualifies when it has at least two cells and its first cell reads
    ``CY`` plus the two-digit next or following year (relative to ``as_of``);
    its quote is the last cell.  The region comes from the dataset letter that
    ends the page address.  Where a page repeats an instrument, the first row
    wins, so each quote is labelled by the instrument it was read from.
    Quotes that are not numbers stay null.
    """
    wanted = _instruments(as_of)
    rows = pages.select(
        F.element_at(F.split(F.regexp_replace("url", r"/+$", ""), "/"), -1).alias("dataset"),
        F.posexplode(F.regexp_extract_all("html", F.lit(TABLE_ROW), 1)).alias("row_pos", "row"))
    cells = rows.select("dataset", "row_pos", F.transform(F.regexp_extract_all("row", F.lit(TABLE_CELL), 1),
                                                          _cell_text).alias("cells"))
    quotes = cells.where(F.size("cells") >= 2).select(
        "dataset", "row_pos", F.get("cells", 0).alias("instrument"),
        F.regexp_replace(F.try_element_at("cells", F.lit(-1)), ",", "").try_cast("double").alias("quote"))
    region = F.create_map(*[F.lit(x) for kv in FUTURES_REGIONS.items() for x in kv])
    first = quotes.where(F.col("instrument").isin(*wanted)).groupBy("dataset", "instrument").agg(
        F.min_by("quote", "row_pos").alias("quote"))
    return first.select(
        F.try_element_at(region, F.col("dataset")).alias("region"), "instrument", "quote",
        F.lit(as_of).alias("quote_date")).where(F.col("region").isNotNull())


def futures_table(pages: DataFrame, as_of: dt.date) -> DataFrame:
    """``region, instrument, quote, quote_date`` of both contracts in every region, or no rows if any quote is missing.

    A table with gaps would be mistaken for the whole market, so it is not published.
    """
    wanted = pages.sparkSession.createDataFrame(
        [(region, instrument) for region in FUTURES_REGIONS.values() for instrument in _instruments(as_of)], "region string, instrument string")
    quotes = wanted.join(extract_futures_quotes(pages, as_of), ["region", "instrument"], "left")
    return complete_batches(quotes.withColumn("quote_date", F.lit(as_of)), ["quote_date"])


# SQL statement of extract_file_links over the pages table (prefix https, extension .xlsx)
FILE_LINKS_SQL = r"""
WITH v AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?:^|[^\w-])href\s*=\s*("[^"]*"|''[^'']*'')', 1)) AS q,
         generate_subscripts(regexp_extract_all(html, '(?:^|[^\w-])href\s*=\s*("[^"]*"|''[^'']*'')', 1), 1) AS i
  FROM pages WHERE html IS NOT NULL),
u AS (SELECT page_id, i, substr(q, 2, length(q) - 2) AS url FROM v)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS pos, url
FROM u WHERE starts_with(url, 'https') AND suffix(url, '.xlsx')
"""
