"""Sheets of Excel workbooks as DataFrame rows, one workbook after the other inside many tasks.

Spark has no reader for workbooks.  A workbook is a zip archive of XML parts, so each task opens the ones it is given with
the standard library and yields the wanted cells as text, which Spark then casts.  Nothing passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _text(element: ElementTree.Element) -> str:
    """Text of a string in one or several runs; phonetic hints are left out."""
    runs = element.findall(f"{_MAIN}t") + element.findall(f"{_MAIN}r/{_MAIN}t")
    return "".join(t.text or "" for t in runs)


def _column(reference: str) -> int:
    """Column number (from 0) of a cell reference such as ``AB12``."""
    number = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        number = 26 * number + ord(letter) - 64
    return number - 1


def sheet_cells(content: bytes, sheet: str | int) -> dict[int, dict[int, str]]:
    """Cells of one sheet, by name or position in the workbook, as ``{row number: {column: text}}``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part = lambda name: ElementTree.fromstring(archive.read(name))
        sheets = part("xl/workbook.xml").findall(f"{_MAIN}sheets/{_MAIN}sheet")
        chosen = sheets[sheet] if isinstance(sheet, int) else next(s for s in sheets if s.get("name") == sheet)
        targets = {r.get("Id"): r.get("Target") for r in part("xl/_rels/workbook.xml.rels")}
        target = targets[chosen.get(_LINK)]
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared = [_text(item) for item in part("xl/sharedStrings.xml").findall(f"{_MAIN}si")]
        rows: dict[int, dict[int, str]] = {}
        for row in part(target.lstrip("/") if target.startswith("/") else f"xl/{target}").iter(f"{_MAIN}row"):
            cells = rows[int(row.get("r", len(rows) + 1))] = {}
            for cell in row.findall(f"{_MAIN}c"):
                value, inline = cell.findtext(f"{_MAIN}v"), cell.find(f"{_MAIN}is")
                text = _text(inline) if inline is not None else shared[int(value)] if cell.get("t") == "s" and value else value
                if text:
                    cells[_column(cell.get("r")) if cell.get("r") else len(cells)] = text
        return rows


def _reader(sheet: str | int, skip_header: int, skip_footer: int, columns: Mapping[str, str | int]):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for book in batch.to_dict("records"):
                try:
                    rows = sheet_cells(book.pop("content") or b"", sheet)
                except zipfile.BadZipFile:
                    continue  # an error page saved under a workbook's name
                headings = {text.strip(): at for at, text in rows.get(skip_header + 1, {}).items()}
                at = {name: headings.get(where) if isinstance(where, str) else where for name, where in columns.items()}
                last = max(rows, default=0) - skip_footer
                found = [
                    {**book, "row_no": number, **{name: cells.get(place) for name, place in at.items()}}
                    for number, cells in rows.items() if skip_header + 1 < number <= last and cells
                ]
                if found:
                    yield pd.DataFrame(found)

    return read


def read_workbooks(
    books: DataFrame, columns: Mapping[str, str | int], types: Mapping[str, str] | None = None, sheet: str | int = 0,
    skip_header: int = 0, skip_footer: int = 0,
) -> DataFrame:
    """Rows of one sheet of every workbook, beside the columns of ``books`` other than ``content`` and the row number.

    ``books`` holds the files' bytes in ``content`` (Spark's ``binaryFile`` source gives such rows).  ``skip_header`` rows
    come before the row of headings and ``skip_footer`` rows end the sheet.  ``columns`` gives each output column the
    heading or position (from 0) it is read from; a heading that a workbook lacks gives nulls.  ``types`` names the types
    of columns other than text; text that does not parse becomes null.  Blank rows and files that are no workbooks give
    no rows.
    """
    keys = [f for f in books.schema.fields if f.name != "content"]
    text = [T.StructField(name, T.StringType()) for name in columns]
    schema = T.StructType([*keys, T.StructField("row_no", T.LongType()), *text])
    rows = books.mapInPandas(_reader(sheet, skip_header, skip_footer, columns), schema)
    typed = [F.col(name).try_cast(types[name]).alias(name) if types and name in types else F.col(name) for name in columns]
    return rows.select(*[k.name for k in keys], "row_no", *typed)
