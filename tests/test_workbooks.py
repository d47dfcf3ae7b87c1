"""Workbook sheets: header and footer rows skipped, columns by heading or position, broken files left out."""

import io
import zipfile

from gridlens.sources.workbooks import read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows, shared=("Interval", "run one, run two")):
    """A made-up workbook whose second sheet, stored in the first part, holds the given cells (XML per row)."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="Notes" r:id="b"/><sheet name="Data" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><t>{shared[0]}</t></si><si><r><t>run one</t></r><r><t>, run two</t></r></si></sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData>{''.join(rows)}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_rows_by_heading_and_position(spark):
    inline = lambda at, text: f'<c r="{at}" t="inlineStr"><is><t>{text}</t></is></c>'
    book = workbook([
        f'<row r="1">{inline("A1", "Title")}</row>',
        f'<row r="2"><c r="A2" t="s"><v>0</v></c>{inline("AB2", " Price ")}</row>',
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="AB3"><v>55.5</v></c></row>',
        '<row r="4"/>',
        f'<row r="5">{inline("A5", "05:00")}{inline("AB5", "unknown")}</row>',
        f'<row r="6">{inline("A6", "footer")}</row>',
    ])
    books = spark.createDataFrame(
        [(1, bytearray(book)), (2, bytearray(b"<html>503</html>")), (3, None), (4, bytearray(workbook([])))], "id long, content binary")
    for columns, sheet in (({"time": "Interval", "price": "Price", "other": "Missing"}, "Data"), ({"time": 0, "price": 27, "other": 5}, 1)):
        rows = read_workbooks(books, columns, {"price": "double"}, sheet, skip_header=1, skip_footer=1)
        assert sorted(map(tuple, rows.collect())) == [(1, 3, "run one, run two", 55.5, None), (1, 5, "05:00", None, None)]
    assert read_workbooks(books, {"a": 0}, sheet=0).count() == 0
