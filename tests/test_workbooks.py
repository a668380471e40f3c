"""Workbook exports: shared strings, inline strings, gaps and date serials."""

from __future__ import annotations

import os
import zipfile

from innsight.sources.workbooks import read_xlsx_reports, sheet_rows
from tests.conftest import rows_of

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def make_workbook(path: str, rows: list[list[object]]) -> None:
    """A minimal .xlsx made up for the test: strings shared, numbers plain, dates as serials."""
    shared: list[str] = []
    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            if value is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if isinstance(value, tuple):
                cells.append(f'<c r="{ref}" s="1"><v>{value[0]}</v></c>')
            elif isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif value.startswith("inline:"):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value[7:]}</t></is></c>')
            else:
                shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}'
                   "</sheetData></worksheet>")


HEADER = ["상태", "예약일자", "입실일자", "박수", "객실수", "총금액", "객실료", "시장", "거래처", "국적"]


def test_sheet_rows_resolve_cell_kinds(scratch_dir):
    path = os.path.join(scratch_dir, "a.xlsx")
    make_workbook(path, [["Title"], ["period"], HEADER, ["RR", (46036,), (46042,), 2, None, 500000, 400000,
                                                         "OTA", "inline:아고다", "KOR"]])
    with open(path, "rb") as fh:
        rows = sheet_rows(fh.read())
    assert rows[3] == (4, ["RR", "2026-01-14", "2026-01-20", "2", "", "500000", "400000", "OTA", "아고다", "KOR"])


def test_read_xlsx_reports(spark, scratch_dir):
    make_workbook(os.path.join(scratch_dir, "a.xlsx"), [["Title"], ["period"], [], HEADER,
                                                        ["RR", (46036,), (46042,), 2, 1, 500000, 400000, "OTA",
                                                         "아고다", "KOR"]])
    with open(os.path.join(scratch_dir, "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip")  # made up for the test: an unreadable workbook
    files, lines = read_xlsx_reports(spark, os.path.join(scratch_dir, "*.xlsx"), "production")
    by_name = {r["file_name"]: r for r in rows_of(files)}
    assert by_name["a.xlsx"]["header_line"] == ",".join(HEADER) and by_name["a.xlsx"]["error"] is None
    assert by_name["broken.xlsx"]["error"].startswith("BadZipFile")
    [line] = rows_of(lines)
    assert (line["line_no"], line["booked_on"], line["arrival_on"], line["account"], line["guest_name"]) == (
        5, "2026-01-14", "2026-01-20", "아고다", None)
