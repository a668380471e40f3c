"""Imports from delivered bytes; all files here are made up for the tests."""

from __future__ import annotations

import io
import os
import zipfile
from fractions import Fraction
from math import comb

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from innsight.operators.demand import sell_limit
from innsight.plans import ingest
from innsight.sources.deliveries import workbook_records
from innsight.sources.tables import Portfolio
from tests.conftest import d, rows_of

HEADER = " 상태 ,고객명,예약일자,입실일자,퇴실일자,객실수,박수,총금액,객실료,시장,거래처,국적"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: list[list[str]]) -> bytes:
    """A workbook with inline text; numbers after ``#`` are stored as dates, empty cells are left out."""
    lines = []
    for r, cells in enumerate(rows, 1):
        row = ""
        for c, value in enumerate(cells):
            ref = f"{chr(65 + c)}{r}"
            if value.startswith("#"):
                row += f'<c r="{ref}" s="1"><v>{value[1:]}</v></c>'
            elif value:
                row += f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        lines.append(f'<row r="{r}">{row}</row>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        book.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
        book.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" r:id="r2"/>'
                                         f'<sheet name="b" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels",
                      '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="worksheets/other.xml"/>'
                      '<Relationship Id="r2" Target="worksheets/data.xml"/></Relationships>')
    return out.getvalue()


def deliver(folder: str, files: list[tuple[str, str, bytes]]) -> None:
    frame = pd.DataFrame([{
        "file_id": i, "property_id": 1, "kind": kind, "file_name": name, "content": content,
        "received_at": pd.Timestamp("2026-01-01") + pd.Timedelta(days=i),
    } for i, (kind, name, content) in enumerate(files, 1)])
    frame["received_at"] = frame["received_at"].astype("datetime64[us]")
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), os.path.join(folder, "raw_files.parquet"))


def test_booking_deliveries(spark, scratch_dir):
    good = (f"title\r\n\r\nperiod\r\n{HEADER}\r\n"
            'RR,"Kim, ""Jo""\r\nLee",2026-01-05,2026-02-01,x,2,3,"1,000",900,FIT,A,KR\r\n'
            " \r\n"
            "RR,합계,2026-01-05,2026-02-01,x,2,3,1,1,FIT,A,KR\r\n"
            "CI,Park,20260106,2026-02-01,x,,1,100,50.005,GRP,,KR\r\n\r\n")
    cells = ["RR", "Choi", "#46027", "2026-02-01", "", "1", "1", "10", "9", "FIT", "", "US"]
    deliver(scratch_dir, [
        ("production", "a.CSV", b"\xef\xbb\xbf" + good.encode()),
        ("production", "b.csv", good.encode("cp949")),
        ("production", "c.csv", b""),
        ("production", "d.xls", workbook([["t"], ["p"], HEADER.split(","), cells, cells])),
        ("production", "e.xlsx", workbook([["t"]])[:200]),
        ("production", "f.csv", "t\np\n상태,고객명\nRR,Kim\n".encode()),
    ])
    out = os.path.join(scratch_dir, "out")
    found = rows_of(ingest.import_booking_deliveries(Portfolio(spark, scratch_dir), out))
    seen = sorted((r["file_id"], r["record_no"], r["booked_on"], r["rooms"], float(r["gross_revenue"]),
                   float(r["room_revenue"]), r["account"], r["market_segment"]) for r in found)
    assert seen == [
        (1, 1, d("2026-01-05"), 2, 0.0, 900.0, "A", "FIT"),
        (1, 3, d("2026-01-06"), 1, 100.0, 50.01, None, "Group"),
        (4, 1, d("2026-01-05"), 1, 10.0, 9.0, None, "FIT"),
        (4, 2, d("2026-01-05"), 1, 10.0, 9.0, None, "FIT"),
    ]
    rejects = rows_of(spark.read.parquet(os.path.join(out, "rejects")))
    assert {r["file_id"]: r["reason"] for r in rejects} == {
        2: "encoding", 3: "empty", 5: "unreadable", 6: "missing_column"}
    for table in ("records", "bookings"):
        assert "guest_name" not in spark.read.parquet(os.path.join(out, table)).columns


def test_otb_deliveries(spark, scratch_dir):
    def line(day: str, rooms: int) -> str:
        return ",".join([day, "월", *["1"] * 12, str(rooms), *["2"] * 5])

    titles = "a\nb\nc\n"
    deliver(scratch_dir, [
        ("otb", "a.csv", "\n".join([titles + ",".join("h" * 20), line("2026-02-01", 5), line("2026-02-01", 6),
                                    line("소계", 7)]).encode()),
        ("otb", "b.xlsx", workbook([["a"], ["b"], ["c"], ["h"] * 19, line("#46054", 8).split(",")[:19],
                                    line("2026-02-03", 9).split(",")[:19]])),
        ("otb", "c.csv", (titles + ",".join("h" * 18) + "\n" + line("2026-02-09", 5)).encode()),
    ])
    p = Portfolio(spark, scratch_dir)
    found = rows_of(ingest.import_otb_deliveries(p, os.path.join(scratch_dir, "out")))
    assert sorted((r["stay_date"], r["total_rooms"], r["file_id"], r["record_no"]) for r in found) == [
        (d("2026-02-01"), 5, 1, 1), (d("2026-02-03"), 9, 2, 2)]
    assert [(r["file_id"], r["record_no"], r["c15"]) for r in rows_of(workbook_records(p.raw_files).orderBy("record_no"))] == [
        (2, 1, "8"), (2, 2, "9")]


@pytest.mark.parametrize("capacity", [0, 1, 7, 40])
@pytest.mark.parametrize("lost", [0, 1, 10, 45, 90])
def test_sell_limit_is_the_largest_that_fits(capacity, lost):
    loss, risk = Fraction(lost, 100), Fraction(7, 100)

    def turned_away(n: int) -> Fraction:
        return 1 - sum(comb(n, i) * (1 - loss) ** i * loss ** (n - i) for i in range(min(n, capacity) + 1))

    limit = sell_limit(capacity, lost / 100, 0.07)
    assert limit >= capacity and turned_away(limit) <= risk < turned_away(limit + 1)


def test_sell_limit_without_a_largest_number():
    assert sell_limit(10, None, 0.05) is None and sell_limit(10, 1.0, 0.05) is None
