"""Raw export files: title lines, per-file headers, quoting and bad files."""

from __future__ import annotations

import os

from innsight.sources.exports import export_file_audit
from innsight.sources.files import RECORD, read_booking_exports, read_otb_exports
from tests.conftest import rows_of

HEADER_A = "고객명,상태,예약일자,입실일자,퇴실일자,객실수,박수,총금액,객실료,시장,거래처,국적,객실타입,서비스코드,요금타입,패키지"
HEADER_B = " 상태 ,거래처,예약일자 ,입실일자,박수,객실수,총금액,객실료,시장,국적,비고"


def write(folder: str, name: str, text: str | bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8") if isinstance(text, str) else text)
    return path


def test_booking_files_round_trip(spark, scratch_dir):
    # Export text made up for the test, in two header layouts.
    write(scratch_dir, "a.csv", "Production Report\nperiod\n" + HEADER_A + "\n"
          "G1,RR,2026-01-14,2026-01-20,,1,2,500000,400000,OTA,아고다,KOR,STD,bf,,\n"
          "\n"
          "총합계,RR,2026-01-14,,,9,9,999,999,,,,,,,\n")
    write(scratch_dir, "b.csv", "Production Report\nperiod\n\n" + HEADER_B + "\n"
          ' RR ,"Trip, Inc",20260113,2026-02-01,3,1,"900,000",750000,FIT,USA,"note, with comma"\n')
    write(scratch_dir, "empty.csv", b"")
    write(scratch_dir, "legacy.csv", "Production Report\nperiod\n상태\n".encode("cp949") + b"\xb0\xa1\n")
    files, lines = read_booking_exports(spark, os.path.join(scratch_dir, "*.csv"))
    by_name = {r["file_name"]: r for r in rows_of(files)}
    assert by_name["b.csv"]["header_line"] == HEADER_B and by_name["a.csv"]["title_line1"] == "Production Report"
    # Zero-byte files have no content to read; the delivery registry records them.
    assert by_name["legacy.csv"]["encoding"] is None and "empty.csv" not in by_name
    rows = {(r["file_id"], r["line_no"]): r for r in rows_of(lines)}
    a_id, b_id = by_name["a.csv"]["file_id"], by_name["b.csv"]["file_id"]
    assert set(rows) == {(a_id, 4), (a_id, 6), (b_id, 5)}
    first = rows[(a_id, 4)]
    assert (first["guest_name"], first["account"], first["departure_on"], first["remarks"]) == ("G1", "아고다", "", None)
    second = rows[(b_id, 5)]
    assert second["status"] == " RR " and second["account"] == "Trip, Inc" and second["gross_revenue"] == "900,000"
    assert second["guest_name"] is None and second["remarks"] == "note, with comma" and second["los"] == "3"
    audit = {r["file_id"]: r["reason"] for r in rows_of(export_file_audit(
        files.withColumn("property_id", files.file_id * 0 + 1)))}
    assert audit[by_name["legacy.csv"]["file_id"]] == "encoding"
    assert audit[a_id] is None and audit[b_id] is None


def test_otb_files_by_position(spark, scratch_dir):
    cells = ["2026-01-14", "수"] + [str(i) for i in range(3, 21)]
    write(scratch_dir, "otb.csv", "On The Books\n기준일\n단위\nheader text\n" + ",".join(cells) + "\n소계,,1\n")
    files, lines = read_otb_exports(spark, os.path.join(scratch_dir, "otb.csv"))
    [f] = rows_of(files)
    assert f["title_line3"] == "단위" and f["n_columns"] == 1
    got = sorted(rows_of(lines), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in got] == [5, 6]
    assert got[0]["c01"] == "2026-01-14" and got[0]["c20"] == "20" and got[1]["c04"] is None


def test_texts_are_split_once(spark, scratch_dir, capsys):
    write(scratch_dir, "a.csv", "Production Report\nperiod\n" + HEADER_A + "\nG1,RR\n")
    _, lines = read_booking_exports(spark, os.path.join(scratch_dir, "a.csv"))
    capsys.readouterr()
    lines.explain()
    assert capsys.readouterr().out.count(RECORD) == 1
    [row] = rows_of(lines)
    assert (row["guest_name"], row["status"], row["booked_on"]) == ("G1", "RR", None)
