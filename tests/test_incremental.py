"""Jobs that continue from an earlier state keep what is there and see what is new."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from innsight.functions.parse import parse_money, parse_whole
from innsight.operators import briefs
from innsight.plans import ingest, nightly
from innsight.sources.files import read_booking_exports
from innsight.sources.tables import Portfolio
from innsight.streaming import exports as streams
from tests.conftest import export_file, rows_of, write_portfolio

HEADER = "고객명,상태,예약일자,입실일자,퇴실일자,객실수,박수,총금액,객실료,시장,거래처,국적,객실타입,서비스코드,요금타입,패키지"


def booking(file_id: int, line_no: int, booked_on: str) -> dict:
    return {"file_id": file_id, "line_no": line_no, "guest_name": "G", "status": "RR", "booked_on": booked_on,
            "arrival_on": "2026-02-01", "departure_on": "2026-02-02", "rooms": "1", "los": "1",
            "gross_revenue": "100", "room_revenue": "90", "market": "FIT", "account": "A"}


def otb(file_id: int, line_no: int, stay: str, rooms: str) -> dict:
    return {"file_id": file_id, "line_no": line_no, "c01": stay, "c02": "월", "c03": rooms, "c08": "0", "c15": rooms,
            "c16": "10", "c17": "100", "c18": "10", "c19": "1000"}


HOTELS = [{"property_id": 1, "hotel_code": "H", "hotel_name": "H", "city": "C", "capacity": 10,
           "opened_on": pd.Timestamp("2020-01-01")}]


def test_otb_merge_keeps_rows_of_files_no_longer_listed(spark, scratch_dir):
    first, second = (os.path.join(scratch_dir, n) for n in ("first", "second"))
    for folder in (first, second):
        os.mkdir(folder)
    old = export_file(1, kind="otb", n_columns=19, exported="2026-01-10 08:00:00", header="h")
    new = export_file(2, kind="otb", n_columns=19, exported="2026-01-11 08:00:00", header="h")
    write_portfolio(first, [old], otb_lines=[otb(1, 5, "2026-02-01", "3"), otb(1, 6, "2026-02-02", "4")])
    write_portfolio(second, [new], otb_lines=[otb(2, 5, "2026-02-01", "7")])
    out = os.path.join(scratch_dir, "out")
    ingest.upsert_otb_snapshots(Portfolio(spark, first), out)
    table = rows_of(ingest.upsert_otb_snapshots(Portfolio(spark, second), out))
    assert {str(r["stay_date"]): r["total_rooms"] for r in table} == {"2026-02-01": 7, "2026-02-02": 4}


def test_stream_sees_lines_that_land_after_it_started(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    folders = [os.path.join(scratch_dir, n) for n in ("one", "two")]
    state = {"folder": folders[0]}
    files = [export_file(i, header=HEADER) for i in (1, 2)]
    for n, folder in enumerate(folders, 1):
        os.mkdir(folder)
        write_portfolio(folder, files[:n], [booking(i, 4, "2026-01-05") for i in range(1, n + 1)])

    def drop(n: int) -> None:
        table = spark.read.parquet(os.path.join(folders[n], "export_files.parquet")).filter(F.col("file_id") == n + 1)
        table.coalesce(1).write.parquet(os.path.join(landing, f"drop_{n}"))

    drop(0)
    query = streams.stream_booking_exports(
        streams.landed_files_stream(spark, landing, 1),
        lambda: spark.read.parquet(os.path.join(state["folder"], "booking_lines.parquet")),
        os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"), available_now=False)
    try:
        query.processAllAvailable()
        state["folder"] = folders[1]
        drop(1)
        query.processAllAvailable()
    finally:
        query.stop()
    found = streams.read_appended(spark, os.path.join(scratch_dir, "out", "bookings"))
    assert sorted(r["file_id"] for r in found.select("file_id").collect()) == [1, 2]


def test_second_night_reads_new_files_and_a_broken_run_resumes(spark, scratch_dir):
    one, two = (os.path.join(scratch_dir, n) for n in ("one", "two"))
    for folder in (one, two):
        os.mkdir(folder)
    files = [export_file(1, header=HEADER), export_file(2, header=HEADER)]
    write_portfolio(one, files[:1], [booking(1, 4, "2026-01-05")], hotels=HOTELS)
    write_portfolio(two, files, [booking(1, 4, "2026-01-05"), booking(2, 4, "2026-01-06")], hotels=HOTELS)
    assert nightly.input_state(Portfolio(spark, one)) != nightly.input_state(Portfolio(spark, two))
    assert nightly.input_state(Portfolio(spark, one)) == nightly.input_state(Portfolio(spark, one))
    out = os.path.join(scratch_dir, "night")
    ingest.ingest_booking_exports(Portfolio(spark, two), out)  # the run broke off after its first step
    steps = rows_of(nightly.nightly_report_run(Portfolio(spark, two), out))
    assert [s["status"] for s in steps] == ["skipped", "done", "done", "done", "done"]
    reports = rows_of(spark.read.parquet(os.path.join(out, "reports")))
    assert len(reports) == 4 and all(r["error"] is None for r in reports)
    card = {r["grain"]: r for r in rows_of(spark.read.parquet(os.path.join(out, "production", "scorecard")))}
    assert card["daily"]["cur_room_nights"] == 1 and card["monthly"]["cur_room_nights"] == 2
    assert card["monthly"]["cur_room_revenue"] == 180 and card["monthly"]["cur_adr"] == 90


def test_missing_facts_read_as_not_available(spark):
    anchors = spark.sql("select 1L as property_id, date'2026-01-31' as as_of")
    none = spark.createDataFrame([], "property_id long, revenue_pct double, days_left int, rn_per_day double, "
                                     "required_adr double, status string")
    text = briefs.outlook_brief(anchors, none, none, none).first()["brief"]
    assert text == (
                    "Hotel 1, outlook for January 2026; revenue attainment n/a; days left n/a; "
                    "rooms needed per day n/a; required ADR n/a; status n/a")


def test_numbers_are_not_rounded_before_they_are_judged(spark):
    cells = spark.createDataFrame([("1.00000000001",), ("1e-12",), ("0.00499999999999",), ("2.0",)], "c string")
    rows = cells.select(parse_whole("c").alias("whole"), parse_money("c").cast("string").alias("money")).collect()
    assert [r["whole"] for r in rows] == [None, None, None, 2]
    assert rows[2]["money"] == "0.00"


def test_wide_exports_and_cells_that_span_lines(spark, scratch_dir):
    extra = ",".join(f"x{i}" for i in range(70))
    cells = ",".join(["v"] * 70)
    record = '"Kim, ""Jo""\nLee",RR,2026-01-05,2026-02-01,2026-02-02,1,1,100,90,FIT,A,KR,T,S,R,P'
    path = os.path.join(scratch_dir, "production_wide.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(f"title\nperiod\n{extra},{HEADER}\n{cells},{record}\n")
    files, lines = read_booking_exports(spark, path)
    row = lines.first()
    assert files.first()["n_columns"] == 86
    assert row["guest_name"] == 'Kim, "Jo"\nLee' and row["account"] == "A" and row["package"] == "P"
