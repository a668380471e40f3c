"""OTB views, budget attainment, shortfall and outlook on hand-made rows.

All rows are invented for the test: one hotel of 130 rooms whose reporting
date is 2026-01-14, two overlapping OTB exports with a subtotal line and a
stay date in the following year, and a January budget of 100,000,000 / 430 RN.
"""

from __future__ import annotations

import pytest

from innsight.plans import jobs as J
from innsight.plans import reports as R
from tests.conftest import approx, d, export_file, rows_of, write_portfolio

HEADER = "고객명,상태,예약일자,입실일자,퇴실일자,객실수,박수,총금액,객실료,시장,거래처,국적,객실타입,서비스코드,요금타입,패키지"


def otb_line(file_id, line_no, stay, rooms, revenue, occ="50.0"):
    cells = {f"c{i:02d}": None for i in range(1, 21)}
    cells.update({"c01": stay, "c02": "수", "c03": str(rooms), "c08": "0", "c15": str(rooms), "c16": occ,
                  "c17": "200000", "c18": "100000", "c19": str(revenue)})
    return {"file_id": file_id, "line_no": line_no, **cells}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("otb"))
    files = [
        export_file(1, header=HEADER, exported="2026-01-14 09:00:00"),
        export_file(2, kind="otb", header="x", n_columns=19, exported="2026-01-10 08:00:00",
                    received="2026-01-10 09:00:00"),
        export_file(3, kind="otb", header="x", n_columns=20, exported="2026-01-12 08:00:00",
                    received="2026-01-12 09:00:00"),
        # Rejected: too few columns.
        export_file(4, kind="otb", header="x", n_columns=18, exported="2026-01-13 08:00:00"),
    ]
    booking = {"file_id": 1, "line_no": 4, "guest_name": "G", "status": "RR", "booked_on": "2026-01-14",
               "arrival_on": "2026-01-20", "departure_on": None, "rooms": "1", "los": "1", "gross_revenue": "1",
               "room_revenue": "1", "market": "FIT", "account": "x", "country": "KOR", "room_type": None,
               "service_code": None, "rate_type": None, "package": None, "remarks": None}
    otb = [
        otb_line(2, 5, "2026-01-13", 100, 20000000),
        otb_line(2, 6, "2026-01-14", 110, 25000000, occ="85.5"),
        otb_line(2, 7, "소계", 210, 45000000),
        otb_line(2, 8, "2026-02-01", 65, 19500000),
        otb_line(3, 5, "2026-01-14", 120, 30000000),
        otb_line(3, 6, "2026-01-20", 50, 10000000),
        otb_line(3, 7, "2027-01-05", 10, 2000000),
        otb_line(4, 5, "2026-01-20", 99, 99),
    ]
    hotels = [{"property_id": 1, "hotel_code": "H1", "hotel_name": "Hotel", "city": "Seoul", "capacity": 130,
               "opened_on": "2020-01-01"}]
    targets = [{"property_id": 1, "month": m, "revenue": 100000000 if m == 1 else 50000000,
                "room_nights": 430 if m == 1 else 300, "adr": 200000, "occ_pct": 50.0} for m in range(1, 13)]
    return write_portfolio(out, export_files=files, booking_lines=[booking], otb_lines=otb, hotels=hotels,
                           budget_targets=targets + targets[:1])


def test_first_received_dedupe(spark, folder):
    otb = {r["stay_date"]: r for r in rows_of(J.ingest_otb_exports(spark, folder))}
    assert otb[d("2026-01-14")]["total_rooms"] == 110 and otb[d("2026-01-14")]["file_id"] == 2
    assert d("2026-01-20") in otb and otb[d("2026-01-20")]["total_rooms"] == 50
    assert len(otb) == 5


def test_latest_snapshot_view(spark, folder):
    cur = {r["stay_date"]: r for r in rows_of(R.upsert_otb_snapshots_view(spark, folder))}
    assert cur[d("2026-01-14")]["total_rooms"] == 120 and cur[d("2026-01-13")]["file_id"] == 2


def test_month_attainment_and_shortfall(spark, folder):
    [att] = rows_of(R.otb_month_attainment(spark, folder))
    assert float(att["revenue"]) == 55000000 and att["room_nights"] == 260
    assert approx(att["revenue_pct"], 55.0) and approx(att["rn_pct"], 260 / 430 * 100)
    assert approx(att["blended_adr"], 55000000 / 260)
    [short] = rows_of(R.budget_shortfall(spark, folder))
    assert short["days_left"] == 17 and float(short["revenue_gap"]) == 45000000 and short["rn_gap"] == 170
    assert approx(short["rn_per_day"], 10.0) and approx(short["required_adr"], 45000000 / 170)
    [status] = rows_of(R.shortfall_status(spark, folder))
    assert status["status"] == "behind"


def test_outlook_months(spark, folder):
    rows = sorted(rows_of(R.budget_outlook(spark, folder)), key=lambda r: r["offset"])
    assert [(r["year"], r["month"]) for r in rows] == [(2026, 1), (2026, 2)]
    assert approx(rows[0]["occ_pct"], 260 / (130 * 31) * 100) and approx(rows[1]["occ_pct"], 65 / (130 * 28) * 100)


def test_daily_allocation_fills_the_gap(spark, folder):
    rows = rows_of(R.shortfall_daily_allocation(spark, folder))
    assert len(rows) == 17
    total_free = sum(r["free_rooms"] for r in rows)
    assert approx(sum(r["allocated"] for r in rows), min(170, total_free))
    assert all(r["allocated"] <= r["free_rooms"] + 1e-9 for r in rows)
    # Water-filling: every day below the level is filled, the rest share one level.
    level = max(r["allocated"] for r in rows)
    assert all(approx(r["allocated"], min(r["free_rooms"], level)) for r in rows)


def test_future_and_high_occupancy(spark, folder):
    future = {r["stay_date"] for r in rows_of(R.future_otb(spark, folder))}
    assert future == {d("2026-01-14"), d("2026-01-20"), d("2026-02-01"), d("2027-01-05")}
    high = rows_of(R.high_occupancy_dates(spark, folder))
    assert [r["stay_date"] for r in high] == [d("2026-01-14")]
    assert len(rows_of(R.otb_segment_mix(spark, folder))) == 2 * len(future)


def test_pickup_between_snapshots(spark, folder):
    rows = rows_of(R.otb_pickup(spark, folder))
    assert [(r["stay_date"], r["pickup_rooms"], r["days_between"]) for r in rows] == [(d("2026-01-14"), 10, 2)]


def test_budget_repeat_rows_count_once(spark, folder):
    budget = rows_of(R.resolve_budget(spark, folder))
    assert len(budget) == 12
    cover = {r["month"]: r for r in rows_of(R.budget_coverage_check(spark, folder))}
    assert cover[1]["target_rows"] == 2 and cover[2]["target_rows"] == 1


def test_rate_advice(spark, folder):
    advice = {r["stay_date"]: r for r in rows_of(R.rate_advice(spark, folder))}
    raised = advice[d("2026-01-14")]
    assert raised["advice"] == "raise" and raised["recent_pickup_rooms"] == 10 and raised["rate_change_pct"] == 10.0
    assert approx(raised["suggested_adr"], 220000.0)
    assert {r["advice"] for k, r in advice.items() if k != d("2026-01-14")} == {"hold"}


def test_stay_demand_forecast_without_history_keeps_otb(spark, folder):
    rows = {r["stay_date"]: r for r in rows_of(R.stay_demand_forecast(spark, folder))}
    # The latest snapshot (exported 2026-01-12) holds three dates on or after its export day.
    assert set(rows) == {d("2026-01-14"), d("2026-01-20"), d("2027-01-05")}
    assert rows[d("2026-01-14")]["days_out"] == 2 and rows[d("2026-01-14")]["otb_rooms"] == 120
    # No stay date has been reported after arrival yet, so there is no pickup history.
    assert all(r["samples"] == 0 and r["forecast_rooms"] == r["otb_rooms"] for r in rows.values())


def test_month_end_forecast_without_history(spark, folder):
    [row] = rows_of(R.month_end_attainment_forecast(spark, folder))
    # January on the books (latest snapshot wins): 13th 100, 14th 120, 20th 50 rooms.
    assert (row["year"], row["month"], row["otb_room_nights"]) == (2026, 1, 270)
    assert float(row["otb_revenue"]) == 60000000
    # No realised history, so the forecast equals the books and there is no spread.
    assert approx(row["forecast_revenue"], 60000000) and row["revenue_sd"] == 0.0
    assert approx(row["forecast_attainment_pct"], 60.0) and row["reach_probability"] == 0.0


def test_year_blind_months(spark, folder):
    from innsight.operators import budget as B
    from innsight.plans.inputs import anchors_of, bookings_of, otb_of
    from innsight.sources.tables import Portfolio

    p = Portfolio(spark, folder)
    anchors = anchors_of(bookings_of(p))
    budget = B.resolve_budget(p.budget_targets, p.budget_edits)
    [att] = rows_of(B.otb_month_attainment(otb_of(p), anchors, budget, match_year=False))
    # January 2027 adds to January 2026 when the year is ignored.
    assert float(att["revenue"]) == 57000000 and att["room_nights"] == 270
    outlook = sorted(rows_of(B.budget_outlook(otb_of(p), anchors, budget, p.hotels, match_year=False)),
                     key=lambda r: r["offset"])
    assert outlook[0]["room_nights"] == 270 and approx(outlook[0]["occ_pct"], 270 / (130 * 31) * 100)
