"""Cleaning, enrichment, periods and production reports on hand-made booking rows.

The rows are invented for the test: one hotel's booking export with the edge
cases the cleaning rules exist for (padded statuses, blank or bad cells, a
total row, a nameless line, lower-case status, cancelled line).
"""

from __future__ import annotations

import pytest

from innsight.plans import reports as R
from tests.conftest import approx, d, export_file, rows_of, write_portfolio

HEADER = "고객명,상태,예약일자,입실일자,퇴실일자,객실수,박수,총금액,객실료,시장,거래처,국적,객실타입,서비스코드,요금타입,패키지"

# id, guest, status, booked, arrival, rooms, los, gross, room, market, account, country, service, rate, package
ROWS = [
    (1, "G1", "RR", "2026-01-14", "2026-01-20", "1", "2", "500000", "400000", "OTA", "아고다", "KOR", "bf", None, None),
    (2, "G2", " CI ", "2026-01-14", "2026-01-14", None, "1", "300000", "300000", None, "Personal", "KOR", None, "RO", None),
    (3, "G3", "RC", "2026-01-14", "2026-01-20", "5", "2", "2400000", "2000000", "bgrp", "A여행사", "JPN", None, None, "조식PKG"),
    (4, "G4", "RR", "2026-01-13", "2026-02-01", "1", "3", "900000", "750000", "OTA", "트립비토즈", "USA", None, None, "BBQ"),
    (5, "G5", "RR", "2026-01-12", "bad", "1", "x", "1,000", "100000", "FIT", "EXPEDIA", "USA", "BUF", None, None),
    (6, "G6", "RR", "2026-01-05", "2026-01-04", "2", "1", "440000", "400000", "FIT", "mice팀", "CHN", None, "B.F", None),
    (7, "G7", "RR", "2025-12-31", "2026-01-10", "1", "4", "1000000", "800000", "OTA", "익스피디아 E.C", "JPN", None, None, None),
    (8, "G8", "취소", "2026-01-15", "2026-01-20", "1", "1", "100000", "100000", "OTA", "아고다", "KOR", None, None, None),
    (9, None, "RR", "2026-01-14", "2026-01-20", "1", "1", "100000", "100000", "OTA", "아고다", "KOR", None, None, None),
    (10, "총합계", "RR", "2026-01-14", None, "9", "9", "999999", "999999", None, None, None, None, None, None),
    (11, "G11", "rr", "2026-01-14", "2026-01-20", "1", "1", "100000", "100000", "OTA", "아고다", "KOR", None, None, None),
]


def booking_line(file_id, row):
    (i, guest, status, booked, arrival, rooms, los, gross, room, market, account, country, service, rate,
     package) = row
    return {
        "file_id": file_id, "line_no": i + 3, "guest_name": guest, "status": status, "booked_on": booked,
        "arrival_on": arrival, "departure_on": None, "rooms": rooms, "los": los, "gross_revenue": gross,
        "room_revenue": room, "market": market, "account": account, "country": country, "room_type": None,
        "service_code": service, "rate_type": rate, "package": package, "remarks": None,
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("bookings"))
    files = [
        export_file(10, header=HEADER),
        # Rejected: an empty delivery, a cp949 text file and a header missing columns.
        export_file(11, header=None, byte_size=0),
        export_file(12, header=HEADER, encoding="cp949"),
        export_file(13, header="상태,예약일자"),
    ]
    lines = [booking_line(10, r) for r in ROWS] + [booking_line(f, ROWS[0]) for f in (11, 12, 13)]
    return write_portfolio(out, export_files=files, booking_lines=lines)


def by_line(rows):
    return {r["line_no"] - 3: r for r in rows}


def test_file_audit_reasons(spark, folder):
    audit = {r["file_id"]: r for r in rows_of(R.export_file_audit(spark, folder))}
    assert audit[10]["accepted"] and audit[10]["reason"] is None
    assert audit[11]["reason"] == "empty"
    assert audit[12]["reason"] == "encoding"
    assert audit[13]["reason"] == "missing_column"


def test_cleaning_keeps_active_named_rows(spark, folder):
    rows = by_line(rows_of(R.clean_booking_lines(spark, folder)))
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[2]["status"] == "CI" and rows[2]["rooms"] == 1
    assert rows[5]["arrival_on"] is None and rows[5]["los"] == 0
    assert float(rows[5]["gross_revenue"]) == 0.0 and float(rows[5]["room_revenue"]) == 100000.0


def test_enrichment_columns(spark, folder):
    rows = by_line(rows_of(R.enrich_bookings(spark, folder)))
    expected = {
        1: (2, 6, True, "FIT", True),
        2: (1, 0, False, "FIT", False),
        3: (10, 6, True, "Group", False),
        4: (3, 19, True, "FIT", False),
        5: (0, 0, False, "FIT", True),
        6: (2, -1, True, "FIT", False),
        7: (4, 10, False, "FIT", True),
    }
    for i, (rn, lead, bf, seg, ota) in expected.items():
        r = rows[i]
        assert (r["room_nights"], r["lead_time"], r["has_breakfast"], r["market_segment"], r["is_global_ota"]) == (
            rn, lead, bf, seg, ota), i


def test_anchor_and_bounds(spark, folder):
    assert rows_of(R.booking_anchor(spark, folder)) == [{"property_id": 1, "as_of": d("2026-01-14")}]
    bounds = {(r["grain"], r["period"]): (r["start_on"], r["end_on"]) for r in rows_of(R.period_bounds(spark, folder))}
    assert bounds[("weekly", "current")] == (d("2026-01-12"), d("2026-01-14"))
    assert bounds[("weekly", "previous")] == (d("2026-01-05"), d("2026-01-11"))
    assert bounds[("monthly", "previous")] == (d("2025-12-01"), d("2025-12-31"))
    assert bounds[("daily", "previous")] == (d("2026-01-13"), d("2026-01-13"))


def test_kpi_summary(spark, folder):
    kpi = {(r["grain"], r["period"]): r for r in rows_of(R.kpi_summary(spark, folder))}
    expected = {
        ("daily", "current"): (3200000, 2700000, 13, 207692.3077),
        ("daily", "previous"): (900000, 750000, 3, 250000.0),
        ("weekly", "current"): (4100000, 3550000, 16, 221875.0),
        ("weekly", "previous"): (440000, 400000, 2, 200000.0),
        ("monthly", "current"): (4540000, 3950000, 18, 219444.4444),
        ("monthly", "previous"): (1000000, 800000, 4, 200000.0),
    }
    for key, (gross, room, rn, adr) in expected.items():
        r = kpi[key]
        assert float(r["gross_revenue"]) == gross and float(r["room_revenue"]) == room
        assert r["room_nights"] == rn and approx(r["adr"], adr, 1e-9 + 1e-6), key


def test_segments_sum_to_totals(spark, folder):
    seg = rows_of(R.segment_comparison(spark, folder))
    comp = {r["grain"]: r for r in rows_of(R.period_comparison(spark, folder))}
    assert len(seg) == 6
    for grain, total in comp.items():
        parts = [r for r in seg if r["grain"] == grain]
        assert sum(r["cur_room_nights"] for r in parts) == total["cur_room_nights"]
        assert sum(float(r["prev_gross_revenue"]) for r in parts) == float(total["prev_gross_revenue"])


def test_fit_behavior_and_top_country(spark, folder):
    beh = {r["grain"]: r for r in rows_of(R.fit_behavior(spark, folder))}
    assert approx(beh["monthly"]["avg_lead_time"], 4.8) and approx(beh["monthly"]["avg_los"], 1.4)
    top = {r["grain"]: r for r in rows_of(R.fit_top_country(spark, folder))}
    assert top["monthly"]["top_country"] == "KOR" and top["monthly"]["rows"] == 2


def test_account_filters(spark, folder):
    pure = {r["line_no"] - 3 for r in rows_of(R.pure_fit_bookings(spark, folder)) if r["grain"] == "monthly"}
    assert pure == {1, 2, 4, 5}
    stats = {r["account"]: r for r in rows_of(R.account_stats(spark, folder)) if r["grain"] == "monthly"}
    assert stats["EXPEDIA"]["net_adr"] is None
    ranked = [r["account"] for r in sorted(rows_of(R.top_accounts_by_adr(spark, folder)), key=lambda r: r["rank"])
              if r["grain"] == "monthly"]
    assert ranked[-1] == "EXPEDIA"
    ota = {(r["account"], r["country"]) for r in rows_of(R.ota_country_mix(spark, folder)) if r["grain"] == "monthly"}
    assert ota == {("아고다", "KOR"), ("트립비토즈", "USA")}
    target = {r["line_no"] - 3 for r in rows_of(R.target_account_bookings(spark, folder)) if r["grain"] == "monthly"}
    assert target == {1, 2, 4}
    rates = {r["account"]: r for r in rows_of(R.account_breakfast_rate(spark, folder)) if r["grain"] == "monthly"}
    assert rates["Personal"]["rate_pct"] == 0.0 and rates["아고다"]["rate_pct"] == 100.0


def test_digest_is_bounded_and_ordered(spark, folder):
    for r in rows_of(R.top_account_digest(spark, folder)):
        ranks = [e["rank"] for e in r["top_accounts"]]
        assert ranks == sorted(ranks) and len(ranks) <= 5 and len(ranks) == min(5, r["n_accounts"])


def test_breakfast_share_counts_rows(spark, folder):
    share = {(r["grain"], r["scope"]): r for r in rows_of(R.breakfast_share(spark, folder))}
    # Monthly current: rows 1-6; breakfast on 1, 3, 4, 6.
    assert share[("monthly", "all")]["bookings"] == 6 and share[("monthly", "all")]["with_breakfast"] == 4
    assert share[("daily", "Group")]["bookings"] == 1
    assert all(0.0 <= r["share_pct"] <= 100.0 for r in share.values())


def test_coercion_audit(spark, folder):
    audit = {r["column_name"]: r for r in rows_of(R.coercion_audit(spark, folder)) if r["file_id"] == 10}
    assert audit["rooms"]["missing"] == 1 and audit["los"]["failed"] == 1
    assert audit["arrival_on"]["failed"] == 1 and audit["gross_revenue"]["failed"] == 1
    assert all(r["lines"] == 7 for r in audit.values())
