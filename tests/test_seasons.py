"""Seasonal forecasts and the record of past forecasts, on nights made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from innsight.operators import otb as O
from innsight.operators import seasons as Y
from tests.conftest import approx, d, rows_of

NIGHTS = "property_id long, stay_date date, total_rooms long, capacity long"


def planted(property_id: int, date: dt.date, rng: random.Random) -> int:
    season = 60 + 25 * math.sin(2 * math.pi * date.timetuple().tm_yday / 365) + 12 * (date.weekday() in (4, 5))
    return max(1, min(100, round(season + rng.gauss(0, 6))))


def test_seasonal_forecast_beats_mean_and_last_year_on_held_out_nights(spark):
    rng = random.Random(3)
    days = [dt.date(2022, 1, 1) + dt.timedelta(n) for n in range(1460)]
    rooms = {(hotel, day): planted(hotel, day, rng) for hotel in (1, 2) for day in days}
    for start in (d("2024-01-01"), d("2024-07-01"), d("2025-04-01")):
        known = [(h, day, n, 100) for (h, day), n in rooms.items() if day < start]
        found = rows_of(Y.seasonal_demand_forecast(spark.createDataFrame(known, NIGHTS)))
        last = start - dt.timedelta(1)
        assert len(found) == 2 * (dt.date(last.year + 1, 12, 31) - last).days
        level = statistics.fmean(n for _, _, n, _ in known)
        errors, inside = {"season": [], "mean": [], "last": []}, []
        for r in found:
            assert 0 <= r["low"] <= r["forecast_rooms"] <= r["high"] <= 100
            now, ago = (rooms.get((r["property_id"], r["stay_date"] - dt.timedelta(n))) for n in (0, 364))
            if now and r["stay_date"] - dt.timedelta(364) < start:
                inside.append(r["low"] <= now <= r["high"])
                for name, value in (("season", r["forecast_rooms"]), ("mean", level), ("last", ago)):
                    errors[name].append(abs(value - now))
        season, mean, last = (statistics.fmean(errors[name]) for name in ("season", "mean", "last"))
        assert season < last < mean and 0.65 < statistics.fmean(inside) < 0.95


def test_hotels_with_few_nights_get_every_row(spark):
    nights = spark.createDataFrame([(1, d("2025-12-30"), 10, 40), (2, d("2025-12-31"), 40, 40)], NIGHTS)
    found = rows_of(Y.seasonal_demand_forecast(nights))
    assert len(found) == 366 + 365
    one = [r for r in found if r["property_id"] == 1]
    assert all(approx(r["forecast_rooms"], 10) and approx(r["low"], 0) and approx(r["high"], 20) for r in one)
    assert all(approx(r["forecast_rooms"], 40) and approx(r["high"], 40) for r in found if r["property_id"] == 2)
    assert Y.seasonal_demand_forecast(nights.limit(0)).isEmpty()


def test_later_files_play_no_part_at_a_start(spark):
    """A file of January says what only later quarters may know."""
    rows = spark.createDataFrame(
        [(1, 10, dt.datetime(2025, 1, 5)), (1, 11, dt.datetime(2025, 3, 31, 23)), (1, 12, dt.datetime(2025, 4, 1))],
        "property_id long, file_id long, received_at timestamp")
    ends = spark.createDataFrame([(1, d("2025-07-20"))], "property_id long, end_on date")
    found = {(str(r["property_id"]["start_on"]), r["file_id"]["file_id"]) for r in rows_of(Y.known_at_starts(rows, ends))}
    assert found == {("2025-04-01", 10), ("2025-04-01", 11), ("2025-07-01", 10), ("2025-07-01", 11), ("2025-07-01", 12)}


def test_track_record_averages_errors(spark):
    past = spark.createDataFrame(
        [(1, d("2025-01-01"), d("2025-01-30"), 12.0, 9.0, 10.0, 10), (1, d("2025-01-01"), d("2025-01-02"), 6.0, 10.0, 13.0, 10),
         (1, d("2025-01-01"), d("2025-01-31"), 10.0, 10.0, 7.0, 10)],
        "property_id long, start_on date, stay_date date, books double, season double, last_year double, total_rooms long")
    found = {(r["method"], r["band"]): (r["nights"], r["mean_error"], r["mean_abs_error"])
             for r in rows_of(Y.forecast_track_record(past))}
    assert found == {("books", "0-29"): (2, -1.0, 3.0), ("season", "0-29"): (2, -0.5, 0.5), ("last_year", "0-29"): (2, 1.5, 1.5),
                     ("books", "30-89"): (1, 0.0, 0.0), ("season", "30-89"): (1, 0.0, 0.0), ("last_year", "30-89"): (1, -3.0, 3.0)}


def test_starts_repeat_only_what_a_quarter_adds_up_to(spark):
    """Twenty exports of the same nights in one quarter leave one row per night to repeat, and the same pickup."""
    exported = [dt.datetime(2025, 1, 1) + dt.timedelta(days=k) for k in range(20)]
    lines = spark.createDataFrame(
        [(1, d("2025-01-15") + dt.timedelta(days=n), "", 0, 0, 10 + k + n, 0.0, 0, 0, 0, k, 5 + n, at, at)
         for k, at in enumerate(exported) for n in range(3)],
        "property_id long, stay_date date, weekday_label string, fit_rooms long, group_rooms long, total_rooms long, occ_pct double, "
        "adr int, revpar int, total_revenue int, file_id long, line_no int, exported_at timestamp, received_at timestamp")
    picked = Y.latest_by_quarter(lines)
    assert {(r["stay_date"].day, r["total_rooms"], r["received_at"]) for r in rows_of(picked)} == {
        (15 + n, 29 + n, d("2025-01-01")) for n in range(3)} and picked.count() == 3
    files = lines.select("file_id", "exported_at").distinct()
    keys = ("property_id", "band", "expected_pickup", "samples")
    expected = rows_of(O.usual_pickup(O.snapshot_rows(lines), O.latest_snapshot_otb(lines), files).select(*keys))
    found = rows_of(O.usual_pickup_of_totals(Y.totals_by_quarter(lines).drop("received_at"), picked).select(*keys))
    assert expected and sorted(map(str, found)) == sorted(map(str, expected))
