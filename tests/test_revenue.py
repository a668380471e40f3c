"""Rate response, protected rooms, hidden demand and group prices against plain calculations."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from innsight.operators import revenue as V
from tests.conftest import approx, rows_of

BOOKING = ("property_id long, market_segment string, arrival_on date, lead_time int, room_nights long, "
           "room_revenue decimal(18,2), rate_type string, rooms int, los int")


def bookings(spark, rows):
    names = [part.split()[0] for part in BOOKING.split(", ")]
    usual = {"market_segment": "FIT", "lead_time": 1, "room_nights": 1, "rate_type": "BAR", "rooms": 1, "los": 1}
    from decimal import Decimal

    full = [{**usual, **r, "room_revenue": Decimal(str(r["room_revenue"]))} for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], BOOKING)


def test_rate_response_finds_the_planted_slope(spark):
    """Weekends and summer have high rates and high demand; only within them does a higher rate cost nights."""
    rng, rows, points = random.Random(2), [], []
    for day in range(400):
        date = dt.date(2024, 1, 1) + dt.timedelta(day)
        season = 20 * (date.weekday() >= 5) + 30 * (date.month in (7, 8))
        rate = 100 + season + rng.randint(-10, 10)
        nights = 60 + season - (rate - 100 - season)
        rows.append({"property_id": 1, "arrival_on": date, "room_nights": nights, "room_revenue": rate * nights})
        points.append((date, rate, nights))
    rows += [{"property_id": 2, "arrival_on": dt.date(2024, 1, 1), "lead_time": 90, "room_revenue": 50},
             {"property_id": 2, "arrival_on": dt.date(2024, 1, 1), "lead_time": 8, "room_revenue": 0},
             {"property_id": 3, "arrival_on": None, "room_revenue": 9},
             {"property_id": 3, "arrival_on": dt.date(2024, 1, 1), "market_segment": "Group", "room_revenue": 9}]
    found = {(r["property_id"], r["band"]): r for r in rows_of(V.rate_response(bookings(spark, rows)))}
    assert set(found) == {(1, "0-6"), (2, "90+")} and found[2, "90+"]["slope"] is found[2, "90+"]["best_rate"] is None
    one = found[1, "0-6"]
    mean_rate, mean_nights = (statistics.fmean(p[i] for p in points) for i in (1, 2))
    assert one["points"] == 400 and approx(one["slope"], -1) and approx(one["mean_rate"], mean_rate)
    rates = np.linspace(min(p[1] for p in points), max(p[1] for p in points), 100_001)
    assert approx(one["best_rate"], rates[np.argmax(rates * (mean_nights - (rates - mean_rate)))], 1e-4)


@pytest.mark.parametrize("slope, best", [(0.0, 9.0), (5.0, 9.0), (-100.0, 1.05), (-1.0, 6.0)])
def test_best_rate_stays_within_rates_seen(spark, slope, best):
    from pyspark.sql import functions as F

    value = V.best_rate(*map(F.lit, (slope, 2.0, 10.0, 1.0, 9.0)))
    assert approx(spark.range(1).select(value).first()[0], best)


def exhaustive_protection(rates, demands, capacity):
    """Expected revenue by trying every number of accepted rooms for every demand."""
    best, held = [0.0] * (capacity + 1), []
    for rate, demand in zip(rates, demands):
        held.append(sum(best[n] - best[n - 1] > rate + 1e-9 for n in range(1, capacity + 1)))
        best = [sum(p * max(rate * a + best[x - a] for a in range(min(d, x) + 1)) for d, p in enumerate(demand))
                for x in range(capacity + 1)]
    return held


def test_protected_rooms_equal_exhaustive_search():
    rng = np.random.default_rng(4)
    for _ in range(40):
        capacity, types = int(rng.integers(1, 12)), int(rng.integers(1, 5))
        demands = [rng.dirichlet(np.full(capacity + 1, 0.5)) for _ in range(types)]
        rates = sorted((float(r) for r in rng.integers(1, 30, types)), reverse=True)
        assert V.protected_rooms(rates, demands, capacity) == exhaustive_protection(rates, demands, capacity)


def test_rate_types_are_protected_per_hotel(spark):
    day = dt.date(2024, 5, 1)
    rows = [{"property_id": 1, "arrival_on": day + dt.timedelta(i), "rate_type": "dear", "rooms": 2 + i % 2, "los": 1,
             "room_revenue": 300 * (2 + i % 2)} for i in range(4)]
    rows += [{"property_id": 1, "arrival_on": day, "rate_type": name, "rooms": 1, "los": 4, "room_revenue": 400}
             for name in ("b", "a")] + [{"property_id": 1, "arrival_on": day, "rate_type": None, "room_revenue": 5}]
    hotels = spark.createDataFrame([(1, 5)], "property_id long, capacity int")
    found = {r["rate_type"]: r for r in rows_of(V.rate_class_protection(bookings(spark, rows), hotels))}
    # Two rooms always go at 300, a third on half of the nights, which is worth 150 and more than 100.
    assert {t: (r["rate"], r["protected_rooms"], r["sell_limit"]) for t, r in found.items()} == {
        "dear": (300.0, 0, 5), "a": (100.0, 3, 2), "b": (100.0, 3, 2)}
