"""Reporting date and reporting periods of each hotel.

A hotel's reporting date (``as_of``) is the latest booking date among its
cleaned bookings.  Around it lie six periods: the current and previous day,
week (Monday-based) and month.  A current week or month runs up to ``as_of``;
a previous one is whole.

Tagging bookings with their periods is one equi-join of the bookings to the
per-hotel anchor (one row per hotel, so it is broadcast: its size grows with
the number of hotels, never with bookings) followed by a projection that
evaluates all six memberships; no range join, no shuffle of bookings by hotel
and no per-period rescans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = ["daily", "weekly", "monthly"]
PERIODS = ["current", "previous"]


def booking_anchor(bookings: DataFrame) -> DataFrame:
    """One row per hotel with a dated booking: ``as_of`` = latest booked_on."""
    return (
        bookings.filter(F.col("booked_on").isNotNull())
        .groupBy("property_id")
        .agg(F.max("booked_on").alias("as_of"))
    )


def _bounds(as_of: Column) -> list[tuple[str, str, Column, Column]]:
    week_start = F.date_trunc("week", as_of).cast("date")
    month_start = F.trunc(as_of, "month")
    return [
        ("daily", "current", as_of, as_of),
        ("daily", "previous", F.date_sub(as_of, 1), F.date_sub(as_of, 1)),
        ("weekly", "current", week_start, as_of),
        ("weekly", "previous", F.date_sub(week_start, 7), F.date_sub(week_start, 1)),
        ("monthly", "current", month_start, as_of),
        ("monthly", "previous", F.add_months(month_start, -1), F.date_sub(month_start, 1)),
    ]


def period_bounds(anchors: DataFrame) -> DataFrame:
    """Six rows per hotel: grain, period and inclusive start/end dates."""
    rows = F.array(
        *[
            F.struct(F.lit(g).alias("grain"), F.lit(p).alias("period"), s.alias("start_on"), e.alias("end_on"))
            for g, p, s, e in _bounds(F.col("as_of"))
        ]
    )
    return anchors.select("property_id", F.inline(rows))


def tag_periods(bookings: DataFrame, anchors: DataFrame, current_only: bool = False) -> DataFrame:
    """Bookings with ``grain`` and ``period``, one row per period they fall in.

    A booking can fall in up to three periods (one per grain); bookings outside
    every period, and bookings with a null booked_on, drop out.  With
    ``current_only`` only current periods are tagged.
    """
    d = F.col("booked_on")
    tags = F.array(
        *[
            F.when(d.between(s, e), F.struct(F.lit(g).alias("grain"), F.lit(p).alias("period")))
            for g, p, s, e in _bounds(F.col("as_of"))
            if not current_only or p == "current"
        ]
    )
    joined = bookings.join(anchors.select("property_id", "as_of"), "property_id", "inner")
    tagged = joined.select("*", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_tag"))
    return tagged.select(*bookings.columns, "as_of", "_tag.grain", "_tag.period")


def grain_spine(anchors: DataFrame) -> DataFrame:
    """One row per hotel and grain, for reports that must list every grain."""
    return anchors.select("property_id", "as_of", F.explode(F.array(*[F.lit(g) for g in GRAINS])).alias("grain"))


def earliest_period_start(anchors: DataFrame):
    """The earliest day any hotel's periods reach back to (first day of the previous month).

    A one-row aggregate over one row per hotel, returned as a single date.
    """
    return anchors.agg(F.min(F.add_months(F.trunc("as_of", "month"), -1)).alias("d")).first()["d"]


def recent_bookings(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Bookings that can fall in a reporting period, filtered by a literal date.

    Period membership needs only bookings made on or after the earliest period
    start.  As a literal, the bound reaches the Parquet scan of a written
    bookings table, whose files are sorted by booking date, so row groups of
    older bookings are skipped instead of read.
    """
    start = earliest_period_start(anchors)
    if start is None:
        return bookings
    return bookings.filter(F.col("booked_on") >= F.lit(start))


def tag_current_and_last_year(bookings: DataFrame, anchors: DataFrame, days: int = 364) -> DataFrame:
    """Bookings tagged with each current period and its same-time-last-year window.

    The last-year window of a current period is the same dates shifted back by
    ``days`` (364 keeps weekdays aligned).  Like :func:`tag_periods`, this is
    one join to the per-hotel anchor and one projection.
    """
    d = F.col("booked_on")
    tags = []
    for g, p, s, e in _bounds(F.col("as_of")):
        if p != "current":
            continue
        tags.append(F.when(d.between(s, e), F.struct(F.lit(g).alias("grain"), F.lit("current").alias("period"))))
        tags.append(F.when(d.between(F.date_sub(s, days), F.date_sub(e, days)),
                           F.struct(F.lit(g).alias("grain"), F.lit("last_year").alias("period"))))
    joined = bookings.join(anchors.select("property_id", "as_of"), "property_id", "inner")
    tagged = joined.select("*", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("_tag"))
    return tagged.select(*bookings.columns, "as_of", "_tag.grain", "_tag.period")
