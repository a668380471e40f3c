"""Forecasts far beyond the nights on the books, and how well each way of forecasting did.

The seasonal forecast knows a hotel's level, how its months and weekdays depart from it,
and the same weekday a year before.  Its range comes from how far past nights were off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.nights import final_nights
from innsight.operators.otb import (
    latest_snapshot_otb, snapshot_rows, snapshot_totals, stay_demand_forecast, usual_pickup_of_totals,
)

YEAR = 364
"""Days to the same weekday a year before."""
STEADY_NIGHTS = 1
"""Nights at the hotel's level that every month and weekday is averaged with, so that a few nights don't decide."""
YEAR_AGO_WEIGHT = 0.8
"""Weight of the nights about a year before, where known, against the hotel's usual month and weekday."""
ENOUGH_NIGHTS = 30
"""Past nights from which a hotel's own errors give the range; with fewer, a quarter of its rooms does."""


def departures(part: Column, values: int) -> Column:
    """Aggregate: for each value from 1 of a calendar part, its usual rooms over the hotel's level."""
    level = F.avg("total_rooms")
    return F.array(*(
        (F.coalesce(F.sum(F.when(part == k, F.col("total_rooms"))), F.lit(0)) + STEADY_NIGHTS * level)
        / ((F.count(F.when(part == k, 1)) + STEADY_NIGHTS) * level) for k in range(1, values + 1)))


def seasonal_demand_forecast(nights: DataFrame) -> DataFrame:
    """Rooms sold per night from a hotel's last final night to the end of the next calendar year.

    ``low`` and ``high`` enclose the forecast and about 80 % of outcomes.  Nights missing
    from ``nights`` are unknown, not empty.  All sums are of whole numbers, so the order of
    rows doesn't matter.
    """
    hotels = nights.groupBy("property_id").agg(
        F.max("stay_date").alias("last_on"), F.max("capacity").alias("capacity"), F.avg("total_rooms").alias("level"),
        departures(F.month("stay_date"), 12).alias("months"), departures(F.dayofweek("stay_date"), 7).alias("weekdays"))
    ends = F.make_date(F.year("last_on") + 1, F.lit(12), F.lit(31))
    ahead = hotels.select("property_id", F.explode(F.sequence(F.date_add("last_on", 1), ends)).alias("stay_date"))
    days = nights.select("property_id", "stay_date", "total_rooms").unionByName(ahead, allowMissingColumns=True)
    years = F.explode(F.array(F.lit(1), F.lit(2))).alias("years")
    before = nights.select("property_id", "stay_date", "total_rooms", years).groupBy(
        "property_id", F.date_add("stay_date", F.col("years") * YEAR).alias("stay_date")).agg(
        (F.sum((3 - F.col("years")) * F.col("total_rooms")) / F.sum(3 - F.col("years"))).alias("year_ago"))
    usual = F.col("level") * F.element_at("months", F.month("stay_date")) * F.element_at(
        "weekdays", F.dayofweek("stay_date"))
    mixed = usual + YEAR_AGO_WEIGHT * (F.coalesce("year_ago", usual) - usual)
    rows = days.join(before, ["property_id", "stay_date"], "left").join(hotels, "property_id").withColumn(
        "forecast_rooms", F.greatest(F.lit(0.0), F.least(mixed, "capacity")))
    hotel = Window.partitionBy("property_id")
    error = F.col("total_rooms") - F.col("forecast_rooms")
    spread = F.when(F.count("total_rooms").over(hotel) >= ENOUGH_NIGHTS, F.percentile(error, [0.1, 0.9]).over(hotel))
    loose = F.array(-F.col("capacity") / 4, F.col("capacity") / 4)
    rows = rows.withColumn("spread", F.coalesce(spread, loose)).filter("total_rooms is null")
    return rows.select(
        "property_id", "stay_date", "forecast_rooms",
        F.greatest(F.lit(0.0), F.col("forecast_rooms") + F.least(F.col("spread")[0], F.lit(0.0))).alias("low"),
        F.least(F.col("capacity").cast("double"), F.col("forecast_rooms") + F.greatest(F.col("spread")[1], F.lit(0.0))).alias("high"))


def known_at_starts(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """``rows`` once for each first day of a quarter after their ``received_at``, up to the hotel's ``end_on``.

    Hotel and file ids become pairs with that day.  So whatever works by hotel sees, for
    each day, only what was known before it.
    """
    first = F.add_months(F.trunc("received_at", "quarter"), 3)
    days = rows.join(ends, "property_id").filter(first <= F.col("end_on")).withColumn(
        "start_on", F.explode(F.sequence(first, F.col("end_on"), F.expr("interval 3 months"))))
    ids = {name: F.struct("start_on", name) for name in ("property_id", "file_id") if name in rows.columns}
    return days.withColumns(ids).drop("start_on", "end_on")


def by_quarter(lines: DataFrame) -> DataFrame:
    """Lines whose hotel id is a pair with the quarter in which they were received."""
    return lines.withColumn("property_id", F.struct(F.trunc("received_at", "quarter").alias("received_at"), "property_id"))


def _hotels_again(rows: DataFrame) -> DataFrame:
    return rows.select("property_id.*", *[c for c in rows.columns if c != "property_id"])


def latest_by_quarter(lines: DataFrame) -> DataFrame:
    """The latest row of each stay date among the lines received in each quarter; no other can be the latest at a start."""
    return _hotels_again(latest_snapshot_otb(by_quarter(lines), keep=["exported_at"]))


def totals_by_quarter(lines: DataFrame) -> DataFrame:
    """:func:`snapshot_totals` of the lines received in each quarter."""
    return _hotels_again(snapshot_totals(snapshot_rows(by_quarter(lines))))


def past_forecasts(lines: DataFrame, picked: DataFrame, totals: DataFrame, files: DataFrame, hotels: DataFrame) -> DataFrame:
    """Forecasts made at the start of each quarter and what came of them, a row per hotel, start and night.

    ``lines`` are the cleaned on-the-books lines of ``files``; ``picked`` and ``totals`` are their
    :func:`latest_by_quarter` and :func:`totals_by_quarter`.  Only these, and the lines of each hotel's
    last file before a start, are repeated by start.  Nights count if they were on the books at the
    start, are final now, and the night a year before was final then.
    """
    outcomes = final_nights(latest_snapshot_otb(picked, keep=["exported_at"]), hotels)
    ends = outcomes.groupBy("property_id").agg(F.max("stay_date").alias("end_on"))
    files = known_at_starts(files, ends)
    last = files.groupBy("property_id").agg(F.max(F.struct("exported_at", "file_id")).alias("last"))
    # At most one file per hotel and start, so the lines need not be shuffled to find theirs.
    last = F.broadcast(last.select("last.file_id.file_id").distinct())
    newest = known_at_starts(lines.join(last, "file_id", "left_semi"), ends)
    hotels = files.select("property_id").distinct().join(
        hotels.select(F.col("property_id").alias("id"), "capacity"), F.col("property_id.property_id") == F.col("id")).drop("id")
    latest = latest_snapshot_otb(known_at_starts(picked, ends), keep=["exported_at"])
    final = final_nights(latest, hotels)
    key = ["property_id", "stay_date"]
    year_ago = final.select("property_id", F.date_add("stay_date", YEAR).alias("stay_date"),
                            F.col("total_rooms").cast("double").alias("last_year"))
    pickup = usual_pickup_of_totals(known_at_starts(totals, ends), latest)
    books = stay_demand_forecast(snapshot_rows(newest), latest.drop("exported_at"), files, hotels, pickup)
    season = seasonal_demand_forecast(final)
    rows = latest.select(*key, F.col("total_rooms").cast("double").alias("booked")).filter(
        F.col("stay_date") >= F.col("property_id.start_on"))
    rows = rows.join(year_ago, key).join(season.withColumnRenamed("forecast_rooms", "season"), key).join(
        books.select(*key, F.col("forecast_rooms").alias("pace")), key, "left")
    # A night that the last export left out keeps the rooms of the export that had it.
    rows = rows.select(F.col("property_id.start_on").alias("start_on"), F.col("property_id.property_id").alias("property_id"),
                       "stay_date", F.coalesce("pace", "booked").alias("books"), "season", "low", "high", "last_year")
    return rows.join(outcomes.select(*key, "total_rooms"), key)


def forecast_track_record(past: DataFrame) -> DataFrame:
    """Errors of each way of forecasting per hotel and distance, from :func:`past_forecasts`."""
    days = F.datediff("stay_date", "start_on")
    band = F.when(days < 30, "0-29").when(days < 90, "30-89").otherwise("90+")
    methods = F.array(*(F.struct(F.lit(m).alias("method"), (F.col(m) - F.col("total_rooms")).alias("error"))
                        for m in ("books", "season", "last_year")))
    return past.select("property_id", band.alias("band"), F.inline(methods)).groupBy("property_id", "method", "band").agg(
        F.count(F.lit(1)).alias("nights"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"))
