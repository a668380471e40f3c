"""Pricing from past bookings: how demand answers to the rate, and how many rooms to hold for dearer guests."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.metrics import ratio

# The search for protected rooms runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# First day ahead of each band of booking distance, and its label.
DISTANCE_BANDS = [(90, "90+"), (30, "30-89"), (7, "7-29"), (0, "0-6")]


def distance_band(lead_time: Column) -> Column:
    band = F.lit(None).cast("string")
    for start, label in reversed(DISTANCE_BANDS):
        band = F.when(lead_time >= start, label).otherwise(band)
    return band


def best_rate(slope: Column, mean_rate: Column, mean_nights: Column, low: Column, high: Column) -> Column:
    """The rate from ``low`` to ``high`` with most revenue if nights follow a line through the means."""
    def revenue(rate: Column) -> Column:
        return rate * (mean_nights + slope * (rate - mean_rate))

    top = (slope * mean_rate - mean_nights) / (2 * slope)
    end = F.when(revenue(high) >= revenue(low), high).otherwise(low)
    return F.when(slope < 0, F.least(F.greatest(top, low), high)).when(slope >= 0, end)


def rate_response(bookings: DataFrame) -> DataFrame:
    """Per hotel and booking distance, how nights sold answer to the rate, and the rate with most revenue.

    Individual bookings are added up by arrival date.  Only dates of the same month and
    weekday are compared, so that a season with high rates and high demand isn't taken
    for an effect of the rate.  The slope comes from sums, so no points are gathered.
    """
    fit = bookings.filter("market_segment = 'FIT' and arrival_on is not null and lead_time >= 0 and room_nights > 0")
    points = fit.groupBy("property_id", distance_band(F.col("lead_time")).alias("band"), "arrival_on").agg(
        F.sum("room_nights").cast("double").alias("nights"), F.sum("room_revenue").alias("revenue"))
    points = points.withColumn("rate", ratio(F.col("revenue"), F.col("nights"))).filter("rate > 0")
    peers = Window.partitionBy("property_id", "band", F.trunc("arrival_on", "month"), F.dayofweek("arrival_on"))
    differ = F.min("rate").over(peers) < F.max("rate").over(peers)
    points = points.select("*", *(F.when(differ, F.col(c) - F.avg(c).over(peers)).alias(f"{c}_apart")
                                  for c in ("rate", "nights")))
    sums = points.groupBy("property_id", "band").agg(
        F.count(F.lit(1)).alias("points"), F.avg("rate").alias("mean_rate"), F.avg("nights").alias("mean_nights"),
        (F.sum(F.col("rate_apart") * F.col("nights_apart")) / F.sum(F.col("rate_apart") ** 2)).alias("slope"),
        F.min("rate").alias("low"), F.max("rate").alias("high"))
    best = best_rate(*(F.col(c) for c in ("slope", "mean_rate", "mean_nights", "low", "high")))
    return sums.select("property_id", "band", "points", "mean_rate", "mean_nights", "slope", best.alias("best_rate"))


def protected_rooms(rates: list[float], demands: list[np.ndarray], capacity: int) -> list[int]:
    """How many rooms each rate should leave to the rates before it, which are dearer.

    ``demands`` has the probability of each number of rooms asked for at a rate.  ``worth``
    is what each further room adds to the expected revenue of the rates seen so far.
    """
    worth, held = np.zeros(capacity + 1), []
    for rate, demand in zip(rates, demands):
        keep = int((worth[1:] > rate * (1 + 1e-12)).sum())
        held.append(keep)
        reached = np.concatenate([1 - np.concatenate([[0.0], np.cumsum(demand)]), np.zeros(capacity)])
        after = worth.copy()
        for room in range(keep + 1, capacity + 1):
            fewer = min(room - keep, len(demand))  # numbers of rooms that leave this room to dearer rates
            after[room] = rate * max(reached[room - keep], 0.0) + demand[:fewer] @ worth[room - np.arange(fewer)]
        worth = after
    return held


def rate_class_protection(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rooms that each hotel should hold back from a rate type for guests who pay more.

    Cheap rate types are asked for first.  A type's demand for a night is taken to vary as
    its rooms did over all nights with bookings.  Rooms are counted per night and type in
    the cluster; a task sees how often each number of rooms occurred at one hotel.
    """
    kept = bookings.filter("arrival_on is not null and rate_type is not null and rooms >= 1 and los >= 1 and room_revenue > 0")
    stays = kept.groupBy("property_id", "rate_type", "arrival_on", "los").agg(
        F.sum("rooms").alias("rooms"), F.sum("room_revenue").alias("revenue"))
    rates = stays.groupBy("property_id", "rate_type").agg(
        ratio(F.sum("revenue"), F.sum(F.col("rooms") * F.col("los"))).alias("rate"))
    night = F.explode(F.sequence("arrival_on", F.date_add("arrival_on", F.col("los") - 1))).alias("stay_date")
    nights = stays.select("property_id", "rate_type", "rooms", night).groupBy("property_id", "rate_type", "stay_date").agg(
        F.sum("rooms").alias("rooms"))
    open_nights = nights.groupBy("property_id").agg(F.countDistinct("stay_date").alias("all_nights"))
    counted = nights.groupBy("property_id", "rate_type", "rooms").agg(F.count(F.lit(1)).alias("nights"))
    counted = counted.join(rates, ["property_id", "rate_type"]).join(open_nights, "property_id").join(
        hotels.select("property_id", F.col("capacity").cast("long").alias("capacity")), "property_id")

    def protected(hotel: pd.DataFrame) -> pd.DataFrame:
        capacity, total = int(hotel["capacity"].iloc[0]), int(hotel["all_nights"].iloc[0])
        types = sorted(hotel.groupby("rate_type"), key=lambda t: (-t[1]["rate"].iloc[0], t[0]))
        demands = []
        for _, rows in types:
            rooms = np.minimum(rows["rooms"].to_numpy(), capacity)  # more than all rooms can't be sold
            demand = np.bincount(rooms, rows["nights"], capacity + 1)
            demand[0] += total - rows["nights"].sum()
            demands.append(demand / total)
        found = pd.DataFrame({"rate_type": [name for name, _ in types], "rate": [t["rate"].iloc[0] for _, t in types]})
        found["protected_rooms"] = protected_rooms(found["rate"].tolist(), demands, capacity)
        found["sell_limit"] = capacity - found["protected_rooms"]
        found.insert(0, "property_id", hotel["property_id"].iloc[0])
        return found

    return counted.groupBy("property_id").applyInPandas(
        protected, "property_id long, rate_type string, rate double, protected_rooms long, sell_limit long")
