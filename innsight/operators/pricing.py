"""Comparisons that explain revenue: by account and country, like for like, and within a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.metrics import ratio
from innsight.operators.periods import tag_periods


def _exact_share(revenue: Column, part: Column, whole: Column) -> Column:
    """``revenue * part / whole`` in cents, halves away from zero, without an inexact step."""
    cents = (revenue * 100).try_cast("decimal(18,0)")
    parts, wholes = part.try_cast("decimal(15,0)"), whole.try_cast("decimal(15,0)")
    doubled = F.abs(cents * parts) * F.lit(2).cast("decimal(1,0)") + wholes
    twice = wholes * F.lit(2).cast("decimal(1,0)")
    rounded = (doubled - doubled % twice) / twice
    return F.when(cents * parts < 0, -rounded).otherwise(rounded).try_cast("decimal(30,0)") / 100


def revenue_change_drivers(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Room revenue change per account and country, split into sold volume and rate.

    The volume effect is the change in room nights at the previous rate; the rate effect
    is the rest.  Without room nights in both periods the whole change counts as volume.
    """
    keys = ["property_id", "grain", "account", "country"]

    def total(period: str, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("period") == period, F.col(value))), F.lit(0))

    sums = tag_periods(bookings, anchors).groupBy(*keys).agg(
        total("current", "room_revenue").cast("decimal(28,2)").alias("cur_room_revenue"),
        total("previous", "room_revenue").cast("decimal(28,2)").alias("prev_room_revenue"),
        total("current", "room_nights").alias("cur_room_nights"),
        total("previous", "room_nights").alias("prev_room_nights"))
    cur, prev = F.col("cur_room_nights"), F.col("prev_room_nights")
    change = F.col("cur_room_revenue") - F.col("prev_room_revenue")
    volume = F.when((cur > 0) & (prev > 0), _exact_share(F.col("prev_room_revenue"), cur - prev, prev)).otherwise(change)
    split = sums.withColumn("volume_effect", volume.cast("decimal(28,2)"))
    return split.withColumn("rate_effect", (change - F.col("volume_effect")).cast("decimal(28,2)"))


def like_for_like_rates(bookings: DataFrame) -> DataFrame:
    """Each account's net rate against what others paid for the same room type and arrival date.

    Bookings are summed per account and cell (hotel, arrival date, room type) before
    cells are compared, so a busy cell costs one row per account.
    """
    cell = ["property_id", "arrival_on", "room_type"]
    rows = bookings.filter((F.col("market_segment") == "FIT") & (F.col("room_nights") > 0)).dropna(
        subset=["account", "arrival_on", "room_type"])
    sums = rows.groupBy(*cell, "account").agg(F.sum("room_nights").alias("nights"), F.sum("room_revenue").alias("revenue"))
    whole = Window.partitionBy(*cell)
    others = sums.select(
        "*", (F.sum("nights").over(whole) - F.col("nights")).alias("other_nights"),
        (F.sum("revenue").over(whole) - F.col("revenue")).alias("other_revenue")).filter("other_nights > 0")
    expected = F.col("nights") * ratio(F.col("other_revenue"), F.col("other_nights"))
    found = others.groupBy("property_id", "account").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("nights").alias("room_nights"),
        F.sum("revenue").cast("decimal(28,2)").alias("room_revenue"), F.sum(expected).alias("expected_revenue"))
    index = F.when(F.col("expected_revenue") > 0, ratio(F.col("room_revenue"), F.col("expected_revenue"), 100.0))
    return found.withColumn("rate_index", index)


def city_benchmark(months: DataFrame, hotels: DataFrame) -> DataFrame:
    """Monthly occupancy, rate and revenue per available room against the other hotels of the city.

    ``months`` has one row per hotel and stay month; the peers' totals are the city's
    totals less the hotel's own.
    """
    city = Window.partitionBy("city", "year", "month")
    rows = months.join(hotels.select("property_id", "city"), "property_id")
    peers = rows.select("*", (F.count(F.lit(1)).over(city) - 1).alias("peers"), *[
        (F.sum(c).over(city) - F.col(c)).alias(f"peer_{c}") for c in ("room_nights", "available", "revenue")
    ]).filter("peers > 0")
    figures = peers.select(
        "*", ratio(F.col("peer_room_nights"), F.col("peer_available"), 100.0).alias("peer_occ_pct"),
        ratio(F.col("peer_revenue"), F.col("peer_room_nights")).alias("peer_adr"),
        ratio(F.col("peer_revenue"), F.col("peer_available")).alias("peer_revpar"))
    return figures.select(
        "property_id", "year", "month", "peers", "peer_occ_pct", "peer_adr", "peer_revpar",
        *[ratio(F.col(own), F.col(f"peer_{own}"), 100.0).alias(f"{name}_index")
          for own, name in (("occ_pct", "occ"), ("adr", "adr"), ("revpar", "revpar"))])
