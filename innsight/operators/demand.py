"""Signals on future stay dates: how far to oversell, and where booking speed shifts."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight import config
from innsight.functions.metrics import ratio
from innsight.functions.parse import parse_date, trim_ws

# Functions of this module run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Statuses of lines that came to nothing (cancelled, no-show), and of all that were sold.
LOST_STATUSES = ["취소", "NS"]
SOLD_STATUSES = ["RR", "CI", "RC", "CO", *LOST_STATUSES]

# First day ahead of each band in which booking speeds are compared.
PACE_BANDS = [0, 30, 60, 90]

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE = 1.4826


def too_many_arrive(sold: int, capacity: int, loss_rate: float) -> float:
    """Probability that more than ``capacity`` of ``sold`` rooms arrive."""
    if sold <= capacity:
        return 0.0
    if loss_rate <= 0:
        return 1.0
    stay, lose, ways = math.log1p(-loss_rate), math.log(loss_rate), math.lgamma(sold + 1)
    return 1.0 - math.fsum(
        math.exp(ways - math.lgamma(i + 1) - math.lgamma(sold - i + 1) + i * stay + (sold - i) * lose)
        for i in range(capacity + 1))


def sell_limit(capacity: int, loss_rate: float | None, risk: float) -> int | None:
    """The most rooms to sell so that more than ``capacity`` arrive with probability ``risk`` at most.

    None without a loss rate, or where any number of rooms could be sold.
    """
    if loss_rate is None or math.isnan(loss_rate) or loss_rate >= 1 or risk >= 1:
        return None
    fits, step = capacity, 1
    while too_many_arrive(fits + step, capacity, loss_rate) <= risk + 1e-12:
        fits, step = fits + step, step * 2
    while step:
        if too_many_arrive(fits + step, capacity, loss_rate) <= risk + 1e-12:
            fits += step
        step //= 2
    return fits


def loss_rates(lines: DataFrame) -> DataFrame:
    """Per hotel, its reporting date and the share of sold lines that were cancelled or did not show."""
    status = trim_ws("status")
    active = status.isin(config.ACTIVE_STATUSES)
    sums = lines.groupBy("property_id").agg(
        F.max(F.when(active, parse_date("booked_on"))).alias("as_of"),
        F.count_if(status.isin(LOST_STATUSES)).alias("lost"), F.count_if(status.isin(SOLD_STATUSES)).alias("sold"))
    return sums.select("property_id", "as_of", ratio(F.col("lost"), F.col("sold")).alias("loss_rate"))


def overbooking_limits(otb: DataFrame, rates: DataFrame, hotels: DataFrame, risk: float = 0.05) -> DataFrame:
    """How many rooms each hotel can sell per stay date from its reporting date on.

    The limit depends on the hotel alone, so it is computed once per hotel.
    """
    @F.pandas_udf("long")
    def limits(capacity: pd.Series, loss_rate: pd.Series) -> pd.Series:
        return pd.Series([sell_limit(int(c), r, risk) for c, r in zip(capacity, loss_rate)], dtype="Int64")

    per_hotel = hotels.select("property_id", "capacity").join(rates, "property_id").select(
        "*", limits("capacity", "loss_rate").alias("sell_limit"))
    rows = otb.join(per_hotel, "property_id").filter(F.col("stay_date") >= F.col("as_of"))
    return rows.select("property_id", "stay_date", "capacity", "total_rooms", "loss_rate", "sell_limit",
                       (F.col("sell_limit") - F.col("total_rooms")).alias("still_open"))


def pace_shift_dates(pickup: DataFrame, files: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Stay dates whose daily pickup is far from what the hotel usually sees that far ahead.

    Usual is the median of the hotel's daily pickups in the band of days ahead, and the
    distance is measured in median absolute deviations.  Both medians are taken over
    counted distinct values, so a hotel with a long history stays small.
    """
    days_ahead = F.datediff("stay_date", F.to_date("exported_at"))
    band = F.lit(PACE_BANDS[0])
    for start in PACE_BANDS[1:]:  # the farthest band is tested first
        band = F.when(F.col("days_ahead") >= start, F.lit(start)).otherwise(band)
    rows = pickup.join(files.select("file_id", "exported_at"), "file_id").withColumn("days_ahead", days_ahead)
    rows = rows.filter("days_between >= 1 and days_ahead >= 0").select(
        "*", band.alias("band"), ratio(F.col("pickup_rooms"), F.col("days_between")).alias("daily_pickup"))
    keys = ["property_id", "band"]
    counted = rows.groupBy(*keys, "daily_pickup").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy(*keys).agg(F.percentile("daily_pickup", F.lit(0.5), F.col("n")).alias("usual"))
    distance = F.abs(F.col("daily_pickup") - F.col("usual"))
    spread = counted.join(usual, keys).groupBy(*keys, "usual").agg(
        F.percentile(distance, F.lit(0.5), F.col("n")).alias("spread")).filter("spread > 0")
    score = (F.col("daily_pickup") - F.col("usual")) / (F.lit(MAD_SCALE) * F.col("spread"))
    return rows.join(spread, keys).withColumn("score", score).filter(F.abs("score") > threshold).select(
        "property_id", "file_id", "prev_file_id", "stay_date", "days_ahead", "days_between", "pickup_rooms",
        "daily_pickup", "usual", "score")
