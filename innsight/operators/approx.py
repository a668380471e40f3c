"""Approximate distribution summaries with bounded error.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary):
each task summarises its rows and summaries merge after the shuffle, so a hotel
holding most of the bookings still costs one bounded summary per task.  The
accuracy parameter sets the rank error to ``1 / accuracy`` of the group size.

Channel volumes are exact: the number of distinct sales accounts is small and
a partial aggregation per account is cheaper than any sketch, so the
heavy-hitter threshold is applied to exact room nights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.metrics import ratio

# Rank error 1 / QUANTILE_ACCURACY of the group size (0.01% here).
QUANTILE_ACCURACY = 10_000


def approx_adr_quantiles(bookings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th percentile of per-booking net rate per hotel and month."""
    rated = bookings.filter(F.col("booked_on").isNotNull() & (F.col("room_nights") > 0)).select(
        "property_id",
        F.year("booked_on").alias("year"),
        F.month("booked_on").alias("month"),
        (F.col("room_revenue").cast("double") / F.col("room_nights")).alias("rate"),
    )
    q = rated.groupBy("property_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rate", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "property_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "n",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


def approx_lead_time_quantiles(bookings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of lead time per hotel and segment."""
    q = bookings.groupBy("property_id", "market_segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lead_time", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "property_id", "market_segment", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
    )


def approx_channel_heavy_hitters(bookings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all room nights, with volumes.

    The portfolio total is a one-row aggregate joined to every account by a
    constant key; the one-row side is broadcast.
    """
    named = bookings.filter(F.col("account").isNotNull())
    per_account = named.groupBy("account").agg(F.sum("room_nights").alias("room_nights_est"))
    total = named.agg(F.sum("room_nights").alias("total")).withColumn("_k", F.lit(1))
    joined = per_account.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    out = joined.filter(F.col("room_nights_est") >= F.col("total") * F.lit(min_share))
    return out.select(
        "account",
        F.col("room_nights_est").cast("long").alias("room_nights_est"),
        (ratio(F.col("room_nights_est"), F.col("total")) * 100.0).alias("share_pct"),
    )
