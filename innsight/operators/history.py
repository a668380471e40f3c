"""Whole-history production analyses and data-quality reports.

These reports group all enriched bookings (not only the reporting periods) by
hotel and calendar unit.  Each is a single partial-then-final aggregation; any
share is computed afterwards over the aggregated rows with a window
partitioned by hotel (and month or segment), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight import config
from innsight.functions.metrics import change_pct, ratio, ratio_or_zero
from innsight.functions.parse import parse_date, trim_ws
from innsight.operators.clean import drop_total_rows


def _ym(c: str) -> list[F.Column]:
    return [F.year(c).alias("year"), F.month(c).alias("month")]


def daily_production_history(bookings: DataFrame) -> DataFrame:
    """Bookings, revenues, room nights and ADR per hotel and booking date."""
    sums = bookings.filter(F.col("booked_on").isNotNull()).groupBy("property_id", "booked_on").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("room_revenue").alias("room_revenue"),
        F.sum("room_nights").alias("room_nights"),
    )
    return sums.withColumn("adr", ratio_or_zero(F.col("room_revenue"), F.col("room_nights")))


def monthly_production_history(bookings: DataFrame) -> DataFrame:
    """Revenue and room nights per hotel, booking month and segment, with last year's."""
    keys = ["property_id", "year", "month", "market_segment"]
    monthly = bookings.filter(F.col("booked_on").isNotNull()).groupBy(
        "property_id", *_ym("booked_on"), "market_segment"
    ).agg(F.sum("room_revenue").alias("room_revenue"), F.sum("room_nights").alias("room_nights"))
    last_year = monthly.select(
        "property_id", (F.col("year") + 1).alias("year"), "month", "market_segment",
        F.col("room_revenue").alias("prev_year_room_revenue"), F.col("room_nights").alias("prev_year_room_nights"),
    )
    out = monthly.join(last_year, keys, "left")
    return out.select(
        "property_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "market_segment", "room_revenue", "room_nights",
        ratio_or_zero(F.col("room_revenue"), F.col("room_nights")).alias("adr"),
        "prev_year_room_revenue", "prev_year_room_nights",
        change_pct(F.col("room_revenue"), F.col("prev_year_room_revenue")).alias("room_revenue_yoy_pct"),
    )


def account_monthly_trend(bookings: DataFrame) -> DataFrame:
    """Per hotel, booking month and account: volume, net ADR and room-night share."""
    sums = bookings.filter(F.col("booked_on").isNotNull() & F.col("account").isNotNull()).groupBy(
        "property_id", *_ym("booked_on"), "account"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("room_nights").alias("room_nights"),
        F.sum("room_revenue").alias("room_revenue"),
    )
    month_total = F.sum("room_nights").over(Window.partitionBy("property_id", "year", "month"))
    return sums.select(
        "property_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "account", "rows", "room_nights", "room_revenue",
        ratio(F.col("room_revenue"), F.col("room_nights")).alias("net_adr"),
        ratio(F.col("room_nights"), month_total, 100.0).alias("rn_share_pct"),
    )


def country_mix_trend(bookings: DataFrame) -> DataFrame:
    """FIT nationality mix per hotel and booking month."""
    counts = bookings.filter(
        (F.col("market_segment") == "FIT") & F.col("booked_on").isNotNull() & F.col("country").isNotNull()
    ).groupBy("property_id", *_ym("booked_on"), "country").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("property_id", "year", "month"))
    return counts.select(
        "property_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "country", "rows", ratio(F.col("rows"), total, 100.0).alias("share_pct"),
    )


def ota_share_trend(bookings: DataFrame) -> DataFrame:
    """Share of room nights sold through global OTAs per hotel and booking month."""
    sums = bookings.filter(F.col("booked_on").isNotNull()).groupBy("property_id", *_ym("booked_on")).agg(
        F.sum("room_nights").alias("room_nights"),
        F.coalesce(F.sum(F.when(F.col("is_global_ota"), F.col("room_nights"))), F.lit(0).cast("long")).alias(
            "ota_room_nights"
        ),
    )
    return sums.select(
        "property_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "room_nights", "ota_room_nights",
        ratio(F.col("ota_room_nights"), F.col("room_nights"), 100.0).alias("ota_share_pct"),
    )


def breakfast_share_trend(bookings: DataFrame) -> DataFrame:
    """Breakfast share of booking lines per hotel and month: all, FIT and Group."""
    is_fit = F.col("market_segment") == "FIT"
    is_group = F.col("market_segment") == "Group"
    bf = F.col("has_breakfast")
    wide = bookings.filter(F.col("booked_on").isNotNull()).groupBy("property_id", *_ym("booked_on")).agg(
        F.count(F.lit(1)).alias("all_n"), F.count_if(bf).alias("all_bf"),
        F.count_if(is_fit).alias("fit_n"), F.count_if(is_fit & bf).alias("fit_bf"),
        F.count_if(is_group).alias("group_n"), F.count_if(is_group & bf).alias("group_bf"),
    )
    long = wide.select(
        "property_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.expr("stack(3, 'all', all_n, all_bf, 'FIT', fit_n, fit_bf, 'Group', group_n, group_bf)"
               " as (scope, bookings, with_breakfast)"),
    )
    return long.withColumn("share_pct", ratio_or_zero(F.col("with_breakfast"), F.col("bookings"), 100.0))


def market_code_audit(bookings: DataFrame) -> DataFrame:
    """Every raw market code with its segment, hotels using it, rows and room nights."""
    return bookings.groupBy("market").agg(
        F.min("market_segment").alias("market_segment"),
        F.count_distinct("property_id").alias("hotels"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("room_nights").alias("room_nights"),
    )


def lead_time_band() -> F.Column:
    expr = None
    for label, low, high in config.LEAD_TIME_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("lead_time") >= low)
        if high is not None:
            cond = cond & (F.col("lead_time") <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _distribution(bookings: DataFrame, key: F.Column, name: str) -> DataFrame:
    counts = bookings.groupBy("property_id", "market_segment", key.alias(name)).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("room_nights").alias("room_nights")
    )
    total = F.sum("rows").over(Window.partitionBy("property_id", "market_segment"))
    return counts.withColumn("share_pct", ratio(F.col("rows"), total, 100.0))


def lead_time_distribution(bookings: DataFrame) -> DataFrame:
    """Bookings and room nights by lead-time band, per hotel and segment."""
    return _distribution(bookings, lead_time_band(), "band")


def los_distribution(bookings: DataFrame) -> DataFrame:
    """Bookings and room nights per length of stay, per hotel and segment."""
    return _distribution(bookings, F.col("los"), "los")


def arrival_weekday_mix(bookings: DataFrame) -> DataFrame:
    """Bookings, room nights, revenue and net ADR per arrival weekday (Monday = 1)."""
    sums = bookings.filter(F.col("arrival_on").isNotNull()).groupBy(
        "property_id", (F.weekday("arrival_on") + 1).cast("int").alias("weekday")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("room_nights").alias("room_nights"),
        F.sum("room_revenue").alias("room_revenue"),
    )
    return sums.withColumn("net_adr", ratio(F.col("room_revenue"), F.col("room_nights")))


def stay_nights_from_bookings(bookings: DataFrame) -> DataFrame:
    """Rooms and room revenue per hotel and occupied night.

    Bookings are first pre-aggregated by (hotel, arrival date, nights), which
    collapses identical stays, and only then expanded night by night; the
    expansion of each pre-aggregated row is ``los`` rows, done in the task that
    holds it.
    """
    stays = bookings.filter(F.col("arrival_on").isNotNull() & (F.col("los") >= 1)).groupBy(
        "property_id", "arrival_on", "los"
    ).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("rooms").alias("rooms"),
        F.sum("room_revenue").alias("room_revenue"),
    )
    nights = stays.select(
        "property_id", "bookings", "rooms",
        (F.col("room_revenue").cast("double") / F.col("los")).alias("nightly_revenue"),
        F.explode(F.sequence(F.lit(0), F.col("los") - 1)).alias("n"),
        "arrival_on",
    ).select("property_id", F.date_add("arrival_on", F.col("n")).alias("stay_date"), "bookings", "rooms",
             "nightly_revenue")
    return nights.groupBy("property_id", "stay_date").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("rooms").cast("long").alias("rooms"),
        F.sum("nightly_revenue").alias("room_revenue"),
    )


def booking_otb_reconciliation(stay_nights: DataFrame, otb: DataFrame) -> DataFrame:
    """Rooms per night from bookings against rooms on the books, per stay date."""
    a = stay_nights.select("property_id", "stay_date", F.col("rooms").alias("booked_rooms"))
    b = otb.select("property_id", "stay_date", F.col("total_rooms").alias("otb_rooms"))
    out = a.join(b, ["property_id", "stay_date"], "full_outer")
    return out.select(
        "property_id", "stay_date", "booked_rooms", "otb_rooms",
        (F.col("booked_rooms") - F.col("otb_rooms")).alias("difference"),
    )


def booking_curve(bookings: DataFrame, checkpoints: list[int] = config.BOOKING_CURVE_DAYS) -> DataFrame:
    """Room nights booked at least N days before arrival, per hotel and arrival month."""
    aggs = []
    for d in checkpoints:
        early = F.col("lead_time") >= d
        aggs += [
            F.count_if(early).alias(f"b{d}"),
            F.coalesce(F.sum(F.when(early, F.col("room_nights"))), F.lit(0).cast("long")).alias(f"rn{d}"),
        ]
    wide = bookings.filter(F.col("arrival_on").isNotNull()).groupBy("property_id", *_ym("arrival_on")).agg(*aggs)
    stack = ", ".join(f"{d}, b{d}, rn{d}" for d in checkpoints)
    long = wide.select(
        "property_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col(f"rn{checkpoints[0]}").alias("_final"),
        F.expr(f"stack({len(checkpoints)}, {stack}) as (days_before, bookings, room_nights)"),
    )
    return long.select(
        "property_id", "year", "month", F.col("days_before").cast("int").alias("days_before"), "bookings",
        "room_nights", ratio(F.col("room_nights"), F.col("_final"), 100.0).alias("pct_of_final"),
    )


def cancellation_share_by_account(lines: DataFrame) -> DataFrame:
    """Active, cancelled and other lines per hotel, account and booking month.

    ``lines`` are lines of accepted production files with their hotel and the
    guest-name flag, before the status filter.
    """
    kept = drop_total_rows(lines)
    dated = kept.select(
        "property_id", "account", trim_ws("status").alias("status"), parse_date("booked_on").alias("booked_on")
    ).filter(F.col("booked_on").isNotNull() & F.col("account").isNotNull())
    active = F.col("status").isin(config.ACTIVE_STATUSES)
    cancelled = F.col("status") == config.CANCELLED_STATUS
    sums = dated.groupBy("property_id", "account", *_ym("booked_on")).agg(
        F.count_if(F.coalesce(active, F.lit(False))).alias("active"),
        F.count_if(F.coalesce(cancelled, F.lit(False))).alias("cancelled"),
        F.count_if(~F.coalesce(active | cancelled, F.lit(False))).alias("other"),
    )
    return sums.select(
        "property_id", "account", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "active", "cancelled", "other",
        ratio(F.col("cancelled"), F.col("active") + F.col("cancelled"), 100.0).alias("cancel_pct"),
    )


def late_booking_lines(bookings: DataFrame, files: DataFrame, max_days: int = config.LATE_BOOKING_DAYS) -> DataFrame:
    """Bookings exported more than ``max_days`` after they were made."""
    meta = files.select("file_id", F.to_date("exported_at").alias("exported_on"),
                        F.to_date("received_at").alias("received_on"))
    joined = bookings.filter(F.col("booked_on").isNotNull()).select(
        "property_id", "file_id", "line_no", "booked_on"
    ).join(meta, "file_id")
    late = joined.withColumn("days_late", F.datediff("exported_on", "booked_on"))
    return late.filter(F.col("days_late") > max_days).select(
        "property_id", "file_id", "line_no", "booked_on", "exported_on", "received_on", "days_late"
    )


def duplicate_line_report(booking_lines: DataFrame, otb_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once inside the same file, in both line tables."""
    def dupes(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies")).filter(
            F.col("copies") > 1
        ).select(F.lit(source).alias("source"), "file_id", "line_no", "copies")

    return dupes(booking_lines, "booking_lines").unionByName(dupes(otb_lines, "otb_lines"))
