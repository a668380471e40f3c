"""Budget targets, attainment, shortfall and the forward outlook.

Budgets are monthly targets per hotel without a year; manual edits override
revenue (entered in units of 100,000,000 KRW) and room nights.  The budget and
hotel tables grow only with the number of hotels (12 rows per hotel), so joins
to them are left to the planner, which broadcasts them by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight import config
from innsight.functions.metrics import ratio, ratio_or_zero


def resolve_budget(targets: DataFrame, edits: DataFrame) -> DataFrame:
    """Monthly targets per hotel after the latest edit of revenue and room nights.

    Exact repeated target rows count once.  ADR and occupancy targets are kept
    as budgeted even when revenue or room nights were edited.
    """
    base = targets.dropDuplicates(["property_id", "month"]).select(
        "property_id", "month", "revenue", "room_nights", "adr", "occ_pct"
    )
    latest = edits.groupBy("property_id", "month").agg(
        F.max(F.when(F.col("revenue_100m").isNotNull(), F.struct("edited_at", "revenue_100m"))).alias("rev_edit"),
        F.max(F.when(F.col("room_nights").isNotNull(), F.struct("edited_at", "room_nights"))).alias("rn_edit"),
    )
    joined = base.join(latest, ["property_id", "month"], "left")
    edited_revenue = (F.col("rev_edit.revenue_100m") * F.lit(config.BUDGET_REVENUE_UNIT)).cast("decimal(18,2)")
    return joined.select(
        "property_id",
        "month",
        F.coalesce(edited_revenue, F.col("revenue")).cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.col("rn_edit.room_nights"), F.col("room_nights")).cast("long").alias("room_nights"),
        "adr",
        "occ_pct",
        (F.col("rev_edit").isNotNull() | F.col("rn_edit").isNotNull()).alias("edited"),
    )


def _target(budget: DataFrame, prefix: str = "t_") -> DataFrame:
    return budget.select(
        "property_id", "month",
        *[F.col(c).alias(prefix + c) for c in ("revenue", "room_nights", "adr", "occ_pct")],
    )


def production_attainment(kpis: DataFrame, anchors: DataFrame, budget: DataFrame, hotels: DataFrame,
                          days: int = config.PRODUCTION_OCC_DAYS) -> DataFrame:
    """Month-to-date bookings made against the month's budget, per hotel.

    Occupancy uses ``days`` (30 by default) for every month, a fixed month length
    for month-to-date comparisons.
    """
    cur = kpis.filter((F.col("grain") == "monthly") & (F.col("period") == "current")).select(
        "property_id", "gross_revenue", "room_nights", "adr"
    )
    base = anchors.select("property_id", F.month("as_of").alias("month")).join(cur, "property_id", "left")
    base = base.join(_target(budget), ["property_id", "month"], "left")
    base = base.join(hotels.select("property_id", "capacity"), "property_id", "left")
    occ = ratio(F.col("room_nights"), F.col("capacity") * F.lit(days), 100.0)
    return base.select(
        "property_id",
        F.col("month").cast("int").alias("month"),
        "gross_revenue",
        "room_nights",
        "adr",
        occ.alias("occ_pct"),
        ratio(F.col("gross_revenue"), F.col("t_revenue"), 100.0).alias("revenue_pct"),
        ratio(F.col("room_nights"), F.col("t_room_nights"), 100.0).alias("rn_pct"),
        ratio(F.col("adr"), F.col("t_adr"), 100.0).alias("adr_pct"),
        ratio(occ, F.col("t_occ_pct"), 100.0).alias("occ_attain_pct"),
    )


def otb_monthly(otb: DataFrame, match_year: bool = True) -> DataFrame:
    """OTB revenue and room nights per hotel and stay month (pre-aggregated).

    With ``match_year=False`` months of different years add up (calendar
    month only), as a year-blind month filter would count them.
    """
    year = F.year("stay_date") if match_year else F.lit(None).cast("int")
    return otb.groupBy("property_id", year.alias("year"), F.month("stay_date").alias("month")).agg(
        F.sum("total_revenue").alias("revenue"), F.sum("total_rooms").alias("room_nights")
    )


def _month_keys(match_year: bool) -> list[str]:
    return ["property_id", "year", "month"] if match_year else ["property_id", "month"]


def otb_month_attainment(otb: DataFrame, anchors: DataFrame, budget: DataFrame, match_year: bool = True
                         ) -> DataFrame:
    """Whole reporting-month OTB revenue and room nights against budget.

    ``match_year=False`` matches the calendar month only, so the same month of
    other years is counted too.
    """
    months = anchors.select("property_id", "as_of", F.year("as_of").alias("year"), F.month("as_of").alias("month"))
    monthly = otb_monthly(otb, match_year)
    if not match_year:
        monthly = monthly.drop("year")
    actual = months.join(monthly, _month_keys(match_year), "inner")
    actual = actual.join(_target(budget), ["property_id", "month"], "left")
    return actual.select(
        "property_id",
        "as_of",
        F.col("month").cast("int").alias("month"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "room_nights",
        ratio(F.col("revenue"), F.col("t_revenue"), 100.0).alias("revenue_pct"),
        ratio(F.col("room_nights"), F.col("t_room_nights"), 100.0).alias("rn_pct"),
        ratio_or_zero(F.col("revenue"), F.col("room_nights")).alias("blended_adr"),
        "t_revenue",
        "t_room_nights",
    )


MONTH_ATTAINMENT_COLUMNS = ["property_id", "as_of", "month", "revenue", "room_nights", "revenue_pct", "rn_pct",
                            "blended_adr"]


def budget_shortfall(attainment: DataFrame) -> DataFrame:
    """Days left, revenue and room-night gaps, rooms per day and required rate."""
    days_left = (F.day(F.last_day("as_of")) - F.day("as_of")).cast("int")
    rev_gap = F.greatest(F.lit(0).cast("decimal(28,2)"), (F.col("t_revenue") - F.col("revenue")))
    rn_gap = F.greatest(F.lit(0).cast("long"), F.col("t_room_nights") - F.col("room_nights"))
    df = attainment.select(
        "property_id",
        days_left.alias("days_left"),
        F.when(F.col("t_revenue").isNotNull(), rev_gap).cast("decimal(28,2)").alias("revenue_gap"),
        F.when(F.col("t_room_nights").isNotNull(), rn_gap).cast("long").alias("rn_gap"),
    )
    return df.select(
        "property_id", "days_left", "revenue_gap", "rn_gap",
        ratio(F.col("rn_gap"), F.col("days_left")).alias("rn_per_day"),
        F.when(F.col("revenue_gap").isNull() | F.col("rn_gap").isNull(), F.lit(None).cast("double"))
        .when(F.col("rn_gap") == 0, F.lit(0.0))
        .otherwise(F.col("revenue_gap").cast("double") / F.col("rn_gap")).alias("required_adr"),
    )


def shortfall_status(shortfall: DataFrame, attainment: DataFrame,
                     near_pct: float = config.NEAR_TARGET_PCT) -> DataFrame:
    """'month_closed', 'near_target' or 'behind' per hotel."""
    df = shortfall.select("property_id", "days_left").join(
        attainment.select("property_id", "revenue_pct"), "property_id", "inner"
    )
    status = (
        F.when(F.col("days_left") == 0, F.lit("month_closed"))
        .when(F.col("revenue_pct") >= near_pct, F.lit("near_target"))
        .when(F.col("revenue_pct").isNotNull(), F.lit("behind"))
    )
    return df.select("property_id", "days_left", "revenue_pct", status.alias("status"))


def budget_outlook(otb: DataFrame, anchors: DataFrame, budget: DataFrame, hotels: DataFrame,
                   months: int = config.OUTLOOK_MONTHS, match_year: bool = True) -> DataFrame:
    """Attainment for the reporting month and the following months, year-aware.

    ``match_year=False`` matches calendar months only and takes month lengths
    from the reporting year even after the outlook wraps past December.
    """
    span = anchors.select(
        "property_id",
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("offset"),
        F.trunc("as_of", "month").alias("m0"),
    ).select("property_id", "offset", F.add_months("m0", F.col("offset")).alias("first_day"))
    span = span.select("property_id", F.col("offset").cast("int").alias("offset"), "first_day",
                       F.year("first_day").alias("year"), F.month("first_day").alias("month"))
    monthly = otb_monthly(otb, match_year)
    if not match_year:
        monthly = monthly.drop("year")
        anchor_year = anchors.select("property_id", F.year("as_of").alias("_anchor_year"))
        span = span.join(anchor_year, "property_id").withColumn(
            "first_day", F.make_date("_anchor_year", "month", F.lit(1))
        ).drop("_anchor_year")
    actual = span.join(monthly, _month_keys(match_year), "inner")
    actual = actual.join(_target(budget), ["property_id", "month"], "left")
    actual = actual.join(hotels.select("property_id", "capacity"), "property_id", "left")
    adr = ratio_or_zero(F.col("revenue"), F.col("room_nights"))
    occ = ratio(F.col("room_nights"), F.col("capacity") * F.day(F.last_day("first_day")), 100.0)
    return actual.select(
        "property_id", "offset",
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "room_nights",
        adr.alias("adr"),
        occ.alias("occ_pct"),
        ratio(F.col("revenue"), F.col("t_revenue"), 100.0).alias("revenue_pct"),
        ratio(F.col("room_nights"), F.col("t_room_nights"), 100.0).alias("rn_pct"),
        ratio(adr, F.col("t_adr"), 100.0).alias("adr_pct"),
        ratio(occ, F.col("t_occ_pct"), 100.0).alias("occ_attain_pct"),
    )


def shortfall_daily_allocation(shortfall: DataFrame, attainment: DataFrame, otb: DataFrame,
                               hotels: DataFrame) -> DataFrame:
    """Spread each hotel's room-night gap over the month's remaining days.

    Allocation is water-filling: every remaining day receives
    ``least(free_rooms, L)`` with the level ``L`` chosen so that the allocations
    sum to ``least(rn_gap, total free rooms)``.  A hotel has at most 30
    remaining days, so the per-hotel windows below sort at most 30 rows.
    """
    need = shortfall.filter((F.col("days_left") > 0) & (F.col("rn_gap") > 0)).select("property_id", "rn_gap")
    need = need.join(attainment.select("property_id", "as_of"), "property_id")
    days = need.select(
        "property_id", "rn_gap",
        F.explode(F.sequence(F.date_add("as_of", 1), F.last_day("as_of"))).alias("stay_date"),
    )
    rooms = otb.select("property_id", "stay_date", "total_rooms")
    days = days.join(rooms, ["property_id", "stay_date"], "left").join(
        hotels.select("property_id", "capacity"), "property_id", "left"
    )
    free = F.greatest(F.lit(0).cast("long"),
                      F.col("capacity").cast("long") - F.coalesce(F.col("total_rooms"), F.lit(0).cast("long")))
    days = days.withColumn("free_rooms", F.coalesce(free, F.lit(0).cast("long")))
    by_hotel = Window.partitionBy("property_id")
    ordered = by_hotel.orderBy("free_rooms", "stay_date")
    days = days.withColumn("n", F.count(F.lit(1)).over(by_hotel))
    days = days.withColumn("total_free", F.sum("free_rooms").over(by_hotel))
    days = days.withColumn("k", F.row_number().over(ordered))
    days = days.withColumn(
        "below", F.coalesce(F.sum("free_rooms").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    days = days.withColumn("target", F.least(F.col("rn_gap"), F.col("total_free")).cast("double"))
    remaining = F.col("n") - F.col("k") + 1
    feasible = (F.col("below") + remaining * F.col("free_rooms")) >= F.col("target")
    level_here = (F.col("target") - F.col("below")) / remaining
    days = days.withColumn(
        "level", F.min(F.when(feasible, F.struct("k", level_here.alias("lv")))).over(by_hotel).getField("lv")
    )
    return days.select(
        "property_id", "stay_date", "free_rooms",
        F.least(F.col("free_rooms").cast("double"), F.col("level")).alias("allocated"),
    )


def portfolio_attainment_ranking(attainment: DataFrame) -> DataFrame:
    """Rank hotels by reporting-month revenue attainment (nulls last, then id).

    The ranked table has one row per hotel, so its single ordered window is
    bounded by the size of the portfolio, not by the data volume.
    """
    w = Window.orderBy(F.col("revenue_pct").desc_nulls_last(), F.col("property_id").asc())
    return attainment.select(
        "property_id", F.row_number().over(w).cast("int").alias("rank"), "month", "revenue_pct", "rn_pct"
    )


def budget_coverage_check(hotels: DataFrame, targets: DataFrame, edits: DataFrame) -> DataFrame:
    """Per hotel and month 1-12: target rows, repeats, edits and zero targets."""
    spine = hotels.select("property_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    t = targets.groupBy("property_id", "month").agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.max((F.col("revenue") == 0) | (F.col("room_nights") == 0)).alias("zero_target"),
    )
    e = edits.groupBy("property_id", "month").agg(F.count(F.lit(1)).alias("edit_rows"))
    out = spine.join(t, ["property_id", "month"], "left").join(e, ["property_id", "month"], "left")
    return out.select(
        "property_id",
        F.col("month").cast("int").alias("month"),
        F.coalesce("target_rows", F.lit(0).cast("long")).alias("target_rows"),
        (F.coalesce("target_rows", F.lit(0)) > 0).alias("has_target"),
        F.coalesce("edit_rows", F.lit(0).cast("long")).alias("edit_rows"),
        F.coalesce("zero_target", F.lit(False)).alias("zero_target"),
    )


def budget_attainment_history(otb_latest: DataFrame, budget: DataFrame) -> DataFrame:
    """OTB revenue and room nights against budget for every hotel and stay month."""
    monthly = otb_monthly(otb_latest).join(_target(budget), ["property_id", "month"], "left")
    return monthly.select(
        "property_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "room_nights",
        ratio(F.col("revenue"), F.col("t_revenue"), 100.0).alias("revenue_pct"),
        ratio(F.col("room_nights"), F.col("t_room_nights"), 100.0).alias("rn_pct"),
    )
