"""Whole report jobs: one scorecard table plus the detail tables behind it.

The production job reads the bookings once from a written bookings table and
derives every figure of every hotel and grain from it; the outlook job does the
same with the OTB table.  Detail tables are written next to the scorecard.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.operators import budget as B
from innsight.operators import otb as O
from innsight.operators import production as A
from innsight.operators.periods import period_bounds, recent_bookings
from innsight.plans.ingest import write_table


def production_scorecard(bookings: DataFrame, anchors: DataFrame, budget: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every production figure a morning report shows, per hotel and grain, in one row."""
    keys = ["property_id", "grain"]
    bookings = recent_bookings(bookings, anchors)
    bounds = period_bounds(anchors).filter(F.col("period") == "current").select(*keys, "start_on", "end_on")
    comp = A.period_comparison(bookings, anchors).select(
        *keys, "cur_gross_revenue", "gross_revenue_change_pct", "cur_room_revenue", "room_revenue_change_pct",
        "cur_room_nights", "room_nights_change", "cur_adr", "adr_change_pct",
    )
    bf = A.breakfast_share(bookings, anchors).groupBy(*keys).agg(
        F.max(F.when(F.col("scope") == "all", F.col("share_pct"))).alias("breakfast_pct_all"),
        F.max(F.when(F.col("scope") == "FIT", F.col("share_pct"))).alias("breakfast_pct_fit"),
        F.max(F.when(F.col("scope") == "Group", F.col("share_pct"))).alias("breakfast_pct_group"),
    )
    behavior = A.fit_behavior(bookings, anchors).select(
        *keys, F.col("avg_lead_time").alias("fit_avg_lead_time"), F.col("avg_los").alias("fit_avg_los")
    )
    top = A.fit_top_country(bookings, anchors).select(*keys, F.col("top_country").alias("fit_top_country"))
    att = B.production_attainment(A.kpi_summary(bookings, anchors), anchors, budget, hotels).select(
        "property_id", F.lit("monthly").alias("grain"), "revenue_pct", "rn_pct", "adr_pct", "occ_attain_pct"
    )
    return (
        bounds.join(comp, keys, "left").join(bf, keys, "left").join(behavior, keys, "left")
        .join(top, keys, "left").join(att, keys, "left")
    )


def write_production_details(bookings: DataFrame, anchors: DataFrame, out_dir: str) -> None:
    """Write the detail tables behind the production charts."""
    bookings = recent_bookings(bookings, anchors)
    details = {
        "segment_comparison": A.segment_comparison(bookings, anchors),
        "fit_country_mix": A.fit_country_mix(bookings, anchors),
        "top_accounts_by_rn": A.top_accounts_by_rn(bookings, anchors),
        "top_accounts_by_adr": A.top_accounts_by_adr(bookings, anchors),
        "top_accounts_by_los": A.top_accounts_by_los(bookings, anchors),
        "top_accounts_by_lead_time": A.top_accounts_by_lead_time(bookings, anchors),
        "ota_country_mix": A.ota_country_mix(bookings, anchors),
        "account_breakfast_rate": A.account_breakfast_rate(bookings, anchors),
        "demand_matrix": A.demand_matrix(bookings, anchors),
    }
    for name, df in details.items():
        write_table(df, os.path.join(out_dir, name))


def outlook_scorecard(otb: DataFrame, anchors: DataFrame, budget: DataFrame) -> DataFrame:
    """Reporting-month attainment, shortfall, status and future dates per hotel."""
    att = B.otb_month_attainment(otb, anchors, budget)
    short = B.budget_shortfall(att)
    status = B.shortfall_status(short, att).select("property_id", "status")
    future = O.future_otb(otb, anchors).groupBy("property_id").agg(F.count(F.lit(1)).alias("future_dates"))
    out = (
        att.select(*B.MONTH_ATTAINMENT_COLUMNS)
        .join(short.select("property_id", "days_left", "revenue_gap", "rn_gap", "rn_per_day", "required_adr"),
              "property_id", "left")
        .join(status, "property_id", "left")
        .join(future, "property_id", "left")
    )
    return out.withColumn("future_dates", F.coalesce("future_dates", F.lit(0).cast("long")))


def write_outlook_details(otb: DataFrame, anchors: DataFrame, budget: DataFrame, hotels: DataFrame,
                          out_dir: str) -> None:
    """Write the forward detail tables of the outlook."""
    future = O.future_otb(otb, anchors)
    details = {
        "budget_outlook": B.budget_outlook(otb, anchors, budget, hotels),
        "pace_series": O.pace_series(future),
        "otb_segment_mix": O.otb_segment_mix(future),
        "yield_matrix": O.yield_matrix(future),
    }
    for name, df in details.items():
        write_table(df, os.path.join(out_dir, name))
