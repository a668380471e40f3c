"""Derived booking columns: room nights, lead time and classification flags.

The enriched bookings are the table every production report reads.  All flags
are keyword tests evaluated as built-in expressions in the same projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight import config
from innsight.functions.text import contains_any, upper_text

ENRICHED_COLUMNS = [
    "file_id", "line_no", "property_id", "status", "booked_on", "arrival_on", "departure_on",
    "rooms", "los", "gross_revenue", "room_revenue", "market", "account", "country", "room_type",
    "service_code", "rate_type", "package", "room_nights", "lead_time", "has_breakfast",
    "market_segment", "is_global_ota",
]


def breakfast_flag() -> F.Column:
    """Service code, rate type and package contain a breakfast keyword."""
    codes = F.concat_ws(
        " ",
        F.coalesce(F.col("service_code"), F.lit("")),
        F.coalesce(F.col("rate_type"), F.lit("")),
        F.coalesce(F.col("package"), F.lit("")),
    )
    return contains_any(upper_text(codes), config.BREAKFAST_KEYWORDS)


def market_segment() -> F.Column:
    """'Group' for group market codes, otherwise 'FIT' (null market included)."""
    is_group = F.coalesce(contains_any(upper_text("market"), config.GROUP_MARKET_KEYWORDS), F.lit(False))
    return F.when(is_group, F.lit("Group")).otherwise(F.lit("FIT"))


def global_ota_flag() -> F.Column:
    """The account is a global online travel agency; false for a null account."""
    return F.coalesce(contains_any(upper_text("account"), config.GLOBAL_OTA_KEYWORDS), F.lit(False))


def enrich_bookings(clean: DataFrame) -> DataFrame:
    """Add room_nights, lead_time, has_breakfast, market_segment and is_global_ota."""
    return clean.select(
        *[c for c in clean.columns],
        (F.col("rooms").cast("long") * F.col("los").cast("long")).alias("room_nights"),
        F.coalesce(F.datediff("arrival_on", "booked_on"), F.lit(0)).cast("int").alias("lead_time"),
        breakfast_flag().alias("has_breakfast"),
        market_segment().alias("market_segment"),
        global_ota_flag().alias("is_global_ota"),
    ).select(*ENRICHED_COLUMNS)
