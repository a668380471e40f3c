"""Shared first steps of every job: the cleaned bookings and OTB views.

Jobs read the raw export tables of a data folder and derive what they need;
nothing is collected to the driver.  For multi-report runs, the nightly job
writes these views once as tables and reads them back instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators.clean import clean_booking_lines, clean_otb_lines
from innsight.operators.enrich import enrich_bookings
from innsight.operators.nights import final_nights
from innsight.operators.otb import first_received_otb, latest_snapshot_otb
from innsight.operators.periods import booking_anchor
from innsight.sources.tables import Portfolio


def portfolio(spark: SparkSession, folder: str) -> Portfolio:
    return Portfolio(spark, folder)


def bookings_of(p: Portfolio) -> DataFrame:
    """Enriched bookings of all accepted production files."""
    return enrich_bookings(clean_booking_lines(p.export_files, p.booking_lines))


def anchors_of(bookings: DataFrame) -> DataFrame:
    return booking_anchor(bookings)


def otb_of(p: Portfolio) -> DataFrame:
    """Current OTB view: one row per hotel and stay date, first-received file wins."""
    return first_received_otb(clean_otb_lines(p.export_files, p.otb_lines))


def otb_latest_of(p: Portfolio) -> DataFrame:
    """OTB view where the latest exported snapshot wins per stay date."""
    return latest_snapshot_otb(clean_otb_lines(p.export_files, p.otb_lines))


def final_nights_of(p: Portfolio) -> DataFrame:
    """Past nights whose rooms won't change any more."""
    return final_nights(latest_snapshot_otb(clean_otb_lines(p.export_files, p.otb_lines), keep=["exported_at"]), p.hotels)
