"""Writing jobs of (spark, data folder): ingest, merges, scorecards and reports.

Each job writes its tables under ``output_root(spark)/<dataset tag>/<job>/`` and
returns the main table read back from storage.  Reports computed from a written
bookings or OTB table read that table once instead of re-cleaning raw lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import briefs as R
from innsight.operators import budget as B
from innsight.operators import production as A
from innsight.operators import revenue as V
from innsight.operators import seasons as Y
from innsight.operators.clean import clean_otb_lines
from innsight.operators.periods import booking_anchor, recent_bookings
from innsight.plans import ingest as I
from innsight.plans import scorecards as S
from innsight.session import dataset_tag, output_root
from innsight.sources.exports import AUDIT_COLUMNS, accepted_files
from innsight.sources.exports import export_file_audit as export_file_audit_view
from innsight.sources.tables import Portfolio

def _out(spark: SparkSession, folder: str, job: str) -> str:
    """Every job writes to a folder of its own, so jobs can run side by side."""
    return os.path.join(output_root(spark), dataset_tag(folder), job)


def _written(df: DataFrame, path: str) -> DataFrame:
    """The table as read back from ``path``, so that it is worked out once however often it is used."""
    I.write_table(df, path)
    return df.sparkSession.read.parquet(path)


def ingest_booking_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the portfolio bookings table and its rejects; rerunning replaces them."""
    return I.ingest_booking_exports(Portfolio(spark, folder), _out(spark, folder, "ingest_booking_exports"))


def ingest_otb_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated OTB table (first received wins) and its rejects."""
    return I.ingest_otb_exports(Portfolio(spark, folder), _out(spark, folder, "ingest_otb_exports"))


def upsert_otb_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Merge accepted OTB exports into the current OTB table; the latest export wins."""
    return I.upsert_otb_snapshots(Portfolio(spark, folder), _out(spark, folder, "upsert_otb_snapshots"))


def merge_booking_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write bookings in which a redelivered file replaces its earlier delivery."""
    return I.replace_redelivered(spark, Portfolio(spark, folder), _out(spark, folder, "merge_booking_redeliveries"))


def _written_bookings(spark: SparkSession, folder: str, job: str) -> tuple[Portfolio, DataFrame, DataFrame]:
    p = Portfolio(spark, folder)
    bookings = I.ingest_booking_exports(p, _out(spark, folder, job))
    anchors = os.path.join(_out(spark, folder, job), "anchors")
    I.write_table(booking_anchor(bookings), anchors)
    return p, bookings, spark.read.parquet(anchors)


def production_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the production detail tables and the scorecard; return the scorecard."""
    p, bookings, anchors = _written_bookings(spark, folder, "production_scorecard")
    out = os.path.join(_out(spark, folder, "production_scorecard"), "production")
    S.write_production_details(bookings, anchors, out)
    budget = B.resolve_budget(p.budget_targets, p.budget_edits)
    path = os.path.join(out, "scorecard")
    I.write_table(S.production_scorecard(bookings, anchors, budget, p.hotels), path)
    return spark.read.parquet(path)


def outlook_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the outlook detail tables and the scorecard; return the scorecard."""
    p, bookings, anchors = _written_bookings(spark, folder, "outlook_scorecard")
    otb = I.ingest_otb_exports(p, _out(spark, folder, "outlook_scorecard"))
    budget = B.resolve_budget(p.budget_targets, p.budget_edits)
    out = os.path.join(_out(spark, folder, "outlook_scorecard"), "outlook")
    S.write_outlook_details(otb, anchors, budget, p.hotels, out)
    path = os.path.join(out, "scorecard")
    I.write_table(S.outlook_scorecard(otb, anchors, budget), path)
    return spark.read.parquet(path)


def _briefs(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Production and outlook briefs; their many figures come from tables that are cleaned and written once."""
    p, bookings, anchors = _written_bookings(spark, folder, job)
    bookings, otb = recent_bookings(bookings, anchors), I.ingest_otb_exports(p, _out(spark, folder, job))
    budget = B.resolve_budget(p.budget_targets, p.budget_edits)
    prod = R.production_brief(
        A.kpi_summary(bookings, anchors), A.period_comparison(bookings, anchors),
        A.breakfast_share(bookings, anchors), A.top_account_digest(bookings, anchors), anchors,
    )
    att = B.otb_month_attainment(otb, anchors, budget)
    short = B.budget_shortfall(att)
    outlook = R.outlook_brief(anchors, att, short, B.shortfall_status(short, att))
    return prod, outlook


def production_brief(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row and readable brief per hotel and grain on production."""
    return _briefs(spark, folder, "production_brief")[0]


def outlook_brief(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row and readable brief per hotel on the reporting month's budget position."""
    return _briefs(spark, folder, "outlook_brief")[1]


def generate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report text for every brief, written by the template report writer.

    The reports are written once and read back, so the text function runs once
    per brief however often the result is used.
    """
    prod, outlook = _briefs(spark, folder, "generate_reports")
    path = os.path.join(_out(spark, folder, "generate_reports"), "reports")
    I.write_table(R.generate_reports(prod, outlook), path)
    return spark.read.parquet(path)


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every delivered file and write the rejected ones, with reasons, as a table."""
    p = Portfolio(spark, folder)
    I.write_rejects(p.export_files, os.path.join(_out(spark, folder, "export_file_audit"), "file_rejects"))
    return export_file_audit_view(p.export_files).select(*AUDIT_COLUMNS)


def reconcile_overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings without double counting: the newest export covering a booking date decides it."""
    return I.reconcile_overlapping_exports(Portfolio(spark, folder), _out(spark, folder, "reconcile_overlapping_exports"))


def import_booking_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Import bookings from the delivered files' bytes, text and workbooks."""
    return I.import_booking_deliveries(Portfolio(spark, folder), _out(spark, folder, "import_booking_deliveries"))


def import_otb_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Import the on-the-books table from the delivered files' bytes, text and workbooks."""
    return I.import_otb_deliveries(Portfolio(spark, folder), _out(spark, folder, "import_otb_deliveries"))


def _reconciled(spark: SparkSession, folder: str, job: str) -> DataFrame:
    return I.reconcile_overlapping_exports(Portfolio(spark, folder), _out(spark, folder, job))


def rate_response(spark: SparkSession, folder: str) -> DataFrame:
    """How bookings answer to the rate, and the rate with most revenue, per hotel and booking distance."""
    return V.rate_response(_reconciled(spark, folder, "rate_response"))


def rate_class_protection(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms to hold back from each rate type for guests on dearer ones."""
    return V.rate_class_protection(_reconciled(spark, folder, "rate_class_protection"), Portfolio(spark, folder).hotels)


def past_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """What was forecast at the start of each quarter, and what came of it.

    Lines are cleaned once, and summed up by the quarter in which they were received.
    """
    p, out = Portfolio(spark, folder), _out(spark, folder, "past_forecasts")
    lines = _written(clean_otb_lines(p.export_files, p.otb_lines), os.path.join(out, "lines"))
    picked = _written(Y.latest_by_quarter(lines), os.path.join(out, "latest"))
    totals = _written(Y.totals_by_quarter(lines), os.path.join(out, "totals"))
    return Y.past_forecasts(lines, picked, totals, accepted_files(p.export_files, "otb"), p.hotels)


def forecast_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """How far each way of forecasting rooms was off in the past, per hotel and distance."""
    return Y.forecast_track_record(past_forecasts(spark, folder))
