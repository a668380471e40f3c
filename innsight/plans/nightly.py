"""The nightly run: ingest, refresh the cleaned tables and rebuild every report.

Steps run in order, each writing its own tables under ``<out_dir>/<run_id>/``.
A step that completed (its ``_SUCCESS`` marker exists) is skipped when the run
is started again, so a run that failed half-way resumes at the failed step;
every step overwrites its own output, so redoing a step is harmless.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.operators import briefs as R
from innsight.operators import budget as B
from innsight.operators import production as A
from innsight.operators.periods import booking_anchor, recent_bookings
from innsight.plans import ingest as I
from innsight.plans import scorecards as S
from innsight.session import dataset_tag, output_root
from innsight.sources.tables import Portfolio

STEP_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
])


def nightly_report_run(p: Portfolio, out_dir: str, text_fn: Callable[[str], str] = R.plain_report) -> DataFrame:
    """Run (or resume) every step; returns one row per step with its status."""
    spark = p.spark
    read = spark.read.parquet

    def path(name: str) -> str:
        return os.path.join(out_dir, name)

    def budget() -> DataFrame:
        return B.resolve_budget(p.budget_targets, p.budget_edits)

    def bookings_step() -> None:
        # Nearly every later table needs the reporting dates, which take a pass over all bookings.
        I.write_table(booking_anchor(I.ingest_booking_exports(p, out_dir)), path("anchors"))

    def anchors_of_run() -> DataFrame:
        # Missing if the run was stopped just after its bookings were written.
        if not I.table_complete(spark, path("anchors")):
            I.write_table(booking_anchor(read(path("bookings"))), path("anchors"))
        return read(path("anchors"))

    def otb_step() -> None:
        I.ingest_otb_exports(p, out_dir)
        I.upsert_otb_snapshots(p, out_dir)

    def production_step() -> None:
        bookings, anchors = read(path("bookings")), anchors_of_run()
        S.write_production_details(bookings, anchors, path("production"))
        I.write_table(S.production_scorecard(bookings, anchors, budget(), p.hotels), path("production/scorecard"))

    def outlook_step() -> None:
        anchors = anchors_of_run()
        otb = read(path("otb"))
        S.write_outlook_details(otb, anchors, budget(), p.hotels, path("outlook"))
        I.write_table(S.outlook_scorecard(otb, anchors, budget()), path("outlook/scorecard"))

    def reports_step() -> None:
        anchors = anchors_of_run()
        bookings = recent_bookings(read(path("bookings")), anchors)
        otb = read(path("otb"))
        prod = R.production_brief(
            A.kpi_summary(bookings, anchors), A.period_comparison(bookings, anchors),
            A.breakfast_share(bookings, anchors), A.top_account_digest(bookings, anchors), anchors,
        )
        att = B.otb_month_attainment(otb, anchors, budget())
        short = B.budget_shortfall(att)
        outlook = R.outlook_brief(anchors, att, short, B.shortfall_status(short, att))
        I.write_table(R.generate_reports(prod, outlook, text_fn=text_fn), path("reports"))

    steps = [
        ("bookings", path("bookings"), bookings_step),
        ("otb", path("otb_current"), otb_step),
        ("production", path("production/scorecard"), production_step),
        ("outlook", path("outlook/scorecard"), outlook_step),
        ("reports", path("reports"), reports_step),
    ]
    status = []
    for name, marker, run in steps:
        if I.table_complete(spark, marker):
            status.append((name, marker, "skipped"))
            continue
        run()
        status.append((name, marker, "done"))
    return spark.createDataFrame(status, STEP_SCHEMA)


def input_state(p: Portfolio) -> str:
    """A tag that changes when files are delivered or budgets change."""
    parts = []
    for table in (p.export_files, p.hotels, p.budget_targets, p.budget_edits):
        row = table.select(F.xxhash64(*table.columns).alias("h")).agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.col("h").cast("decimal(38,0)")), F.lit(0))).first()
        parts.append(f"{row[0]}:{row[1]}")
    return hashlib.sha1(",".join(parts).encode()).hexdigest()[:12]


def nightly_report_run_for(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly run over a data folder, its tables under the session's output root.

    Each state of the input has a run of its own: new deliveries start a new one, and
    starting again on the same input resumes or skips what was done.
    """
    p = Portfolio(spark, folder)
    return nightly_report_run(p, os.path.join(output_root(spark), dataset_tag(folder), f"nightly-{input_state(p)}"))
