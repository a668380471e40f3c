"""Plan shape: built-in expressions only, partitioned windows, hotels independent."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from innsight.operators import production as A
from innsight.plans import jobs, nightly
from innsight.plans import reports as R
from innsight.plans.inputs import anchors_of, bookings_of
from innsight.sources.tables import Portfolio
from tests.conftest import data_dir, export_file, write_portfolio

REPORTS = sorted(n for n in dir(R) if not n.startswith("_") and callable(getattr(R, n))
                 and getattr(getattr(R, n), "__module__", "") == R.__name__)

# The one report whose window has no partition: it ranks one row per hotel.
GLOBAL_RANKINGS = {"portfolio_attainment_ranking"}

# Reports that need Python on the executors: reading workbooks, distributions that SQL lacks, Unicode forms.
WITH_PYTHON = {"read_xlsx_reports", "overbooking_limits", "unconstrained_demand", "account_identities"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def unpartitioned_windows(text: str) -> int:
    """Windows fed by a single-partition exchange (a window with no partition key)."""
    tree, _, details = text.partition("\n\n\n")
    args = dict(re.findall(r"\((\d+)\) Exchange\nInput \[.*?\]: .*?\nArguments: (\w+)", details))
    lines = tree.splitlines()
    count = 0
    for i, line in enumerate(lines):
        if re.search(r"Window \(\d+\)", line):
            below = " ".join(lines[i + 1:i + 3])
            ex = re.search(r"Exchange \((\d+)\)", below)
            if ex and args.get(ex.group(1)) == "SinglePartition":
                count += 1
    return count


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_side_and_partitioned(spark, name):
    text = plan_text(getattr(R, name)(spark, os.path.join(data_dir(), "sf0.001")))
    python = re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", text)
    assert bool(python) == (name in WITH_PYTHON), name
    assert unpartitioned_windows(text) == (1 if name in GLOBAL_RANKINGS else 0), name


def test_each_hotel_is_computed_on_its_own(spark):
    p = Portfolio(spark, os.path.join(data_dir(), "sf0.01"))
    bookings = bookings_of(p)
    full = A.kpi_summary(bookings, anchors_of(bookings))
    hotel = full.select("property_id").first()[0]
    alone = bookings.filter(F.col("property_id") == hotel)
    one = A.kpi_summary(alone, anchors_of(alone))
    mine = full.filter(F.col("property_id") == hotel)
    assert one.exceptAll(mine).count() == 0 and mine.exceptAll(one).count() == 0


def test_repartitioning_changes_nothing(spark):
    p = Portfolio(spark, os.path.join(data_dir(), "sf0.01"))
    bookings = bookings_of(p)
    a = A.account_stats(bookings, anchors_of(bookings))
    shuffled = bookings.repartition(13, "account")
    b = A.account_stats(shuffled, anchors_of(shuffled))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_recent_bookings_change_no_period_report(spark, scratch_dir):
    from innsight.operators.periods import recent_bookings
    from innsight.plans import ingest as I

    p = Portfolio(spark, os.path.join(data_dir(), "sf0.01"))
    table = I.ingest_booking_exports(p, scratch_dir)
    anchors = anchors_of(table)
    recent = recent_bookings(table, anchors)
    assert recent.count() < table.count()
    for report in (A.kpi_summary, A.segment_comparison, A.account_stats, A.top_account_digest):
        a, b = report(table, anchors), report(recent, anchors)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert "booked_on" in re.search(r"PushedFilters: \[(.*?)\]", plan_text(recent)).group(1)


def test_briefs_read_tables_written_once(spark, scratch_dir):
    """The raw lines are parsed for the written tables only, not again for every figure of a brief."""
    write_portfolio(scratch_dir, export_files=[export_file(1)])
    for brief in jobs._briefs(spark, scratch_dir, "briefs"):
        assert not [path for path in brief.inputFiles() if "booking_lines" in path or "otb_lines" in path]


def test_nightly_run_writes_reporting_dates_once(spark, scratch_dir):
    write_portfolio(scratch_dir, export_files=[export_file(1)])
    out = os.path.join(scratch_dir, "nightly")
    nightly.nightly_report_run(Portfolio(spark, scratch_dir), out)
    assert spark.read.parquet(os.path.join(out, "anchors")).columns == ["property_id", "as_of"]
