"""Ingest jobs: validate delivered files, clean their lines and write tables.

Every write replaces its target (``mode("overwrite")``), so running a job again
on the same inputs leaves the same tables and never a second copy of a line.
Merges that read the table they replace first materialise the merged result
with ``checkpoint()`` (under the session's checkpoint folder), which cuts the
lineage to the old files before they are overwritten.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.clean import (
    OTB_COLUMNS, clean_booking_lines, clean_otb_lines, drop_total_rows, filter_active_status, type_booking_cells,
    type_otb_lines,
)
from innsight.operators.coverage import bookings_by_period, covering_files
from innsight.operators.enrich import enrich_bookings
from innsight.operators.otb import first_received_otb, latest_snapshot_otb
from innsight.session import checkpoint_root
from innsight.sources.deliveries import named_cells, read_deliveries
from innsight.sources.exports import AUDIT_COLUMNS, accepted_files, export_file_audit
from innsight.sources.tables import Portfolio


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Replace the table at ``path``; sorting within files helps Parquet min/max pruning."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)


def write_rejects(export_files: DataFrame, path: str, kind: str | None = None) -> None:
    """Write rejected files and their reasons."""
    audit = export_file_audit(export_files).select(*AUDIT_COLUMNS)
    rejected = audit.filter(~F.col("accepted"))
    if kind:
        rejected = rejected.filter(F.col("kind") == kind)
    write_table(rejected, path)


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` committed (its ``_SUCCESS`` marker is readable)."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS")).schema
    except AnalysisException:
        return False
    return True


def ingest_booking_exports(p: Portfolio, out_dir: str) -> DataFrame:
    """Write the portfolio bookings table (no guest names) and the rejects table."""
    write_rejects(p.export_files, os.path.join(out_dir, "rejects"), "production")
    bookings = enrich_bookings(clean_booking_lines(p.export_files, p.booking_lines))
    path = os.path.join(out_dir, "bookings")
    # Sorted by booking date inside each file: period reports filter on it.
    write_table(bookings, path, ["booked_on", "property_id"])
    return p.spark.read.parquet(path)


def ingest_otb_exports(p: Portfolio, out_dir: str) -> DataFrame:
    """Write the deduplicated OTB table (first received file wins) and rejects."""
    write_rejects(p.export_files, os.path.join(out_dir, "otb_rejects"), "otb")
    otb = first_received_otb(clean_otb_lines(p.export_files, p.otb_lines))
    path = os.path.join(out_dir, "otb")
    write_table(otb, path, ["property_id", "stay_date"])
    return p.spark.read.parquet(path)


def merge_otb(existing: DataFrame | None, new_lines: DataFrame) -> DataFrame:
    """Insert-or-update OTB rows: per hotel and stay date the latest export wins.

    Every row carries the ``exported_at`` of its file, so an older export landing
    late never replaces a newer row, whichever files are known by then.  Applying
    files one at a time or all at once gives the same table.
    """
    if existing is not None:
        new_lines = new_lines.unionByName(existing, allowMissingColumns=True)
    return latest_snapshot_otb(new_lines, keep=["exported_at"])


def upsert_otb_snapshots(p: Portfolio, out_dir: str) -> DataFrame:
    """Merge the accepted OTB files not merged yet into the current OTB table at ``out_dir/otb_current``.

    ``out_dir/otb_merged`` lists the files already in the table; it is written after
    the table, so a run that failed in between merges its files again, to no effect.
    """
    spark = p.spark
    path, merged_path = os.path.join(out_dir, "otb_current"), os.path.join(out_dir, "otb_merged")
    files, existing = p.export_files.filter(F.col("kind") == "otb"), None
    if table_complete(spark, path):
        existing = spark.read.parquet(path)
        if table_complete(spark, merged_path):
            files = files.join(spark.read.parquet(merged_path), "file_id", "left_anti")
    checkpoint_root(spark)
    files = files.checkpoint()
    merged = merge_otb(existing, clean_otb_lines(files, p.otb_lines))
    if existing is not None:
        merged = merged.checkpoint()
    write_table(merged, path, ["property_id", "stay_date"])
    files.select("file_id").write.mode("append").parquet(merged_path)
    return spark.read.parquet(path).select(*OTB_COLUMNS)


def counted_deliveries(export_files: DataFrame) -> DataFrame:
    """Per hotel and file name, the accepted production delivery that counts.

    The latest received delivery wins (ties: larger file id); one aggregation
    over file-level rows.
    """
    files = accepted_files(export_files, "production")
    best = files.groupBy("property_id", "file_name").agg(F.max(F.struct("received_at", "file_id")).alias("b"))
    return best.select("property_id", "file_name", F.col("b.file_id").alias("file_id"))


def merge_booking_redeliveries(export_files: DataFrame, booking_lines: DataFrame) -> DataFrame:
    """Enriched bookings where a redelivered file replaces its earlier delivery."""
    counted = counted_deliveries(export_files).select("file_id")
    lines = booking_lines.join(counted, "file_id", "left_semi")
    return enrich_bookings(clean_booking_lines(export_files, lines))


def replace_redelivered(spark: SparkSession, p: Portfolio, out_dir: str) -> DataFrame:
    """Write the bookings table in which each delivery name holds only its counted file."""
    path = os.path.join(out_dir, "bookings_by_delivery")
    write_table(merge_booking_redeliveries(p.export_files, p.booking_lines), path, ["property_id", "booked_on"])
    return spark.read.parquet(path)


def reconcile_overlapping_exports(p: Portfolio, out_dir: str) -> DataFrame:
    """Write the bookings in which the newest export covering a date decides it.

    One pass writes two tables: ``owned=true`` holds the bookings, ``owned=false`` the
    lines dated outside their file's period.
    """
    bookings = enrich_bookings(clean_booking_lines(p.export_files, p.booking_lines))
    path = os.path.join(out_dir, "bookings_by_period")
    split = bookings_by_period(bookings, covering_files(p.export_files))
    split.write.mode("overwrite").partitionBy("owned").parquet(path)
    return p.spark.read.schema(split.schema).parquet(path).filter("owned").drop("owned")


def _read_once(p: Portfolio, out_dir: str, kind: str) -> DataFrame:
    """The deliveries' records, each file parsed once; rejected files go to a table of their own.

    Total rows and guest names are gone before anything is written.
    """
    records = named_cells(read_deliveries(p.raw_files, kind), kind)
    if kind == "production":
        rejected = records.filter(F.col("reason").isNotNull())
        records = drop_total_rows(records.filter(F.col("reason").isNull())).unionByName(rejected).drop("guest_name")
    path = os.path.join(out_dir, "records")
    write_table(records, path)
    records = p.spark.read.parquet(path)
    write_table(records.filter(F.col("reason").isNotNull()).select("file_id", "property_id", "received_at", "reason"),
                os.path.join(out_dir, "rejects"))
    return records.filter(F.col("reason").isNull()).withColumnRenamed("record_no", "line_no")


def import_booking_deliveries(p: Portfolio, out_dir: str) -> DataFrame:
    """Write the enriched bookings of all delivered booking files, and the rejected files."""
    bookings = enrich_bookings(type_booking_cells(filter_active_status(_read_once(p, out_dir, "production"))))
    path = os.path.join(out_dir, "bookings")
    write_table(bookings.drop("departure_on").withColumnRenamed("line_no", "record_no"), path,
                ["booked_on", "property_id"])
    return p.spark.read.parquet(path)


def import_otb_deliveries(p: Portfolio, out_dir: str) -> DataFrame:
    """Write one row per hotel and stay date of all delivered OTB files, and the rejected files."""
    otb = first_received_otb(type_otb_lines(_read_once(p, out_dir, "otb")))
    path = os.path.join(out_dir, "otb")
    write_table(otb.withColumnRenamed("line_no", "record_no"), path, ["property_id", "stay_date"])
    return p.spark.read.parquet(path)
