"""Structured Streaming ingest of export files as they land.

Deliveries land as rows of the ``export_files`` schema (one manifest file per
landing drop) in a landing folder; their lines are looked up in the line
tables.  Three continuous jobs run on that stream, all with ``foreachBatch``:

* :func:`stream_booking_exports` -- validates each landed file, cleans and
  enriches its lines and appends them to the bookings table, writing rejects
  as files arrive.
* :func:`streaming_daily_production` -- writes each micro-batch's daily
  production (per hotel and booking date) as a delta; the current table is
  the sum of all deltas, so late files and back-dated lines update their date
  and nothing is dropped for lateness.
* :func:`stream_otb_exports` -- writes each micro-batch's best line per hotel
  and stay date (latest export, then larger file id, then smaller line); the
  current table is the best over all batches, whatever order files land in.

Each job is given a function that reads the line table.  It is called in every
micro-batch, so lines that landed after the stream started are there, and the
lines meet the batch's files in a join.  Progress lives in the query
checkpoint, so a restart neither skips nor repeats a file, and each batch
writes into its own ``batch_id`` partition with dynamic partition overwrite:
a batch replayed after a failure replaces its own output instead of adding a
second copy.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innsight.operators.clean import OTB_COLUMNS, clean_booking_lines, clean_otb_lines
from innsight.operators.enrich import ENRICHED_COLUMNS, enrich_bookings
from innsight.operators.otb import PAYLOAD
from innsight.sources.exports import AUDIT_COLUMNS, export_file_audit

EXPORT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("title_line1", T.StringType()),
    T.StructField("title_line2", T.StringType()),
    T.StructField("title_line3", T.StringType()),
    T.StructField("header_line", T.StringType()),
    T.StructField("n_columns", T.IntegerType()),
    T.StructField("byte_size", T.LongType()),
])


def landed_files_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered-file rows from manifest drops in ``landing_dir``.

    Each drop is a Parquet folder directly under ``landing_dir``; files are
    taken oldest first.
    """
    reader = spark.readStream.schema(EXPORT_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(landing_dir, "*", "*.parquet"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _start(stream: DataFrame, fn, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_booking_exports(landed: DataFrame, read_lines: Callable[[], DataFrame], out_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Continuously validate, clean, enrich and append each landed booking export."""
    bookings_path = os.path.join(out_dir, "bookings")
    rejects_path = os.path.join(out_dir, "rejects")

    def process(files: DataFrame, batch_id: int) -> None:
        files = files.persist()
        audit = export_file_audit(files).filter(~F.col("accepted") & (F.col("kind") == "production"))
        _write_batch(audit.select(*AUDIT_COLUMNS), rejects_path, batch_id)
        _write_batch(enrich_bookings(clean_booking_lines(files, read_lines())), bookings_path, batch_id)
        files.unpersist()

    return _start(landed, process, checkpoint_dir, available_now)


def read_appended(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The table written by an appending stream, without its batch column."""
    return spark.read.parquet(path).select(*(columns or ENRICHED_COLUMNS))


DAILY_SUMS = ["bookings", "gross_revenue", "room_revenue", "room_nights"]


def streaming_daily_production(landed: DataFrame, read_lines: Callable[[], DataFrame], out_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep daily production per hotel and booking date up to date as files land.

    Each micro-batch cleans the lines of its files as batch ingest does and
    writes their sums per hotel and booking date as one delta partition.
    """
    path = os.path.join(out_dir, "daily_production_deltas")

    def process(files: DataFrame, batch_id: int) -> None:
        files = files.persist()
        bookings = enrich_bookings(clean_booking_lines(files, read_lines()))
        delta = bookings.filter(F.col("booked_on").isNotNull()).groupBy("property_id", "booked_on").agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("room_revenue").alias("room_revenue"),
            F.sum("room_nights").alias("room_nights"),
        )
        _write_batch(delta, path, batch_id)
        files.unpersist()

    return _start(landed, process, checkpoint_dir, available_now)


def read_daily_production(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily production: the sum of every batch's delta per hotel and date."""
    deltas = spark.read.parquet(os.path.join(out_dir, "daily_production_deltas"))
    out = deltas.groupBy("property_id", "booked_on").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("gross_revenue").cast("decimal(28,2)").alias("gross_revenue"),
        F.sum("room_revenue").cast("decimal(28,2)").alias("room_revenue"),
        F.sum("room_nights").alias("room_nights"),
    )
    return out.withColumn(
        "adr", F.when(F.col("room_nights") > 0, F.col("room_revenue").cast("double") / F.col("room_nights"))
        .otherwise(F.lit(0.0))
    )


def _best_line() -> F.Column:
    return F.struct(F.col("exported_at").alias("k1"), F.col("file_id").alias("k2"), (-F.col("line_no")).alias("k3"),
                    *[F.col(c) for c in PAYLOAD])


def stream_otb_exports(landed: DataFrame, read_lines: Callable[[], DataFrame], out_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the current OTB table (latest exported snapshot per stay date) as files land.

    Each micro-batch writes its best line per hotel and stay date, ordered by
    (export time, file id, negated line number); a file exported earlier than
    one already merged therefore changes only stay dates no newer file holds.
    Rejected OTB files are written as they arrive.
    """
    path = os.path.join(out_dir, "otb_batch_best")
    rejects_path = os.path.join(out_dir, "otb_rejects")

    def process(files: DataFrame, batch_id: int) -> None:
        files = files.persist()
        audit = export_file_audit(files).filter(~F.col("accepted") & (F.col("kind") == "otb"))
        _write_batch(audit.select(*AUDIT_COLUMNS), rejects_path, batch_id)
        lines = clean_otb_lines(files, read_lines())
        best = lines.groupBy("property_id", "stay_date").agg(F.max(_best_line()).alias("best"))
        _write_batch(best, path, batch_id)
        files.unpersist()

    return _start(landed, process, checkpoint_dir, available_now)


def read_current_otb(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current OTB table: the best line over all batches per hotel and stay date."""
    batches = spark.read.parquet(os.path.join(out_dir, "otb_batch_best"))
    best = batches.groupBy("property_id", "stay_date").agg(F.max("best").alias("v"))
    return best.select("property_id", "stay_date", *[F.col(f"v.{c}").alias(c) for c in PAYLOAD]).select(
        *OTB_COLUMNS
    )
