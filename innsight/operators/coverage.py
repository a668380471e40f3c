"""Which export decides which booking date, where exports cover the same dates.

A booking export lists the bookings made in the period named in its title.  Later
exports list the same days again, so adding them up counts bookings twice.  Here each
hotel's booking date belongs to one export: the newest one whose period covers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.sources.exports import accepted_files

# The title line that names the period: its label, first and last day.
PERIOD = r"조회기간:\s*(\d{4}-\d{2}-\d{2})\s*~\s*(\d{4}-\d{2}-\d{2})(?!\d)"

MONTHS_LATER = 12


def covering_files(export_files: DataFrame) -> DataFrame:
    """Accepted booking exports that name a valid period, with its first and last day."""
    def day(group: int) -> F.Column:
        return F.try_to_date(F.nullif(F.regexp_extract("title_line2", PERIOD, group), F.lit("")), "yyyy-MM-dd")

    files = accepted_files(export_files, "production")
    return files.select("property_id", "file_id", "exported_at", "received_at",
                        day(1).alias("start_on"), day(2).alias("end_on")).filter("start_on <= end_on")


def covered_days(files: DataFrame) -> DataFrame:
    """One row per file and day of its period; ``rank`` orders the files of a day, the newest last."""
    return files.select("property_id", "received_at", F.struct("exported_at", "received_at", "file_id").alias("rank"),
                        F.explode(F.sequence("start_on", "end_on")).alias("booked_on"))


def bookings_by_period(bookings: DataFrame, files: DataFrame) -> DataFrame:
    """Bookings that their own file decides (``owned``), and those dated outside their file's period.

    Bookings that another file decides, undated ones and those of files without a period
    are left out.  Lines repeated within a file count once.
    """
    owners = covered_days(files).groupBy("property_id", "booked_on").agg(F.max("rank").alias("rank")).select(
        "property_id", "booked_on", F.col("rank.file_id").alias("owner"))
    dated = bookings.join(files.select("file_id", "start_on", "end_on"), "file_id")
    tagged = dated.join(owners, ["property_id", "booked_on"], "left")
    outside = ~F.col("booked_on").between(F.col("start_on"), F.col("end_on"))
    kept = tagged.withColumn("owned", ~outside).filter(outside | (F.col("owner") == F.col("file_id")))
    return kept.dropDuplicates(["file_id", "line_no"]).select(*bookings.columns, "owned")


def production_as_known(bookings: DataFrame, files: DataFrame) -> DataFrame:
    """Each booking month as it stood at its own end and at the twelve month ends after it.

    For each booking date, the file that decides it changes as files are received.  The
    spans of month ends in which a file decides a date are found on file-level rows;
    bookings are first summed per file and date, then added to the month ends of the span.
    """
    month = F.trunc("booked_on", "month")
    known_from = F.greatest(F.months_between(F.trunc("received_at", "month"), month).cast("int"), F.lit(0))
    known = covered_days(files).withColumn("since", known_from).filter(F.col("since") <= MONTHS_LATER)
    known = known.groupBy("property_id", "booked_on", "since").agg(F.max("rank").alias("rank"))
    in_time = Window.partitionBy("property_id", "booked_on").orderBy("since")
    spans = known.select(
        "property_id", "booked_on", "since", F.max("rank").over(in_time)["file_id"].alias("file_id"),
        F.coalesce(F.lead("since").over(in_time), F.lit(MONTHS_LATER + 1)).alias("until"))
    per_day = bookings.filter("booked_on is not null").dropDuplicates(["file_id", "line_no"]).groupBy(
        "property_id", "file_id", "booked_on").agg(
        F.count(F.lit(1)).alias("n"), F.sum("room_nights").alias("nights"), F.sum("room_revenue").alias("revenue"))
    joined = per_day.join(spans, ["property_id", "file_id", "booked_on"])

    def at(k: int, value: str) -> F.Column:
        here = (F.col("since") <= k) & (F.col("until") > k)
        return F.coalesce(F.sum(F.when(here, F.col(value))), F.lit(0))

    totals = joined.groupBy("property_id", F.year("booked_on").alias("year"), F.month("booked_on").alias("month")).agg(
        *[at(k, value).alias(f"{value}_{k}") for k in range(MONTHS_LATER + 1) for value in ("n", "nights", "revenue")])
    money = "decimal(28,2)"
    month_ends = [F.struct(
        F.lit(k).alias("months_later"), F.col(f"n_{k}").alias("bookings"), F.col(f"nights_{k}").alias("room_nights"),
        F.col(f"revenue_{k}").cast(money).alias("room_revenue"),
        (F.col(f"revenue_{k}") - F.col(f"revenue_{k - 1}") if k else F.lit(None)).cast(money).alias("revenue_change"),
    ) for k in range(MONTHS_LATER + 1)]
    return totals.select("property_id", "year", "month", F.inline(F.array(*month_ends)))


def booking_coverage_gaps(files: DataFrame) -> DataFrame:
    """The spans of booking dates between a hotel's first and last covered date that no file covers."""
    before = Window.partitionBy("property_id").orderBy("start_on", "end_on", "file_id").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = files.select("property_id", F.date_add(F.max("end_on").over(before), 1).alias("gap_start"),
                         F.date_sub("start_on", 1).alias("gap_end"))
    return spans.filter("gap_start <= gap_end").select(
        "*", (F.datediff("gap_end", "gap_start") + 1).cast("int").alias("days"))
