"""Cleaning of export lines: total rows, inactive statuses and typed cells.

Booking lines arrive named by header, with every cell as text.  Cleaning keeps
the lines of accepted production files, drops subtotal rows and inactive
statuses, and types dates and numbers with the defaults a revenue report
expects: a revenue that does not parse counts as 0, a room count as 1 and a
length of stay as 0.  Lines are never deduplicated here: a repeated export line
is business the PMS reported twice, and reports count it as delivered.

OTB lines arrive by position; cleaning keeps the first 19 columns, drops lines
whose stay date does not parse (subtotals, totals, junk) and types the
measures, failures giving 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight import config
from innsight.functions.parse import is_blank, parse_date, parse_decimal, parse_money, parse_whole, trim_ws
from innsight.sources.exports import accepted_files

TEXT_COLUMNS = ["market", "account", "country", "room_type", "service_code", "rate_type", "package"]

def lines_of_accepted_files(export_files: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Lines of accepted files of ``kind``, tagged with the file's hotel.

    The per-file table is small next to the line table; adaptive execution
    broadcasts it when its runtime size allows and otherwise falls back to a
    shuffle join, splitting an oversized file's partition (skew join).
    """
    files = accepted_files(export_files, kind)
    return lines.join(files, "file_id", "inner")


def drop_total_rows(lines: DataFrame) -> DataFrame:
    """Drop subtotal lines of files whose header has the guest-name column.

    In such files a line with a null guest name, or one containing the total
    marker, is not a reservation.  Files without the column keep every line.
    """
    is_reservation = F.col("guest_name").isNotNull() & ~F.col("guest_name").contains(config.TOTAL_ROW_MARKER)
    return lines.filter(~F.col("has_guest_name") | is_reservation)


def filter_active_status(lines: DataFrame) -> DataFrame:
    """Keep active reservations (RR, CI, RC, case-sensitive after trimming)."""
    return lines.withColumn("status", trim_ws("status")).filter(F.col("status").isin(config.ACTIVE_STATUSES))


TYPED_CELLS = ["booked_on", "arrival_on", "rooms", "los", "gross_revenue", "room_revenue"]


def type_booking_cells(lines: DataFrame) -> DataFrame:
    """Parse dates and numbers, applying the reporting defaults.

    Cells are trimmed once in their own projection; the optimizer keeps that
    projection separate because the parsed values reference each trimmed cell
    more than once.
    """
    trimmed = lines.select(
        "file_id", "line_no", "property_id", "status", "departure_on", *TEXT_COLUMNS,
        *[trim_ws(c).alias(c) for c in TYPED_CELLS],
    )
    return trimmed.select(
        "file_id",
        "line_no",
        "property_id",
        "status",
        parse_date("booked_on", trimmed=True).alias("booked_on"),
        parse_date("arrival_on", trimmed=True).alias("arrival_on"),
        "departure_on",
        F.coalesce(parse_whole("rooms", trimmed=True), F.lit(1)).alias("rooms"),
        F.coalesce(parse_whole("los", trimmed=True), F.lit(0)).alias("los"),
        F.coalesce(parse_money("gross_revenue", trimmed=True), F.lit(0).cast("decimal(18,2)")).alias("gross_revenue"),
        F.coalesce(parse_money("room_revenue", trimmed=True), F.lit(0).cast("decimal(18,2)")).alias("room_revenue"),
        *TEXT_COLUMNS,
    )


def clean_booking_lines(export_files: DataFrame, booking_lines: DataFrame) -> DataFrame:
    """Typed, active booking lines of accepted production files (no guest names)."""
    lines = lines_of_accepted_files(export_files, booking_lines, "production")
    return type_booking_cells(filter_active_status(drop_total_rows(lines)))


# Typed columns of the coercion audit with the rule each one follows.
_AUDITED = [
    ("booked_on", "date"),
    ("arrival_on", "date"),
    ("gross_revenue", "money"),
    ("room_revenue", "money"),
    ("los", "whole"),
    ("rooms", "whole"),
]


def _parses(name: str, rule: str):
    if rule == "date":
        return parse_date(name).isNotNull()
    if rule == "money":
        return parse_money(name).isNotNull()
    return parse_whole(name).isNotNull()


def coercion_audit(export_files: DataFrame, booking_lines: DataFrame) -> DataFrame:
    """Per accepted file and typed column: kept lines, missing and failed cells.

    Counts are taken over the lines cleaning keeps (after the total-row and
    status filters).  ``missing`` cells are null or blank; ``failed`` cells
    hold text that does not parse (fractions count as failed for whole
    numbers).  One aggregation pass computes all six columns.
    """
    lines = filter_active_status(drop_total_rows(lines_of_accepted_files(export_files, booking_lines, "production")))
    aggs = [F.count(F.lit(1)).alias("lines")]
    for name, rule in _AUDITED:
        blank = is_blank(name)
        aggs.append(F.count_if(blank).alias(f"{name}__missing"))
        aggs.append(F.count_if(~blank & ~_parses(name, rule)).alias(f"{name}__failed"))
    per_file = lines.groupBy("file_id", "property_id").agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__missing`, `{n}__failed`" for n, _ in _AUDITED)
    return per_file.select(
        "file_id",
        "property_id",
        F.expr(f"stack({len(_AUDITED)}, {stack}) as (column_name, missing, failed)"),
        "lines",
    ).select("file_id", "property_id", "column_name", "lines", "missing", "failed")


OTB_COLUMNS = [
    "property_id", "stay_date", "weekday_label", "fit_rooms", "group_rooms", "total_rooms",
    "occ_pct", "adr", "revpar", "total_revenue", "file_id", "line_no",
]


def type_otb_lines(lines: DataFrame) -> DataFrame:
    """Name OTB columns by position, drop undated lines and type the measures.

    Only the first 19 positions count; a 20th column is ignored.  Lines whose
    stay date does not parse (month subtotals, grand totals, junk) are dropped.
    """
    zero_money = F.lit(0).cast("decimal(18,2)")
    cells = ["c01", "c03", "c08", "c15", "c16", "c17", "c18", "c19"]
    others = [c for c in ("exported_at", "received_at") if c in lines.columns]
    # Trimmed in a projection of their own, as the parsed values refer to each cell more than once.
    trimmed = lines.select("property_id", "c02", "file_id", "line_no", *others, *[trim_ws(c).alias(c) for c in cells])
    typed = trimmed.select(
        "property_id",
        parse_date("c01", trimmed=True).alias("stay_date"),
        F.col("c02").alias("weekday_label"),
        F.coalesce(parse_whole("c03", "long", trimmed=True), F.lit(0).cast("long")).alias("fit_rooms"),
        F.coalesce(parse_whole("c08", "long", trimmed=True), F.lit(0).cast("long")).alias("group_rooms"),
        F.coalesce(parse_whole("c15", "long", trimmed=True), F.lit(0).cast("long")).alias("total_rooms"),
        F.coalesce(parse_decimal("c16", trimmed=True).cast("double"), F.lit(0.0)).alias("occ_pct"),
        F.coalesce(parse_money("c17", trimmed=True), zero_money).alias("adr"),
        F.coalesce(parse_money("c18", trimmed=True), zero_money).alias("revpar"),
        F.coalesce(parse_money("c19", trimmed=True), zero_money).alias("total_revenue"),
        "file_id",
        "line_no",
        *others,
    )
    return typed.filter(F.col("stay_date").isNotNull())


def clean_otb_lines(export_files: DataFrame, otb_lines: DataFrame) -> DataFrame:
    """Typed, dated OTB lines of accepted OTB files, with file timestamps."""
    return type_otb_lines(lines_of_accepted_files(export_files, otb_lines, "otb"))
