"""Validation of delivered export files, before any of their lines is used.

Each delivered file is described by one ``export_files`` row: its hotel, kind
(``production`` or ``otb``), name, text encoding, header row and size.  A file
is accepted or rejected here once, with one reason, and every downstream job
reads lines only through the accepted files.  The checks run on the small
per-file table, so the large line tables are touched only by a join.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight import config
from innsight.functions.parse import trim_ws


def header_pieces(header_line: Column) -> Column:
    """Header row split on commas, each piece trimmed of white space."""
    return F.transform(F.split(header_line, ",", -1), lambda piece: trim_ws(piece))


def _audited(export_files: DataFrame, keep: list[str]) -> DataFrame:
    pieces = header_pieces(F.col("header_line"))
    is_text = F.lower(F.col("file_name")).endswith(".csv")
    lacks_required = ~F.forall(
        F.array(*[F.lit(h) for h in config.REQUIRED_PRODUCTION_HEADERS]),
        lambda h: F.array_contains(pieces, h),
    )
    reason = (
        F.when((F.col("byte_size") == 0) | F.col("header_line").isNull(), F.lit("empty"))
        .when(is_text & ~F.coalesce(F.col("encoding") == "utf-8", F.lit(False)), F.lit("encoding"))
        .when(
            (F.col("kind") == "otb") & (F.col("n_columns") < config.OTB_MIN_COLUMNS),
            F.lit("too_few_columns"),
        )
        .when((F.col("kind") == "production") & lacks_required, F.lit("missing_column"))
    )
    return export_files.select(
        "file_id",
        "property_id",
        "kind",
        is_text.alias("is_text"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.coalesce(F.array_contains(pieces, config.GUEST_NAME_HEADER), F.lit(False)).alias(
            "has_guest_name"
        ),
        *keep,
    )


def export_file_audit(export_files: DataFrame) -> DataFrame:
    """Classify every delivered file as accepted or rejected, with one reason.

    Reasons, first applicable wins: ``empty`` (no bytes or no header),
    ``encoding`` (a text file not in UTF-8), ``too_few_columns`` (an OTB file
    with fewer than 19 columns), ``missing_column`` (a production header
    lacking a required column).  ``has_guest_name`` tells whether a production
    header carries the guest-name column, which enables the total-row filter.
    """
    return _audited(export_files, [])


AUDIT_COLUMNS = ["file_id", "property_id", "kind", "is_text", "accepted", "reason"]


def accepted_files(export_files: DataFrame, kind: str) -> DataFrame:
    """Accepted files of one kind, with the per-file attributes lines need.

    One projection of the file table (no self-join), so the planner sees its
    true size and can broadcast it to the line table.
    """
    extra = [c for c in ("file_name", "exported_at", "received_at", "title_line2") if c in export_files.columns]
    audit = _audited(export_files.filter(F.col("kind") == kind), extra)
    return audit.filter(F.col("accepted")).select("file_id", "property_id", "has_guest_name", *extra)


def resolve_export_headers(export_files: DataFrame) -> DataFrame:
    """One row per comma-separated header piece of each production file.

    ``column_name`` is the trimmed piece mapped to our name when it is a known
    export header, otherwise the trimmed piece itself.
    """
    names = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in config.PRODUCTION_HEADERS.items()))
    exploded = export_files.filter(
        (F.col("kind") == "production") & F.col("header_line").isNotNull()
    ).select("file_id", F.posexplode(F.split(F.col("header_line"), ",", -1)).alias("pos", "raw_header"))
    trimmed = trim_ws(F.col("raw_header"))
    return exploded.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        F.coalesce(F.try_element_at(names, trimmed), trimmed).alias("column_name"),
    )
