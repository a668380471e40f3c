"""Reading raw PMS export files (CSV text with title lines).

A PMS export is a small text file: title lines (two for booking exports, three
for OTB exports), then a header row, then one data line per reservation or
stay date.  Header order differs between files and booking headers may be
padded, so columns are resolved per file by header text; OTB columns are taken
by position.

The reader works on many files at once.  Each file is read whole as bytes
(``binaryFile``), so a file must fit in one task -- exports are a few MB --
while the files themselves are spread over the cluster.  A file that is not
valid UTF-8 is kept as a file row with no lines, so the file audit can reject
it with its reason.  Zero-byte files are skipped by Spark's file scan; the
delivery registry (``export_files``) is where empty deliveries are recorded.  Quoted cells are parsed with ``from_csv``; a quoted
cell spanning lines is not supported, as PMS exports do not produce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight import config
from innsight.functions.parse import trim_ws

# A record ends at the first line break outside quotes; a quote without a partner is plain text.
RECORD = r'(?:[^"\n]++|"[^"]*+"|")*+\n'

# A cell with the comma before it; in a quoted cell two quotes stand for one.
CELL = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

# Our booking column -> export header text, plus the free-text remarks column.
BOOKING_HEADERS = {v: k for k, v in config.PRODUCTION_HEADERS.items()}
REMARKS_HEADER = "비고"

TITLE_LINES = {"production": 2, "otb": 3}


def split_records(text: F.Column) -> F.Column:
    """The CSV records of a text, without their line ends; quoted cells may span lines."""
    found = F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(RECORD), F.lit(0))
    return F.transform(found, lambda record: F.regexp_replace(record, r"\r?\n$", ""))


def split_cells(record: F.Column) -> F.Column:
    """All cells of a CSV record, unquoted, however many there are."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), F.lit(1))
    unquoted = F.transform(found, lambda cell: F.when(
        cell.startswith('"'), F.replace(F.regexp_replace(cell, r'^"|"([^",]*)$', "$1"), F.lit('""'), F.lit('"')),
    ).otherwise(cell))
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ",", -1))


def read_export_files(spark: SparkSession, paths: str | list[str], kind: str) -> tuple[DataFrame, DataFrame]:
    """Read export files of ``kind``; returns (files, raw lines).

    ``files`` has one row per file: ``file_path``, ``file_id`` (a hash of the
    path), ``file_name``, ``kind``, ``encoding`` ('utf-8' or null when the bytes
    are not UTF-8), ``title_line1..3``, ``header_line``, ``n_columns`` and
    ``byte_size``.  ``raw lines`` has one row per non-blank data line:
    ``file_id``, ``line_no`` (1-based position in the file), ``cells`` and ``places``,
    the positions of the booking columns among the cells (null if the file lacks one).
    """
    return parse_export_files(spark.read.format("binaryFile").load(paths), kind)


def parse_export_files(raw: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """As :func:`read_export_files`, for files given as ``path``, ``length`` and ``content``."""
    titles = TITLE_LINES[kind]
    per_file = raw.select(
        F.col("path").alias("file_path"),
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("byte_size"),
        F.is_valid_utf8("content").alias("utf8"),
        # Invalid byte sequences read as U+FFFD, so titles and header stay visible.
        F.make_valid_utf8("content").cast("string").alias("text"),
    )
    per_file = per_file.withColumn("lines", split_records(F.col("text")))
    # Header: the first non-blank line after the title lines, found with
    # linear array functions (no per-element indexing into the line array).
    blank = F.transform("lines", lambda line: trim_ws(line) == "")
    after_titles = F.slice(blank, titles + 1, F.greatest(F.size("lines") - titles, F.lit(0)))
    per_file = per_file.withColumn("first", F.array_position(after_titles, False))
    per_file = per_file.withColumn("header_pos", F.when(F.col("first") > 0, (F.col("first") + titles).cast("int")))
    per_file = per_file.withColumn(
        "header", F.when(F.col("header_pos").isNotNull(), F.struct(
            F.col("header_pos").alias("pos"), F.try_element_at("lines", F.col("header_pos")).alias("line")))
    ).drop("header_pos")
    header_line = F.col("header.line")
    files = per_file.select(
        "file_path", "file_id", "file_name", F.lit(kind).alias("kind"),
        F.when(F.col("utf8"), F.lit("utf-8")).alias("encoding"),
        *[F.try_element_at("lines", F.lit(i)).alias(f"title_line{i}") if i <= titles else F.lit(None).cast("string")
          .alias(f"title_line{i}") for i in (1, 2, 3)],
        header_line.alias("header_line"),
        F.size(split_cells(header_line)).cast("int").alias("n_columns"),
        F.col("byte_size").cast("long").alias("byte_size"),
    )
    # Lines are judged once they stand alone: a condition on the file alone, null checks included, would
    # move below the splitting and split each text again for every mention of it.
    lines = with_places(per_file, header_line).select(
        "file_id", F.col("header.pos").alias("header_pos"), "places",
        F.posexplode_outer(F.when(F.col("utf8"), F.col("lines"))).alias("pos", "line"),
    ).select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "header_pos", "places", "line")
    lines = lines.filter(F.coalesce((F.col("line_no") > F.col("header_pos")) & (trim_ws("line") != ""), F.lit(False)))
    # Empty cells stay empty text; only cells past the end of a line are null.
    cells = lines.select("file_id", "line_no", split_cells(F.col("line")).alias("cells"), "places")
    return files, cells


def with_places(files: DataFrame, header_line: F.Column) -> DataFrame:
    """``files`` with the ``places`` of the booking columns in the header row, found once a file."""
    files = files.withColumn("h", F.transform(split_cells(header_line), lambda p: trim_ws(p)))
    found = [F.array_position("h", text).cast("int") for text in (*BOOKING_HEADERS.values(), REMARKS_HEADER)]
    return files.withColumn("places", F.array(*[F.when(at > 0, at) for at in found])).drop("h")


def booking_lines_from_files(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Booking lines named by header: each file's header text picks its cells."""
    places = with_places(files, F.col("header_line")).select("file_id", "places")
    return named_booking_lines(cells.join(places, "file_id"))


def named_booking_lines(cells: DataFrame) -> DataFrame:
    """Booking lines of ``cells`` that come with the ``places`` of the booking columns."""
    return cells.select("file_id", "line_no", *[
        F.try_element_at("cells", F.col("places")[i]).alias(name) for i, name in enumerate((*BOOKING_HEADERS, "remarks"))])


def otb_lines_from_files(cells: DataFrame) -> DataFrame:
    """OTB lines by position: ``c01`` .. ``c20``, null past a line's last cell."""
    return cells.select(
        "file_id", "line_no", *[F.try_element_at("cells", F.lit(i)).alias(f"c{i:02d}") for i in range(1, 21)]
    )


def read_booking_exports(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Booking export files -> (files, booking lines named by header)."""
    files, cells = read_export_files(spark, paths, "production")
    return files, named_booking_lines(cells)


def read_otb_exports(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """OTB export files -> (files, OTB lines by position)."""
    files, cells = read_export_files(spark, paths, "otb")
    return files, otb_lines_from_files(cells)
