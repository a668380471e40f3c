"""Reading delivered export files from their bytes, text and workbooks alike.

A delivery is one row with the whole file in ``content``.  Text files are read as
CSV with quoted cells that may hold commas, quotes and line breaks; workbooks give
their first sheet.  Each file is parsed once, inside one task, and each of its
records comes back with its cells in a fixed order, so no header has to be joined
to the records afterwards.  A file that cannot be used gives one row with the
reason instead of records.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.config import GUEST_NAME_HEADER, OTB_MIN_COLUMNS, PRODUCTION_HEADERS, REQUIRED_PRODUCTION_HEADERS
from innsight.functions.parse import WHITE_SPACE_CHARS
from innsight.sources.files import TITLE_LINES
from innsight.sources.workbooks import sheet_rows

# Functions of this module run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOOKING_CELLS = list(PRODUCTION_HEADERS.values())
OTB_CELLS = [f"c{i:02d}" for i in range(1, OTB_MIN_COLUMNS + 1)]

RECORD_SCHEMA = """file_id long, property_id long, received_at timestamp_ntz, reason string,
                   has_guest_name boolean, record_no int, cells array<string>"""

# Records handed to Spark at a time, so that a long file does not double its memory.
CHUNK = 10_000


def text_rows(content: bytes) -> Iterator[list[str]]:
    """The rows of a UTF-8 text file without its blank lines."""
    limit = csv.field_size_limit(max(len(content), csv.field_size_limit()))
    try:
        for cells in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")):
            if len(cells) > 1 or (cells and cells[0].strip(WHITE_SPACE_CHARS)):
                yield cells
    finally:
        csv.field_size_limit(limit)


def workbook_rows(content: bytes) -> Iterator[list[str]]:
    """The rows of a workbook's first sheet; rows left out of the file are empty."""
    at = 1
    for number, cells in sheet_rows(content):
        yield from ([] for _ in range(at, number))
        yield cells
        at = number + 1


def delivery_records(file_name: str, content: bytes, kind: str) -> tuple[str | None, bool, Iterator[list[str | None]]]:
    """(reason for rejection, whether guests are named, records) of one file.

    Booking cells come in the order of ``BOOKING_CELLS``, found by header text; OTB
    cells are the first 19 by position.  Empty and absent cells are null.
    """
    if not content:
        return "empty", False, iter(())
    is_text = file_name.lower().endswith(".csv")
    try:
        rows = list(text_rows(content) if is_text else workbook_rows(content))
    except UnicodeDecodeError:
        return "encoding", False, iter(())
    except Exception:  # whatever a damaged file makes the parsers raise
        return "unreadable", False, iter(())
    titles = TITLE_LINES[kind]
    if len(rows) <= titles:
        return "empty", False, iter(())
    header = [cell.strip(WHITE_SPACE_CHARS) for cell in rows[titles]]
    if kind == "otb":
        if len(header) < OTB_MIN_COLUMNS:
            return "too_few_columns", False, iter(())
        places = list(range(OTB_MIN_COLUMNS))
    else:
        if not set(REQUIRED_PRODUCTION_HEADERS) <= set(header):
            return "missing_column", False, iter(())
        places = [header.index(name) if name in header else None for name in PRODUCTION_HEADERS]
    records = ([row[i] or None if i is not None and i < len(row) else None for i in places]
               for row in rows[titles + 1:])
    return None, GUEST_NAME_HEADER in header, records


def read_deliveries(raw_files: DataFrame, kind: str) -> DataFrame:
    """The records of all deliveries of ``kind``, and one row with a ``reason`` for each rejected file.

    Reasons: ``empty``, ``encoding`` (text that is not UTF-8), ``unreadable`` (a damaged
    workbook or text), ``too_few_columns`` and ``missing_column``.  ``record_no`` counts
    the rows after the header from 1.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file_id", "property_id", "received_at", "reason", "has_guest_name", "record_no", "cells"]
        for batch in batches:
            for file in batch.itertuples(index=False):
                key = (file.file_id, file.property_id, file.received_at)
                reason, named, records = delivery_records(file.file_name or "", bytes(file.content or b""), kind)
                rows = [(*key, reason, named, None, None)] if reason else []
                for number, cells in enumerate(records, 1):
                    rows.append((*key, None, named, number, cells))
                    if len(rows) == CHUNK:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    files = raw_files.filter(F.col("kind") == kind)
    return files.select("file_id", "property_id", "received_at", "file_name", "content").mapInPandas(
        parse, RECORD_SCHEMA)


def named_cells(records: DataFrame, kind: str) -> DataFrame:
    """``cells`` spread into one text column per name."""
    names = OTB_CELLS if kind == "otb" else BOOKING_CELLS
    kept = [c for c in records.columns if c != "cells"]
    return records.select(*kept, *[F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(names)])


def workbook_records(raw_files: DataFrame) -> DataFrame:
    """All records of booking and OTB workbooks as text, one column per known cell.

    Cells of the other kind are null; guest names are left out.
    """
    books = raw_files.filter(~F.lower("file_name").endswith(".csv"))
    found = []
    for kind in ("production", "otb"):
        records = named_cells(read_deliveries(books, kind).filter(F.col("reason").isNull()), kind)
        found.append(records.select(F.lit(kind).alias("kind"), "*").drop(
            "reason", "has_guest_name", "guest_name", "received_at"))
    return found[0].unionByName(found[1], allowMissingColumns=True)
