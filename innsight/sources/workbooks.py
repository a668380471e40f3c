"""Reading workbook (.xlsx) exports: first sheet, same title-line skips as text.

Spark has no workbook source, so each file is read whole as bytes
(``binaryFile``) and its first sheet is parsed inside ``mapInPandas`` with the
standard library (``zipfile`` and ``xml.etree``): shared strings, inline
strings, skipped cells and date-formatted serial numbers are resolved to the
text a CSV export would hold.  Files are spread over the cluster; one file is
parsed by one task.  The rows then follow the same path as text exports:
title rows are skipped, the first non-empty row is the header, and booking
columns are resolved by header text, OTB columns by position.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions.parse import trim_ws
from innsight.sources.files import TITLE_LINES, booking_lines_from_files, otb_lines_from_files

# Functions of this module run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_REL_NS = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}

ROW_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "yd")
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _serial_text(value: str) -> str:
    serial = float(value)
    try:
        moment = dt.datetime(1899, 12, 30) + dt.timedelta(days=serial)
    except (OverflowError, ValueError):  # no such day: the cell keeps its number
        return value
    if serial == int(serial):
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", NS)
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("r:Relationship", PKG_REL_NS) if r.get("Id") == sheet.get(REL_NS))
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def sheet_rows(content: bytes) -> list[tuple[int, list[str]]]:
    """(row number, cell texts) of the first sheet; skipped cells are empty text."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        dates = _date_styles(book)
        sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str] = {}
        for c in row.findall("m:c", NS):
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            elif v is None or v.text is None:
                value = ""
            elif kind in (None, "n") and int(c.get("s", "0")) in dates:
                value = _serial_text(v.text)
            else:
                value = v.text
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append((int(row.get("r")), [cells.get(i, "") for i in range(width)]))
    return rows


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                out.extend((path, n, cells, None) for n, cells in sheet_rows(bytes(content)))
            except Exception as exc:
                out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=[f.name for f in ROW_SCHEMA.fields])


def read_workbook_rows(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per sheet row of each workbook (``error`` set for unreadable files)."""
    raw = spark.read.format("binaryFile").load(paths).select("path", "content")
    return raw.mapInPandas(_parse, ROW_SCHEMA)


def read_workbook_exports(spark: SparkSession, paths: str | list[str], kind: str) -> tuple[DataFrame, DataFrame]:
    """Workbook exports of ``kind`` -> (files, lines), shaped like the text reader's."""
    titles = TITLE_LINES[kind]
    rows = read_workbook_rows(spark, paths).withColumn("file_id", F.xxhash64("file_path"))
    non_empty = F.exists("cells", lambda c: trim_ws(c) != "")
    header = rows.filter((F.col("line_no") > titles) & non_empty).groupBy("file_id").agg(
        F.min(F.struct("line_no", "cells")).alias("h")
    )
    per_file = rows.groupBy("file_id", "file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.array_join("cells", " "))).alias("title_line1"),
        F.max(F.when(F.col("line_no") == 2, F.array_join("cells", " "))).alias("title_line2"),
        F.max(F.when((F.col("line_no") == 3) & F.lit(titles >= 3), F.array_join("cells", " "))).alias("title_line3"),
        F.max("error").alias("error"),
    ).join(header, "file_id", "left")
    files = per_file.select(
        "file_path", "file_id", F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"),
        F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("encoding"),
        "title_line1", "title_line2", "title_line3",
        F.array_join("h.cells", ",").alias("header_line"),
        F.size("h.cells").cast("int").alias("n_columns"),
        "error",
    )
    cells = rows.join(header.select("file_id", F.col("h.line_no").alias("header_no")), "file_id").filter(
        (F.col("line_no") > F.col("header_no")) & non_empty
    ).select("file_id", "line_no", "cells")
    return files, cells


def read_xlsx_reports(spark: SparkSession, paths: str | list[str], kind: str) -> tuple[DataFrame, DataFrame]:
    """Booking or OTB workbook exports -> (files, lines named as in the line tables)."""
    files, cells = read_workbook_exports(spark, paths, kind)
    lines = booking_lines_from_files(files, cells) if kind == "production" else otb_lines_from_files(cells)
    return files, lines
