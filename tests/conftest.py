"""Shared fixtures: one local Spark session and helpers to build small tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from innsight.sources.tables import TABLES


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("innsight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


EXPORT_FILE_COLUMNS = {
    "file_id": "int64", "property_id": "int64", "kind": object, "file_name": object, "encoding": object,
    "exported_at": "datetime64[us]", "received_at": "datetime64[us]", "title_line1": object, "title_line2": object,
    "title_line3": object, "header_line": object, "n_columns": "int32", "byte_size": "int64",
}
BOOKING_CELLS = ["guest_name", "status", "booked_on", "arrival_on", "departure_on", "rooms", "los", "gross_revenue",
                 "room_revenue", "market", "account", "country", "room_type", "service_code", "rate_type", "package",
                 "remarks"]
OTB_CELLS = [f"c{i:02d}" for i in range(1, 21)]


def write_portfolio(folder: str, export_files=(), booking_lines=(), otb_lines=(), hotels=(), budget_targets=(),
                    budget_edits=()) -> str:
    """Write small tables (lists of dicts) as Parquet in ``folder``; returns it."""
    frames = {
        "export_files": pd.DataFrame(list(export_files), columns=list(EXPORT_FILE_COLUMNS)).astype(EXPORT_FILE_COLUMNS),
        "booking_lines": pd.DataFrame(list(booking_lines), columns=["file_id", "line_no", *BOOKING_CELLS]).astype(
            {"file_id": "int64", "line_no": "int32", **{c: object for c in BOOKING_CELLS}}
        ),
        "otb_lines": pd.DataFrame(list(otb_lines), columns=["file_id", "line_no", *OTB_CELLS]).astype(
            {"file_id": "int64", "line_no": "int32", **{c: object for c in OTB_CELLS}}
        ),
        "hotels": pd.DataFrame(list(hotels), columns=["property_id", "hotel_code", "hotel_name", "city", "capacity",
                                                       "opened_on"]).astype(
            {"property_id": "int64", "capacity": "int32", "opened_on": "datetime64[us]"}
        ),
        "budget_targets": pd.DataFrame(list(budget_targets), columns=["property_id", "month", "revenue", "room_nights",
                                                                       "adr", "occ_pct"]).astype(
            {"property_id": "int64", "month": "int32", "room_nights": "int64", "occ_pct": "float64"}
        ),
        "budget_edits": pd.DataFrame(list(budget_edits), columns=["property_id", "month", "revenue_100m",
                                                                   "room_nights", "edited_at"]).astype(
            {"property_id": "int64", "month": "int32", "room_nights": "Int64", "edited_at": "datetime64[us]"}
        ),
    }
    import pyarrow as pa
    import pyarrow.parquet as pq

    decimals = {
        "budget_targets": {"revenue": pa.decimal128(18, 2), "adr": pa.decimal128(18, 2)},
        "budget_edits": {"revenue_100m": pa.decimal128(18, 8)},
    }
    for name in TABLES:
        df = frames[name]
        table = pa.Table.from_pandas(df, preserve_index=False)
        # Columns without any value are text.
        table = table.cast(pa.schema([f if f.type != pa.null() else pa.field(f.name, pa.string()) for f in table.schema]))
        for col, typ in decimals.get(name, {}).items():
            values = [None if v is None or (isinstance(v, float) and math.isnan(v)) else Decimal(str(v))
                      for v in df[col]]
            table = table.set_column(table.schema.get_field_index(col), col, pa.array(values, type=typ))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def export_file(file_id, property_id=1, kind="production", name=None, header=None, n_columns=16,
                exported="2026-01-14 08:00:00", received=None, encoding="utf-8", byte_size=1000):
    name = name or (f"{kind}_{file_id}.csv")
    exported_at = pd.Timestamp(exported)
    return {
        "file_id": file_id, "property_id": property_id, "kind": kind, "file_name": name, "encoding": encoding,
        "exported_at": exported_at, "received_at": pd.Timestamp(received) if received else exported_at,
        "title_line1": "title", "title_line2": "period", "title_line3": None, "header_line": header,
        "n_columns": n_columns, "byte_size": byte_size,
    }


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def approx(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is b
    return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
