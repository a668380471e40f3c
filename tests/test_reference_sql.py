"""Each report with reference SQL equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from innsight.plans import jobs as J
from innsight.plans import reports as R
from innsight.plans.sql import oracle_queries
from innsight.sources.tables import TABLES
from tests.conftest import data_dir

SQL = oracle_queries()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return v
    if hasattr(v, "as_tuple"):
        return round(float(v), 2)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = (tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False))
    return sorted(rows, key=lambda row: repr([round(v, 3) if isinstance(v, float) else v for v in row]))


def _same(a, b) -> bool:
    """Equal, or equal but for the order in which floats were added up."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-6)
    return a == b


def _folders():
    out = [os.path.join(data_dir(), "sf0.01")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(SQL[name]).df()
    job = getattr(R, name, None) or getattr(J, name)
    actual = job(spark, folder).toPandas()
    assert list(actual.columns) == list(expected.columns)
    found, wanted = _rows(actual), _rows(expected)
    assert len(found) == len(wanted)
    assert [pair for pair in zip(found, wanted) if not all(map(_same, *pair))] == []
