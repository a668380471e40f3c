"""Reference SQL of reports whose result plain SQL can state.

Each report has its own ``.sql`` file in ``innsight/operators/sql``; all of them
continue the shared ``bookings_base.sql`` common-table expressions (audited
files, cleaned and enriched bookings, anchors, period bounds and tagged
bookings).  They are written for DuckDB over views named like the tables and
serve as an independent statement of each report in the test suite.
"""

from __future__ import annotations

from importlib import resources

BASE = "bookings_base"


def _read(name: str) -> str:
    return resources.files("innsight.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Report name -> full DuckDB statement."""
    folder = resources.files("innsight.operators").joinpath("sql")
    base = _read(BASE).rstrip()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if not entry.name.endswith(".sql") or entry.name == f"{BASE}.sql":
            continue
        body = entry.read_text(encoding="utf-8").strip()
        out[entry.name[:-4]] = f"{base}\n{body}\n"
    return out
