"""Reading the portfolio's export tables.

A data folder holds one Parquet dataset per table:

* ``hotels``          -- hotel master data (capacity per night).
* ``budget_targets``  -- monthly budget per hotel (no year).
* ``budget_edits``    -- manual revenue / room-night overrides of the budget.
* ``export_files``    -- one row per delivered PMS export file.
* ``booking_lines``   -- data lines of production exports, cells as text.
* ``otb_lines``       -- data lines of OTB exports, cells as text by position.
* ``raw_files``       -- delivered files as the bytes that landed (optional).

Only the columns a job selects are read (Parquet column pruning), and filters
on these tables reach the scan as pushed filters.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

TABLES = ("hotels", "budget_targets", "budget_edits", "export_files", "booking_lines", "otb_lines")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``name.parquet``, else ``name``)."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if re.match(r"^[A-Za-z][\w+.-]*:", folder) or os.path.exists(candidate):
        return candidate
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Portfolio:
    """The input tables of one data folder, read lazily.

    ``Portfolio(spark, folder).booking_lines`` is a plain DataFrame; nothing is
    read until an action runs, and each job touches only what it needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def hotels(self) -> DataFrame:
        return self.table("hotels")

    @property
    def budget_targets(self) -> DataFrame:
        return self.table("budget_targets")

    @property
    def budget_edits(self) -> DataFrame:
        return self.table("budget_edits")

    @property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def booking_lines(self) -> DataFrame:
        return self.table("booking_lines")

    @property
    def otb_lines(self) -> DataFrame:
        return self.table("otb_lines")

    @property
    def raw_files(self) -> DataFrame:
        return self.table("raw_files")
