"""Fact rows and text briefs for written reports, and batch report generation.

A brief is one row of facts per hotel (and grain) plus a readable sentence
carrying them; a missing fact reads "n/a", never as a number.  Report text is
produced from each brief by a caller-supplied function applied on the
executors with ``mapInPandas``; a failing call becomes an ``error`` value on
its row and never stops the job.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.operators.periods import grain_spine

# Functions of this module run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _na() -> F.Column:
    return F.lit("n/a")


def _num(c: F.Column, decimals: int = 0) -> F.Column:
    return F.coalesce(F.format_number(c.cast("double"), decimals), _na())


def _pct(c: F.Column, layout: str = "%+.1f%%") -> F.Column:
    # format_string writes a null as text, so nulls are told apart first.
    return F.when(c.isNotNull(), F.format_string(layout, c.cast("double"))).otherwise(_na())


def production_brief(kpis: DataFrame, comparison: DataFrame, breakfast: DataFrame, digest: DataFrame,
                     anchors: DataFrame) -> DataFrame:
    """One fact row per hotel and grain, with a readable brief."""
    keys = ["property_id", "grain"]
    cur = kpis.filter(F.col("period") == "current").select(*keys, "room_revenue", "room_nights", "adr")
    chg = comparison.select(*keys, "room_revenue_change_pct", "adr_change_pct")
    bf = breakfast.filter(F.col("scope") == "FIT").select(*keys, F.col("share_pct").alias("fit_breakfast_pct"))
    spine = grain_spine(anchors).select(*keys, F.month("as_of").cast("int").alias("month"))
    df = spine.join(cur, keys, "left").join(chg, keys, "left").join(bf, keys, "left").join(
        digest.select(*keys, "top_accounts"), keys, "left"
    )
    accounts = F.array_join(
        F.transform("top_accounts", lambda e: F.concat(e["account"], F.lit(" ("), _num(e["room_nights"]),
                                                       F.lit(" RN)"))),
        ", ",
    )
    brief = F.concat_ws(
        "; ",
        F.concat(F.lit("Hotel "), F.col("property_id").cast("string"), F.lit(", "), F.col("grain"),
                 F.lit(" production, month "), F.col("month").cast("string")),
        F.concat(F.lit("room revenue "), _num(F.col("room_revenue")), F.lit(" ("),
                 _pct(F.col("room_revenue_change_pct")), F.lit(" vs previous)")),
        F.concat(F.lit("room nights "), _num(F.col("room_nights"))),
        F.concat(F.lit("ADR "), _num(F.col("adr")), F.lit(" ("), _pct(F.col("adr_change_pct")),
                 F.lit(" vs previous)")),
        F.concat(F.lit("FIT breakfast share "), _pct(F.col("fit_breakfast_pct"), "%.1f%%")),
        F.concat(F.lit("top accounts: "),
                 F.when(F.size("top_accounts") > 0, accounts).otherwise(F.lit("none"))),
    )
    return df.select(
        *keys, "month", "room_revenue", "room_nights", "adr", "room_revenue_change_pct", "adr_change_pct",
        "fit_breakfast_pct", "top_accounts", brief.alias("brief"),
    )


def outlook_brief(anchors: DataFrame, attainment: DataFrame, shortfall: DataFrame, status: DataFrame) -> DataFrame:
    """One fact row per hotel on its reporting month's budget position."""
    df = (
        anchors.select("property_id", "as_of", F.month("as_of").cast("int").alias("month"))
        .join(attainment.select("property_id", "revenue_pct"), "property_id", "left")
        .join(shortfall.select("property_id", "days_left", "rn_per_day", "required_adr"), "property_id", "left")
        .join(status.select("property_id", "status"), "property_id", "left")
    )
    brief = F.concat_ws(
        "; ",
        F.concat(F.lit("Hotel "), F.col("property_id").cast("string"), F.lit(", outlook for "),
                 F.date_format("as_of", "MMMM yyyy")),
        F.concat(F.lit("revenue attainment "), _pct(F.col("revenue_pct"), "%.1f%%")),
        F.concat(F.lit("days left "), F.coalesce(F.col("days_left").cast("string"), _na())),
        F.concat(F.lit("rooms needed per day "), _num(F.col("rn_per_day"), 1)),
        F.concat(F.lit("required ADR "), _num(F.col("required_adr"))),
        F.concat(F.lit("status "), F.coalesce(F.col("status"), _na())),
    )
    return df.select("property_id", "month", "revenue_pct", "days_left", "rn_per_day", "required_adr", "status",
                     brief.alias("brief"))


REPORT_SCHEMA = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("grain", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("report", T.StringType()),
    T.StructField("error", T.StringType()),
])


REPORT_INSTRUCTION = (
    "You are a hotel revenue manager. Write a short morning report from these facts, "
    "with one recommendation.\n\n"
)


def plain_report(prompt: str) -> str:
    """A template report writer: the brief's facts as a bulleted list.

    Stands in for a language-model call in scheduled runs; raises on a prompt
    without facts so that the failure path is exercised like a real service.
    """
    _, _, brief = prompt.partition("\n\n")
    facts = [part.strip() for part in brief.split(";") if part.strip()]
    if not facts:
        raise ValueError("brief has no facts")
    return "\n".join(["Revenue report", *[f"- {f}" for f in facts]])


def generate_reports(production: DataFrame, outlook: DataFrame, instruction: str = REPORT_INSTRUCTION,
                     text_fn: Callable[[str], str] = plain_report, parallel_calls: int = 16) -> DataFrame:
    """Map every brief to report text with ``text_fn``, once per row.

    ``prompt`` is the instruction followed by the brief.  ``text_fn`` runs on
    the executors in up to ``parallel_calls`` tasks, one call per row; its failures
    are caught per row.
    """
    prompts = production.select(
        "property_id", F.lit("production").alias("kind"), "grain", "brief"
    ).unionByName(
        outlook.select("property_id", F.lit("outlook").alias("kind"), F.lit(None).cast("string").alias("grain"),
                       "brief")
    ).select("property_id", "kind", "grain",
             F.concat(F.lit(instruction), F.coalesce(F.col("brief"), F.lit(""))).alias("prompt"))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reports, errors = [], []
            for prompt in batch["prompt"]:
                try:
                    reports.append(text_fn(prompt))
                    errors.append(None)
                except Exception as exc:
                    reports.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield batch.assign(report=reports, error=errors)[[f.name for f in REPORT_SCHEMA.fields]]

    return prompts.repartition(parallel_calls).mapInPandas(apply, REPORT_SCHEMA)
