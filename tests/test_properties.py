"""Reports without a fixed answer, checked against brute force or exact replays."""

from __future__ import annotations

import bisect
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from innsight.operators import briefs
from innsight.operators.clean import clean_otb_lines
from innsight.operators.otb import latest_snapshot_otb
from innsight.plans import ingest as I
from innsight.plans import reports as R
from innsight.sources.tables import Portfolio
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def _rank_ok(values: list[float], q: float, got: float, n: int) -> bool:
    """The returned value sits within 0.01 n of rank q n (ties in its favour)."""
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_adr_quantiles_within_rank_error(spark, folder):
    b = R.enrich_bookings(spark, folder).filter(F.col("booked_on").isNotNull() & (F.col("room_nights") > 0))
    rates = b.select("property_id", F.year("booked_on").alias("year"), F.month("booked_on").alias("month"),
                     (F.col("room_revenue").cast("double") / F.col("room_nights")).alias("rate")).toPandas()
    groups = {k: sorted(g["rate"]) for k, g in rates.groupby(["property_id", "year", "month"])}
    out = R.approx_adr_quantiles(spark, folder).toPandas()
    assert len(out) == len(groups)
    for r in out.itertuples():
        vals = groups[(r.property_id, r.year, r.month)]
        assert r.n == len(vals)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, q, got, len(vals))


def test_lead_time_quantiles_within_rank_error(spark, folder):
    b = R.enrich_bookings(spark, folder).select("property_id", "market_segment", "lead_time").toPandas()
    groups = {k: sorted(g["lead_time"]) for k, g in b.groupby(["property_id", "market_segment"])}
    for r in R.approx_lead_time_quantiles(spark, folder).toPandas().itertuples():
        vals = groups[(r.property_id, r.market_segment)]
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50, len(vals)) and _rank_ok(vals, 0.9, r.p90, len(vals))


def test_heavy_hitters_against_exact_volumes(spark, folder):
    b = R.enrich_bookings(spark, folder).filter(F.col("account").isNotNull()).select(
        "account", "room_nights").toPandas()
    exact = b.groupby("account")["room_nights"].sum()
    total = exact.sum()
    out = R.approx_channel_heavy_hitters(spark, folder).toPandas().set_index("account")
    must = set(exact[exact >= 0.01 * total].index)
    never = set(exact[exact < 0.005 * total].index)
    assert must <= set(out.index) and not (never & set(out.index))
    for account, row in out.iterrows():
        assert abs(row["room_nights_est"] - exact[account]) <= 0.001 * total


def test_upsert_one_file_at_a_time_equals_all_at_once(spark, folder, scratch_dir):
    p = Portfolio(spark, folder)
    lines = clean_otb_lines(p.export_files, p.otb_lines)
    files = [r["file_id"] for r in lines.select("file_id").distinct().orderBy(F.rand(7)).collect()]
    all_at_once = latest_snapshot_otb(lines)
    table = None
    # Land files in a shuffled order, in a few merge steps.
    chunks = [files[i::4] for i in range(4)]
    for k, chunk in enumerate(chunks):
        step = lines.filter(F.col("file_id").isin(chunk))
        merged = I.merge_otb(table, step)
        path = os.path.join(scratch_dir, f"otb_{k}")
        merged.write.parquet(path)
        table = spark.read.parquet(path)
    table = table.drop("exported_at")
    assert table.exceptAll(all_at_once).count() == 0 and all_at_once.exceptAll(table).count() == 0


def test_redeliveries_equal_sequential_replacement(spark, folder):
    p = Portfolio(spark, folder)
    files = p.export_files.filter(F.col("kind") == "production").select(
        "file_id", "property_id", "file_name", "received_at").toPandas()
    bookings = R.enrich_bookings(spark, folder).toPandas()
    # Replay deliveries in arrival order, each replacing the rows of its name.
    table = pd.DataFrame(columns=bookings.columns)
    for f in files.sort_values(["received_at", "file_id"]).itertuples():
        same_name = files[(files.property_id == f.property_id) & (files.file_name == f.file_name)].file_id
        rows = bookings[bookings.file_id == f.file_id]
        if len(rows) == 0 and f.file_id not in set(bookings.file_id):
            accepted = f.file_id in set(R.export_file_audit(spark, folder).filter("accepted").toPandas().file_id)
            if not accepted:
                continue
        table = pd.concat([table[~table.file_id.isin(same_name)], rows])
    got = I.merge_booking_redeliveries(p.export_files, p.booking_lines).toPandas()
    key = ["file_id", "line_no"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, table[key].values.tolist()))


def test_generate_reports_records_failures(spark):
    # Briefs made up for the test; the empty one makes the writer fail.
    prod = spark.createDataFrame([(1, "daily", "a; b"), (2, "weekly", "")],
                                 "property_id long, grain string, brief string")
    outlook = spark.createDataFrame([(3, "c")], "property_id long, brief string")
    out = {r["property_id"]: r for r in briefs.generate_reports(prod, outlook, "Write:\n\n").collect()}
    assert out[1]["error"] is None and "- a" in out[1]["report"]
    assert out[2]["report"] is None and "no facts" in out[2]["error"]
    assert out[3]["kind"] == "outlook" and out[3]["grain"] is None and out[3]["prompt"].startswith("Write:")


def test_shares_and_partitions(spark, folder):
    mix = R.fit_country_mix(spark, folder).groupBy("property_id", "grain").agg(F.sum("share_pct").alias("s"))
    assert all(abs(r["s"] - 100.0) < 1e-6 for r in mix.collect())
    stays = R.stay_nights_from_bookings(spark, folder).agg(F.sum("rooms")).first()[0]
    b = R.enrich_bookings(spark, folder).filter(F.col("arrival_on").isNotNull() & (F.col("los") >= 1))
    assert stays == b.agg(F.sum(F.col("rooms") * F.col("los"))).first()[0]
    gaps = R.budget_shortfall(spark, folder).collect()
    assert all((r["rn_gap"] is None or r["rn_gap"] >= 0) for r in gaps)


def test_stay_forecast_beats_books_on_held_out_snapshots(spark, folder):
    from innsight.operators import otb as O
    from innsight.sources.exports import accepted_files

    p = Portfolio(spark, folder)
    lines = clean_otb_lines(p.export_files, p.otb_lines)
    files = accepted_files(p.export_files, "otb")
    stamps = sorted(r[0] for r in files.select(F.unix_timestamp("exported_at")).collect())
    cutoff = stamps[int(len(stamps) * 0.7)]
    # Train on snapshots exported up to the cut; later snapshots are held out.
    train_files = files.filter(F.unix_timestamp("exported_at") <= cutoff)
    train_lines = lines.filter(F.unix_timestamp("exported_at") <= cutoff)
    snaps = O.snapshot_rows(train_lines)
    forecast = O.stay_demand_forecast(snaps, latest_snapshot_otb(train_lines), train_files, p.hotels)
    # Truth: final rooms reported by a snapshot exported on or after the stay date.
    final = latest_snapshot_otb(lines).join(files.select("file_id", "exported_at"), "file_id").filter(
        F.to_date("exported_at") >= F.col("stay_date")).select("property_id", "stay_date", F.col("total_rooms").alias("final"))
    joined = forecast.join(final, ["property_id", "stay_date"]).filter(F.col("days_out") > 0).toPandas()
    assert len(joined) > 50
    err_forecast = (joined["forecast_rooms"] - joined["final"]).abs().mean()
    err_books = (joined["otb_rooms"] - joined["final"]).abs().mean()
    assert err_forecast < err_books
