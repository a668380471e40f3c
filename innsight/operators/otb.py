"""On-the-books (OTB) views and the forward-looking reports built on them.

Hotels export OTB reports repeatedly, so one stay date appears in many files
(snapshots).  Two views resolve them to one row per hotel and stay date:

* :func:`first_received_otb` -- the line of the file received first wins (the
  deduplicated ingest view used by the budget reports);
* :func:`latest_snapshot_otb` -- the line of the latest exported file wins (the
  current view that an insert-or-update merge of each new export maintains).

Both are a single grouped aggregation taking the minimum or maximum of a
struct whose leading fields are the ordering key: partial aggregation keeps
only one candidate per key and task before the shuffle, so a stay date listed
in thousands of snapshots costs no more than one listed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight import config
from innsight.operators.clean import OTB_COLUMNS

PAYLOAD = ["weekday_label", "fit_rooms", "group_rooms", "total_rooms", "occ_pct", "adr", "revpar", "total_revenue",
           "file_id", "line_no"]


def _pick(lines: DataFrame, order_key: list[F.Column], use_max: bool, keep: list[str] | None = None) -> DataFrame:
    pick = F.max if use_max else F.min
    payload = [*PAYLOAD, *(keep or [])]
    best = F.struct(*order_key, *[F.col(c) for c in payload]).alias("best")
    picked = lines.groupBy("property_id", "stay_date").agg(pick(best).alias("best"))
    return picked.select("property_id", "stay_date", *[F.col(f"best.{c}").alias(c) for c in payload]).select(
        *OTB_COLUMNS, *(keep or [])
    )


def first_received_otb(lines: DataFrame) -> DataFrame:
    """One row per hotel and stay date: earliest received file, then file id, then line."""
    key = [F.col("received_at").alias("k1"), F.col("file_id").alias("k2"), F.col("line_no").alias("k3")]
    return _pick(lines, key, use_max=False)


def latest_snapshot_otb(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hotel and stay date: latest exported file (ties: larger id), smallest line.

    ``keep`` names further columns of the winning line to return.
    """
    key = [F.col("exported_at").alias("k1"), F.col("file_id").alias("k2"), (-F.col("line_no")).alias("k3")]
    return _pick(lines, key, use_max=True, keep=keep)


def snapshot_rows(lines: DataFrame) -> DataFrame:
    """Each OTB file on its own: one row per file and stay date (smaller line wins)."""
    key = F.struct(F.col("line_no"), *[F.col(c) for c in PAYLOAD if c not in ("file_id", "line_no")])
    picked = lines.groupBy("property_id", "file_id", "exported_at", "stay_date").agg(F.min(key).alias("best"))
    return picked.select(
        "property_id", "file_id", "exported_at", "stay_date",
        *[F.col(f"best.{c}").alias(c) for c in PAYLOAD if c != "file_id"],
    )


def future_otb(otb: DataFrame, anchors: DataFrame) -> DataFrame:
    """OTB rows on or after each hotel's reporting date (hotels with an anchor only)."""
    return (
        otb.join(anchors.select("property_id", "as_of"), "property_id", "inner")
        .filter(F.col("stay_date") >= F.col("as_of"))
        .select("property_id", "stay_date", "weekday_label", "fit_rooms", "group_rooms", "total_rooms", "occ_pct",
                "adr", "revpar", "total_revenue")
    )


def pace_series(future: DataFrame) -> DataFrame:
    """Occupancy and ADR per future stay date as exported (a level series)."""
    return future.select("property_id", "stay_date", "occ_pct", "adr")


def otb_segment_mix(future: DataFrame) -> DataFrame:
    """FIT and group rooms per future stay date, in long form."""
    return future.select(
        "property_id",
        "stay_date",
        F.expr("stack(2, 'FIT', fit_rooms, 'Group', group_rooms) as (segment, rooms)"),
    )


def yield_matrix(future: DataFrame) -> DataFrame:
    """Occupancy, ADR, revenue and weekday per future stay date."""
    return future.select("property_id", "stay_date", "occ_pct", "adr", "total_revenue", "weekday_label")


def high_occupancy_dates(future: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Future stay dates with occupancy strictly above ``threshold`` percent."""
    return future.filter(F.col("occ_pct") > F.lit(float(threshold))).select(
        "property_id", "stay_date", "occ_pct", "adr", "total_rooms", "weekday_label"
    )


def otb_consistency_check(otb: DataFrame, hotels: DataFrame) -> DataFrame:
    """OTB rows above hotel capacity, or whose segment rooms exceed the total."""
    joined = otb.join(hotels.select("property_id", "capacity"), "property_id", "left")
    flagged = joined.select(
        "property_id", "stay_date", "total_rooms", "fit_rooms", "group_rooms", "capacity",
        F.coalesce(F.col("total_rooms") > F.col("capacity"), F.lit(False)).alias("over_capacity"),
        ((F.col("fit_rooms") + F.col("group_rooms")) > F.col("total_rooms")).alias("segments_exceed_total"),
    )
    return flagged.filter(F.col("over_capacity") | F.col("segments_exceed_total"))


def revpar_by_month(otb: DataFrame, hotels: DataFrame) -> DataFrame:
    """Monthly occupancy, ADR and RevPAR per hotel from the OTB view."""
    monthly = otb.groupBy(
        "property_id", F.year("stay_date").alias("year"), F.month("stay_date").alias("month")
    ).agg(F.sum("total_revenue").alias("revenue"), F.sum("total_rooms").alias("room_nights"))
    joined = monthly.join(hotels.select("property_id", "capacity"), "property_id", "inner")
    days = F.day(F.last_day(F.make_date("year", "month", F.lit(1))))
    joined = joined.withColumn("available", (F.col("capacity").cast("long") * days).cast("long"))
    return joined.select(
        "property_id", "year", "month",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "room_nights",
        "available",
        F.when(F.col("available") != 0, F.col("room_nights") / F.col("available") * 100.0).alias("occ_pct"),
        F.when(F.col("room_nights") != 0, F.col("revenue").cast("double") / F.col("room_nights")).alias("adr"),
        F.when(F.col("available") != 0, F.col("revenue").cast("double") / F.col("available")).alias("revpar"),
    )


def _ordered_snapshots(files: DataFrame) -> DataFrame:
    """Accepted OTB files of each hotel, each with the one exported before it.

    The window runs over file-level rows (one per delivered file), not lines.
    """
    w = Window.partitionBy("property_id").orderBy("exported_at", "file_id")
    return files.select(
        "property_id", "file_id", "exported_at",
        F.lag("file_id").over(w).alias("prev_file_id"),
        F.lag("exported_at").over(w).alias("prev_exported_at"),
    )


def otb_pickup(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Change in rooms and revenue per stay date between consecutive snapshots."""
    order = _ordered_snapshots(files).filter(F.col("prev_file_id").isNotNull())
    cur = snapshots.select("file_id", "stay_date", F.col("total_rooms").alias("rooms"),
                           F.col("total_revenue").alias("revenue"))
    prev = snapshots.select(F.col("file_id").alias("prev_file_id"), "stay_date",
                            F.col("total_rooms").alias("prev_rooms"), F.col("total_revenue").alias("prev_revenue"))
    joined = order.join(cur, "file_id").join(prev, ["prev_file_id", "stay_date"])
    return joined.select(
        "property_id", "file_id", "prev_file_id", "stay_date",
        F.datediff(F.to_date("exported_at"), F.to_date("prev_exported_at")).alias("days_between"),
        "rooms", "prev_rooms",
        (F.col("rooms") - F.col("prev_rooms")).alias("pickup_rooms"),
        "revenue", "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).cast("decimal(18,2)").alias("pickup_revenue"),
    )


def stly_snapshot_of(files: DataFrame, days: int = 364) -> DataFrame:
    """For each snapshot, the hotel's latest snapshot exported ``days`` or more before it.

    An as-of lookup on file-level rows: candidates and look-ups are sorted
    together per hotel, and each look-up takes the last candidate at or before
    its threshold (a candidate at the same instant sorts first; ties by larger
    file id come last and win).
    """
    candidates = files.select("property_id", F.col("exported_at").alias("t"), F.lit(0).alias("kind"),
                              F.col("file_id").alias("cand_id"), F.lit(None).cast("long").alias("query_id"))
    lookups = files.select("property_id", (F.col("exported_at") - F.expr(f"INTERVAL {days} DAYS")).alias("t"),
                           F.lit(1).alias("kind"), F.lit(None).cast("long").alias("cand_id"),
                           F.col("file_id").alias("query_id"))
    w = (Window.partitionBy("property_id").orderBy("t", "kind", "cand_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = candidates.unionByName(lookups).withColumn("stly_file_id", F.last("cand_id", ignorenulls=True).over(w))
    return events.filter(F.col("kind") == 1).select(F.col("query_id").alias("file_id"), "stly_file_id")


def stly_otb_comparison(snapshots: DataFrame, files: DataFrame, days: int = 364) -> DataFrame:
    """Each snapshot's stay dates against last year's snapshot, 52 weeks earlier."""
    match = stly_snapshot_of(files, days)
    cur = snapshots.select("property_id", "file_id", "stay_date", F.col("total_rooms").alias("rooms"),
                           F.col("total_revenue").alias("revenue"))
    ly = snapshots.select(F.col("file_id").alias("stly_file_id"),
                          F.date_add("stay_date", days).alias("stay_date"),
                          F.col("total_rooms").alias("stly_rooms"), F.col("total_revenue").alias("stly_revenue"))
    joined = cur.join(match, "file_id", "left").join(ly, ["stly_file_id", "stay_date"], "left")
    return joined.select(
        "property_id", "file_id", "stly_file_id", "stay_date", "rooms", "stly_rooms",
        (F.col("rooms") - F.col("stly_rooms")).alias("rooms_change"),
        "revenue", "stly_revenue",
    )


def latest_pickup(pickup: DataFrame) -> DataFrame:
    """The most recent pickup of each hotel and stay date (one row per key).

    ``pickup`` carries the export time of each snapshot; a max of a struct led
    by (export time, file id) keeps one candidate per key and task before the
    shuffle, so a stay date seen in many snapshots costs one row.
    """
    best = F.max(F.struct("exported_at", "file_id", "pickup_rooms", "days_between")).alias("p")
    return pickup.groupBy("property_id", "stay_date").agg(best).select(
        "property_id", "stay_date", F.col("p.pickup_rooms").alias("recent_pickup_rooms"),
        F.col("p.days_between").alias("pickup_days"),
    )


def rate_advice(future: DataFrame, anchors: DataFrame, pickup: DataFrame) -> DataFrame:
    """Rate moves per future stay date: raise on strong demand, promote weak near dates.

    ``raise`` when on-the-books occupancy is above the high-occupancy level
    (a larger raise above the strong level, or when rooms are still being
    picked up); ``promote`` when a date within the promotion window sits at
    or below the weak level and is not picking up; otherwise ``hold``.  The
    suggested rate applies the move to the exported ADR.
    """
    df = future.join(anchors.select("property_id", "as_of"), "property_id").join(
        latest_pickup(pickup), ["property_id", "stay_date"], "left"
    )
    days_out = F.datediff("stay_date", "as_of")
    picking_up = F.coalesce(F.col("recent_pickup_rooms") > 0, F.lit(False))
    move = (
        F.when(F.col("occ_pct") > config.STRONG_RAISE_OCCUPANCY_PCT, F.lit(config.STRONG_RAISE_PCT))
        .when((F.col("occ_pct") > config.HIGH_OCCUPANCY_PCT) & picking_up, F.lit(config.STRONG_RAISE_PCT))
        .when(F.col("occ_pct") > config.HIGH_OCCUPANCY_PCT, F.lit(config.RAISE_PCT))
        .when((F.col("occ_pct") <= config.WEAK_OCCUPANCY_PCT) & (days_out <= config.PROMOTION_WINDOW_DAYS)
              & ~picking_up, F.lit(config.PROMOTION_PCT))
        .otherwise(F.lit(0.0))
    )
    advice = F.when(move > 0, F.lit("raise")).when(move < 0, F.lit("promote")).otherwise(F.lit("hold"))
    return df.select(
        "property_id", "stay_date", days_out.alias("days_out"), "occ_pct", "adr", "total_rooms",
        "recent_pickup_rooms", advice.alias("advice"), move.alias("rate_change_pct"),
        F.round(F.col("adr").cast("double") * (F.lit(1.0) + move / 100.0), 0).alias("suggested_adr"),
    )


# Days-before-arrival bands of the pickup forecast: (label, low, high), inclusive.
PICKUP_BANDS = [("0", 0, 0), ("1-7", 1, 7), ("8-14", 8, 14), ("15-30", 15, 30), ("31-60", 31, 60),
                ("61-90", 61, 90), ("91+", 91, None)]


def _band(days: F.Column) -> F.Column:
    expr = None
    for label, low, high in PICKUP_BANDS:
        cond = days >= low if high is None else days.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def usual_pickup(snapshots: DataFrame, latest: DataFrame, files: DataFrame) -> DataFrame:
    """Mean pickup still to come per hotel and days-out band, from all snapshots of nights whose final rooms are known."""
    final = latest.join(files.select("file_id", F.col("exported_at").alias("final_at")), "file_id").filter(
        F.to_date("final_at") >= F.col("stay_date")
    ).select("property_id", "stay_date", F.col("total_rooms").alias("final_rooms"))
    seen = snapshots.select(
        "property_id", "stay_date", "total_rooms",
        F.datediff("stay_date", F.to_date("exported_at")).alias("days_out"),
    ).filter(F.col("days_out") >= 0)
    return seen.join(final, ["property_id", "stay_date"]).groupBy("property_id", _band(F.col("days_out")).alias(
        "band")).agg(
        F.avg(F.col("final_rooms") - F.col("total_rooms")).alias("expected_pickup"),
        F.stddev_samp(F.col("final_rooms") - F.col("total_rooms")).alias("pickup_sd"),
        F.count(F.lit(1)).alias("samples"),
    )


def snapshot_totals(snapshots: DataFrame) -> DataFrame:
    """How many snapshots saw a stay date from each days-out band, and the sum of their rooms."""
    days_out = F.datediff("stay_date", F.to_date("exported_at"))
    return snapshots.filter(days_out >= 0).groupBy("property_id", "stay_date", _band(days_out).alias("band")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(F.col("total_rooms").cast("double")).alias("rooms"))


def usual_pickup_of_totals(totals: DataFrame, latest: DataFrame) -> DataFrame:
    """As :func:`usual_pickup`, without the spread, from :func:`snapshot_totals` and latest rows with ``exported_at``."""
    final = latest.filter(F.to_date("exported_at") >= F.col("stay_date")).select(
        "property_id", "stay_date", F.col("total_rooms").cast("double").alias("final_rooms"))
    pickup = F.sum(F.col("samples") * F.col("final_rooms") - F.col("rooms"))
    return totals.join(final, ["property_id", "stay_date"]).groupBy("property_id", "band").agg(
        (pickup / F.sum("samples")).alias("expected_pickup"), F.lit(None).cast("double").alias("pickup_sd"),
        F.sum("samples").alias("samples"))


def stay_demand_forecast(snapshots: DataFrame, latest: DataFrame, files: DataFrame, hotels: DataFrame,
                         pickup: DataFrame | None = None) -> DataFrame:
    """Forecast final rooms per future stay date by the additive pickup method.

    History: for every stay date already reported by a snapshot exported on
    or after it (its final rooms), each earlier snapshot gives the pickup
    still to come at that distance from arrival.  The mean pickup per hotel and
    days-out band is added to the rooms on the books of each future stay date
    in the hotel's latest snapshot, capped at capacity.  Everything is grouped
    by hotel and band before joining, so no per-date history is gathered.

    With ``pickup`` given, ``snapshots`` need only hold the hotels' latest ones.
    """
    curve = usual_pickup(snapshots, latest, files) if pickup is None else pickup
    last_export = files.groupBy("property_id").agg(F.max(F.struct("exported_at", "file_id")).alias("last"))
    current = snapshots.join(
        last_export.select("property_id", F.col("last.file_id").alias("file_id")), ["property_id", "file_id"]
    ).select(
        "property_id", "stay_date", F.col("total_rooms").alias("otb_rooms"),
        F.datediff("stay_date", F.to_date("exported_at")).alias("days_out"),
    ).filter(F.col("days_out") >= 0)
    out = current.withColumn("band", _band(F.col("days_out"))).join(curve, ["property_id", "band"], "left").join(
        hotels.select("property_id", "capacity"), "property_id", "left"
    )
    raw = F.col("otb_rooms") + F.coalesce(F.col("expected_pickup"), F.lit(0.0))
    capped = F.when(F.col("capacity").isNotNull(), F.least(raw, F.col("capacity").cast("double"))).otherwise(raw)
    return out.select(
        "property_id", "stay_date", "days_out", "otb_rooms",
        F.coalesce(F.col("expected_pickup"), F.lit(0.0)).alias("expected_pickup"),
        F.greatest(F.lit(0.0), capped).alias("forecast_rooms"),
        "capacity",
        F.coalesce(F.col("samples"), F.lit(0).cast("long")).alias("samples"),
        F.coalesce(F.col("pickup_sd"), F.lit(0.0)).alias("pickup_sd"),
    )


def otb_segment_pickup(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """FIT and group pickup per stay date between consecutive snapshots of a hotel."""
    order = _ordered_snapshots(files).filter(F.col("prev_file_id").isNotNull())
    cur = snapshots.select("file_id", "stay_date", "fit_rooms", "group_rooms")
    prev = snapshots.select(F.col("file_id").alias("prev_file_id"), "stay_date",
                            F.col("fit_rooms").alias("prev_fit_rooms"), F.col("group_rooms").alias("prev_group_rooms"))
    joined = order.join(cur, "file_id").join(prev, ["prev_file_id", "stay_date"])
    return joined.select(
        "property_id", "file_id", "prev_file_id", "stay_date",
        F.datediff(F.to_date("exported_at"), F.to_date("prev_exported_at")).alias("days_between"),
        "fit_rooms", "prev_fit_rooms", (F.col("fit_rooms") - F.col("prev_fit_rooms")).alias("fit_pickup"),
        "group_rooms", "prev_group_rooms", (F.col("group_rooms") - F.col("prev_group_rooms")).alias("group_pickup"),
    )
