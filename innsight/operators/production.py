"""Production reports: bookings by the date they were made, per reporting period.

Every report here starts from enriched bookings tagged with their reporting
periods (:func:`innsight.operators.periods.tag_periods`) and groups by
``property_id`` and ``grain``, so one pass covers all hotels and all three
grains.  Aggregations are partial (map-side) before their shuffle, so a hotel
or sales channel holding a large share of the rows costs no single task more
than its share.  Reports that must list every hotel and grain, even without
bookings, left-join their figures onto a small per-hotel spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight import config
from innsight.functions.metrics import change_pct, ratio, ratio_or_zero
from innsight.functions.text import contains_any, upper_text
from innsight.operators.periods import grain_spine, period_bounds, tag_current_and_last_year, tag_periods

SEGMENTS = ["FIT", "Group"]


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def _money_sum(c: str) -> F.Column:
    return F.sum(F.col(c).cast("decimal(18,2)"))


def kpi_summary(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Bookings, revenues, room nights and ADR per hotel, grain and period.

    Every period of every hotel is listed; an empty period gives zeros.
    """
    sums = (
        tag_periods(bookings, anchors)
        .groupBy("property_id", "grain", "period")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            _money_sum("gross_revenue").alias("gross_revenue"),
            _money_sum("room_revenue").alias("room_revenue"),
            F.sum("room_nights").alias("room_nights"),
        )
    )
    spine = period_bounds(anchors).select("property_id", "grain", "period")
    out = spine.join(sums, ["property_id", "grain", "period"], "left")
    return out.select(
        "property_id",
        "grain",
        "period",
        F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"),
        F.coalesce("gross_revenue", _zero_money()).alias("gross_revenue"),
        F.coalesce("room_revenue", _zero_money()).alias("room_revenue"),
        F.coalesce("room_nights", F.lit(0).cast("long")).alias("room_nights"),
    ).withColumn("adr", ratio_or_zero(F.col("room_revenue"), F.col("room_nights")))


def _cur_prev_sums(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Current and previous sums side by side, in one grouped pass."""
    aggs = []
    for period, prefix in (("current", "cur"), ("previous", "prev")):
        in_period = F.col("period") == period
        aggs += [
            F.sum(F.when(in_period, F.col("gross_revenue"))).alias(f"{prefix}_gross_revenue"),
            F.sum(F.when(in_period, F.col("room_revenue"))).alias(f"{prefix}_room_revenue"),
            F.sum(F.when(in_period, F.col("room_nights"))).alias(f"{prefix}_room_nights"),
        ]
    return tagged.groupBy(*keys).agg(*aggs)


def _comparison_columns(keys: list[str]) -> list[F.Column]:
    cols = [F.col(k) for k in keys]
    for prefix in ("cur", "prev"):
        cols += [
            F.coalesce(f"{prefix}_gross_revenue", _zero_money()).cast("decimal(28,2)").alias(f"{prefix}_gross_revenue"),
            F.coalesce(f"{prefix}_room_revenue", _zero_money()).cast("decimal(28,2)").alias(f"{prefix}_room_revenue"),
            F.coalesce(f"{prefix}_room_nights", F.lit(0).cast("long")).alias(f"{prefix}_room_nights"),
        ]
    return cols


def _with_changes(df: DataFrame, keys: list[str]) -> DataFrame:
    df = df.select(*_comparison_columns(keys))
    df = df.withColumn("cur_adr", ratio_or_zero(F.col("cur_room_revenue"), F.col("cur_room_nights")))
    df = df.withColumn("prev_adr", ratio_or_zero(F.col("prev_room_revenue"), F.col("prev_room_nights")))
    return df.select(
        *keys,
        "cur_gross_revenue",
        "prev_gross_revenue",
        change_pct(F.col("cur_gross_revenue"), F.col("prev_gross_revenue")).alias("gross_revenue_change_pct"),
        "cur_room_revenue",
        "prev_room_revenue",
        change_pct(F.col("cur_room_revenue"), F.col("prev_room_revenue")).alias("room_revenue_change_pct"),
        "cur_room_nights",
        "prev_room_nights",
        (F.col("cur_room_nights") - F.col("prev_room_nights")).alias("room_nights_change"),
        "cur_adr",
        "prev_adr",
        change_pct(F.col("cur_adr"), F.col("prev_adr")).alias("adr_change_pct"),
    )


def period_comparison(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Current versus previous period per hotel and grain, with changes."""
    keys = ["property_id", "grain"]
    sums = _cur_prev_sums(tag_periods(bookings, anchors), keys)
    spine = grain_spine(anchors).select(*keys)
    return _with_changes(spine.join(sums, keys, "left"), keys)


def segment_comparison(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """The period comparison for FIT and for Group; both segments always listed."""
    keys = ["property_id", "grain", "market_segment"]
    sums = _cur_prev_sums(tag_periods(bookings, anchors), keys)
    spine = grain_spine(anchors).select(
        "property_id", "grain", F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("market_segment")
    )
    return _with_changes(spine.join(sums, keys, "left"), keys)


def portfolio_period_rollup(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Portfolio totals per grain and segment (FIT, Group, all).

    Each hotel contributes the sums of its own periods; ADR comes from the
    pooled sums.  One grouping-sets aggregation yields the segment rows and the
    'all' rows together.
    """
    seg = segment_comparison(bookings, anchors)
    sum_cols = ["cur_gross_revenue", "prev_gross_revenue", "cur_room_revenue", "prev_room_revenue",
                "cur_room_nights", "prev_room_nights"]
    pooled = seg.rollup("grain", "market_segment").agg(
        *[F.sum(c).alias(c) for c in sum_cols], F.grouping("market_segment").alias("_all")
    ).filter(F.col("grain").isNotNull())
    pooled = pooled.withColumn(
        "segment", F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("market_segment"))
    )
    pooled = pooled.withColumn("cur_adr", ratio_or_zero(F.col("cur_room_revenue"), F.col("cur_room_nights")))
    pooled = pooled.withColumn("prev_adr", ratio_or_zero(F.col("prev_room_revenue"), F.col("prev_room_nights")))
    return pooled.select(
        "grain",
        "segment",
        F.col("cur_gross_revenue").cast("decimal(28,2)").alias("cur_gross_revenue"),
        F.col("prev_gross_revenue").cast("decimal(28,2)").alias("prev_gross_revenue"),
        F.col("cur_room_revenue").cast("decimal(28,2)").alias("cur_room_revenue"),
        F.col("prev_room_revenue").cast("decimal(28,2)").alias("prev_room_revenue"),
        change_pct(F.col("cur_room_revenue"), F.col("prev_room_revenue")).alias("room_revenue_change_pct"),
        "cur_room_nights",
        "prev_room_nights",
        (F.col("cur_room_nights") - F.col("prev_room_nights")).alias("room_nights_change"),
        "cur_adr",
        "prev_adr",
        change_pct(F.col("cur_adr"), F.col("prev_adr")).alias("adr_change_pct"),
    )


def current_bookings(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Bookings of current periods, one row per grain they fall in."""
    return tag_periods(bookings, anchors, current_only=True)


def breakfast_share(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Share of current-period booking lines with breakfast: all, FIT and Group."""
    keys = ["property_id", "grain"]
    cur = current_bookings(bookings, anchors)
    is_fit = F.col("market_segment") == "FIT"
    is_group = F.col("market_segment") == "Group"
    bf = F.col("has_breakfast")
    counts = cur.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("all_n"),
        F.count_if(bf).alias("all_bf"),
        F.count_if(is_fit).alias("fit_n"),
        F.count_if(is_fit & bf).alias("fit_bf"),
        F.count_if(is_group).alias("group_n"),
        F.count_if(is_group & bf).alias("group_bf"),
    )
    spine = grain_spine(anchors).select(*keys)
    wide = spine.join(counts, keys, "left")
    long = wide.select(
        *keys,
        F.expr(
            "stack(3, 'all', all_n, all_bf, 'FIT', fit_n, fit_bf, 'Group', group_n, group_bf)"
            " as (scope, bookings, with_breakfast)"
        ),
    )
    long = long.select(
        *keys,
        "scope",
        F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"),
        F.coalesce("with_breakfast", F.lit(0).cast("long")).alias("with_breakfast"),
    )
    return long.withColumn("share_pct", ratio_or_zero(F.col("with_breakfast"), F.col("bookings"), 100.0))


def fit_current(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    return current_bookings(bookings, anchors).filter(F.col("market_segment") == "FIT")


def fit_behavior(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Unweighted mean lead time and stay of current-period FIT bookings."""
    return fit_current(bookings, anchors).groupBy("property_id", "grain").agg(
        F.count(F.lit(1)).alias("fit_bookings"),
        F.avg("lead_time").alias("avg_lead_time"),
        F.avg("los").alias("avg_los"),
    )


def _country_counts(fit: DataFrame) -> DataFrame:
    return fit.filter(F.col("country").isNotNull()).groupBy("property_id", "grain", "country").agg(
        F.count(F.lit(1)).alias("rows")
    )


def fit_top_country(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Most frequent FIT nationality; ties go to the smallest value."""
    keys = ["property_id", "grain"]
    fit = fit_current(bookings, anchors)
    present = fit.select(*keys).distinct()
    best = _country_counts(fit).groupBy(*keys).agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("country"))).alias("best")
    )
    out = present.join(best, keys, "left")
    return out.select(
        *keys,
        F.col("best.country").alias("top_country"),
        F.coalesce(-F.col("best.neg_rows"), F.lit(0).cast("long")).alias("rows"),
    )


def fit_country_mix(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """FIT rows and share per nationality; shares of a hotel and grain sum to 100."""
    counts = _country_counts(fit_current(bookings, anchors))
    total = F.sum("rows").over(Window.partitionBy("property_id", "grain"))
    return counts.withColumn("share_pct", ratio(F.col("rows"), total, 100.0))


def pure_fit_filter(df: DataFrame) -> DataFrame:
    """FIT rows whose account is not a MICE or group account (null passes)."""
    is_mice = contains_any(upper_text("account"), [k.upper() for k in config.MICE_ACCOUNT_KEYWORDS])
    return df.filter(~F.coalesce(is_mice, F.lit(False)))


def pure_fit_bookings(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Current-period FIT bookings of non-MICE accounts, one row per grain."""
    return pure_fit_filter(fit_current(bookings, anchors)).select(
        "property_id", "grain", "file_id", "line_no", "account", "country", "room_nights", "room_revenue",
        "los", "lead_time",
    )


def account_stats(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per pure-FIT account: rows, room nights, revenue, mean stay and lead, net ADR."""
    pure = pure_fit_bookings(bookings, anchors).filter(F.col("account").isNotNull())
    stats = pure.groupBy("property_id", "grain", "account").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("room_nights").alias("room_nights"),
        _money_sum("room_revenue").alias("room_revenue"),
        F.avg("los").alias("avg_los"),
        F.avg("lead_time").alias("avg_lead_time"),
    )
    return stats.withColumn("net_adr", ratio(F.col("room_revenue"), F.col("room_nights")))


def rank_accounts(stats: DataFrame, metric: str, k: int) -> DataFrame:
    """Rank accounts per hotel and grain by ``metric`` desc (nulls last), then name."""
    w = Window.partitionBy("property_id", "grain").orderBy(F.col(metric).desc_nulls_last(), F.col("account").asc())
    return stats.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_accounts(bookings: DataFrame, anchors: DataFrame, metric: str, k: int = config.TOP_ACCOUNTS) -> DataFrame:
    """The ``k`` pure-FIT accounts ranked by ``metric``, per hotel and grain."""
    return rank_accounts(account_stats(bookings, anchors), metric, k)


def top_accounts_by_rn(bookings: DataFrame, anchors: DataFrame, k: int = config.TOP_ACCOUNTS) -> DataFrame:
    return top_accounts(bookings, anchors, "room_nights", k).select(
        "property_id", "grain", "rank", "account", "room_nights", "net_adr"
    )


def top_accounts_by_adr(bookings: DataFrame, anchors: DataFrame, k: int = config.TOP_ACCOUNTS) -> DataFrame:
    return top_accounts(bookings, anchors, "net_adr", k).select(
        "property_id", "grain", "rank", "account", "net_adr", "room_nights"
    )


def top_accounts_by_los(bookings: DataFrame, anchors: DataFrame, k: int = config.TOP_ACCOUNTS) -> DataFrame:
    return top_accounts(bookings, anchors, "avg_los", k).select("property_id", "grain", "rank", "account", "avg_los")


def top_accounts_by_lead_time(bookings: DataFrame, anchors: DataFrame, k: int = config.TOP_ACCOUNTS) -> DataFrame:
    return top_accounts(bookings, anchors, "avg_lead_time", k).select(
        "property_id", "grain", "rank", "account", "avg_lead_time"
    )


DIGEST_TYPE = "array<struct<rank:int,account:string,room_nights:bigint,net_adr:double>>"


def top_account_digest(bookings: DataFrame, anchors: DataFrame, k: int = config.DIGEST_ACCOUNTS) -> DataFrame:
    """Up to ``k`` top accounts by room nights as a list, per hotel and grain.

    The list holds at most ``k`` entries per group, so collecting it is bounded.
    """
    keys = ["property_id", "grain"]
    w = Window.partitionBy(*keys).orderBy(F.col("room_nights").desc_nulls_last(), F.col("account").asc())
    ranked = account_stats(bookings, anchors).withColumn("rank", F.row_number().over(w).cast("int"))
    entry = F.struct("rank", "account", "room_nights", "net_adr")
    digest = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sort_array(F.collect_list(F.when(F.col("rank") <= k, entry))).alias("top_accounts"),
    )
    spine = grain_spine(anchors).select(*keys)
    out = spine.join(digest, keys, "left")
    return out.select(
        *keys,
        F.coalesce("n_accounts", F.lit(0).cast("long")).alias("n_accounts"),
        F.coalesce("top_accounts", F.array().cast(DIGEST_TYPE)).cast(DIGEST_TYPE).alias("top_accounts"),
    )


def ota_country_mix(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """FIT bookings on OTA accounts counted by account and nationality."""
    is_ota = F.coalesce(contains_any(upper_text("account"), config.OTA_COUNTRY_KEYWORDS), F.lit(False))
    return (
        fit_current(bookings, anchors)
        .filter(is_ota & F.col("country").isNotNull())
        .groupBy("property_id", "grain", "account", "country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def normalized_account(c: F.Column) -> F.Column:
    """Lower-cased with ASCII spaces removed (tabs and U+3000 stay)."""
    return F.replace(F.lower(c), F.lit(" "), F.lit(""))


def target_account_bookings(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Current-period bookings of any segment on one of the listed channels."""
    names = sorted({n.lower().replace(" ", "") for n in config.TARGET_ACCOUNTS})
    return (
        current_bookings(bookings, anchors)
        .filter(normalized_account(F.col("account")).isin(names))
        .select("property_id", "grain", "file_id", "line_no", "account", "market_segment", "has_breakfast",
                "room_nights")
    )


def account_breakfast_rate(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Breakfast take-up per listed channel (account as written)."""
    counts = target_account_bookings(bookings, anchors).groupBy("property_id", "grain", "account").agg(
        F.count_if(F.col("has_breakfast")).alias("with_breakfast"),
        F.count_if(~F.col("has_breakfast")).alias("without_breakfast"),
    )
    return counts.withColumn(
        "rate_pct",
        ratio_or_zero(F.col("with_breakfast"), F.col("with_breakfast") + F.col("without_breakfast"), 100.0),
    )


def demand_matrix(bookings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Room nights, revenue and net ADR by arrival date of current bookings."""
    sums = (
        current_bookings(bookings, anchors)
        .filter(F.col("arrival_on").isNotNull())
        .groupBy("property_id", "grain", "arrival_on")
        .agg(F.sum("room_nights").alias("room_nights"), _money_sum("room_revenue").alias("room_revenue"))
    )
    return sums.withColumn("net_adr", ratio(F.col("room_revenue"), F.col("room_nights")))


def production_stly_comparison(bookings: DataFrame, anchors: DataFrame, days: int = 364) -> DataFrame:
    """Each current period against the same dates a year earlier, per hotel, grain and segment.

    Segments are 'FIT', 'Group' and 'all'; every hotel, grain and segment is
    listed, with zeros where a window has no bookings.
    """
    tagged = tag_current_and_last_year(bookings, anchors, days).withColumn(
        "segment", F.explode(F.array(F.col("market_segment"), F.lit("all")))
    )
    keys = ["property_id", "grain", "segment"]
    aggs = []
    for period, prefix in (("current", "cur"), ("last_year", "stly")):
        inside = F.col("period") == period
        aggs += [
            F.sum(F.when(inside, F.col("room_revenue"))).alias(f"{prefix}_room_revenue"),
            F.sum(F.when(inside, F.col("room_nights"))).alias(f"{prefix}_room_nights"),
        ]
    sums = tagged.groupBy(*keys).agg(*aggs)
    spine = grain_spine(anchors).select(
        "property_id", "grain", F.explode(F.array(*[F.lit(s) for s in [*SEGMENTS, "all"]])).alias("segment")
    )
    out = spine.join(sums, keys, "left").select(
        *keys,
        *[F.coalesce(f"{p}_room_revenue", _zero_money()).cast("decimal(28,2)").alias(f"{p}_room_revenue")
          for p in ("cur", "stly")],
        *[F.coalesce(f"{p}_room_nights", F.lit(0).cast("long")).alias(f"{p}_room_nights") for p in ("cur", "stly")],
    )
    out = out.withColumn("cur_adr", ratio_or_zero(F.col("cur_room_revenue"), F.col("cur_room_nights")))
    out = out.withColumn("stly_adr", ratio_or_zero(F.col("stly_room_revenue"), F.col("stly_room_nights")))
    return out.select(
        *keys, "cur_room_revenue", "stly_room_revenue",
        change_pct(F.col("cur_room_revenue"), F.col("stly_room_revenue")).alias("room_revenue_change_pct"),
        "cur_room_nights", "stly_room_nights",
        (F.col("cur_room_nights") - F.col("stly_room_nights")).alias("room_nights_change"),
        "cur_adr", "stly_adr", change_pct(F.col("cur_adr"), F.col("stly_adr")).alias("adr_change_pct"),
    )
