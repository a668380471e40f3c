"""Report jobs: each takes a session and a data folder and returns a DataFrame.

These are the entry points a scheduler calls.  Each job reads the raw export
tables of the folder, derives the cleaned views it needs, and returns the
report lazily; the caller decides whether to show, write or count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight import config
from innsight.operators import accounts as S
from innsight.operators import approx as Q
from innsight.operators import budget as B
from innsight.operators import coverage as C
from innsight.operators import demand as D
from innsight.operators import forecast as F_
from innsight.operators import history as H
from innsight.operators import nights as N
from innsight.operators import otb as O
from innsight.operators import pricing as P
from innsight.operators import production as A
from innsight.operators import seasons as Y
from innsight.operators.clean import coercion_audit as _coercion_audit
from innsight.operators.clean import clean_booking_lines as _clean_booking_lines
from innsight.operators.clean import clean_otb_lines, drop_total_rows, lines_of_accepted_files
from innsight.operators.periods import period_bounds as _period_bounds
from innsight.plans.inputs import anchors_of, bookings_of, final_nights_of, otb_latest_of, otb_of, portfolio
from innsight.sources.deliveries import workbook_records
from innsight.sources.exports import AUDIT_COLUMNS, accepted_files
from innsight.sources.exports import export_file_audit as _export_file_audit
from innsight.sources.exports import resolve_export_headers as _resolve_export_headers


def _ba(spark: SparkSession, folder: str):
    b = bookings_of(portfolio(spark, folder))
    return b, anchors_of(b)


# ---- files and cleaning -------------------------------------------------------

def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected, with one reason, for every delivered export file."""
    return _export_file_audit(portfolio(spark, folder).export_files).select(*AUDIT_COLUMNS)


def resolve_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each production file's header pieces mapped to column names by position."""
    return _resolve_export_headers(portfolio(spark, folder).export_files)


def clean_booking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, active booking lines of accepted production files (no guest names)."""
    p = portfolio(spark, folder)
    return _clean_booking_lines(p.export_files, p.booking_lines)


def enrich_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bookings with room nights, lead time and breakfast, segment and OTA flags."""
    return bookings_of(portfolio(spark, folder))


def coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted file and typed column: kept lines, missing cells and cells that failed to parse."""
    p = portfolio(spark, folder)
    return _coercion_audit(p.export_files, p.booking_lines)


# ---- periods and production ---------------------------------------------------

def booking_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Each hotel's reporting date: its latest booking date after cleaning."""
    return _ba(spark, folder)[1]


def period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The six reporting periods of each hotel: current and previous day, week and month."""
    return _period_bounds(_ba(spark, folder)[1])


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, revenues, room nights and ADR per hotel, grain and period."""
    return A.kpi_summary(*_ba(spark, folder))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Current versus previous period per hotel and grain, with changes."""
    return A.period_comparison(*_ba(spark, folder))


def segment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The period comparison for FIT and for Group, both always listed."""
    return A.segment_comparison(*_ba(spark, folder))


def portfolio_period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio totals of the period comparison per grain and segment."""
    return A.portfolio_period_rollup(*_ba(spark, folder))


def breakfast_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current-period booking lines with breakfast: all, FIT and Group."""
    return A.breakfast_share(*_ba(spark, folder))


def fit_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lead time and stay of current-period FIT bookings."""
    return A.fit_behavior(*_ba(spark, folder))


def fit_top_country(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent FIT nationality of the current period (ties: smallest value)."""
    return A.fit_top_country(*_ba(spark, folder))


def fit_country_mix(spark: SparkSession, folder: str) -> DataFrame:
    """FIT rows and share per nationality, current period."""
    return A.fit_country_mix(*_ba(spark, folder))


def pure_fit_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Current-period FIT bookings of accounts that are not MICE or group accounts."""
    return A.pure_fit_bookings(*_ba(spark, folder))


def account_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per pure-FIT account, current period: rows, room nights, revenue, mean stay and lead, net ADR."""
    return A.account_stats(*_ba(spark, folder))


def top_accounts_by_rn(spark: SparkSession, folder: str) -> DataFrame:
    """Ten pure-FIT accounts with the most room nights."""
    return A.top_accounts_by_rn(*_ba(spark, folder))


def top_accounts_by_adr(spark: SparkSession, folder: str) -> DataFrame:
    """Ten pure-FIT accounts with the highest net ADR."""
    return A.top_accounts_by_adr(*_ba(spark, folder))


def top_accounts_by_los(spark: SparkSession, folder: str) -> DataFrame:
    """Ten pure-FIT accounts with the longest mean stay."""
    return A.top_accounts_by_los(*_ba(spark, folder))


def top_accounts_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Ten pure-FIT accounts with the longest mean lead time."""
    return A.top_accounts_by_lead_time(*_ba(spark, folder))


def top_account_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five top accounts by room nights as a list, per hotel and grain."""
    return A.top_account_digest(*_ba(spark, folder))


def ota_country_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Current-period FIT bookings on OTA accounts by account and nationality."""
    return A.ota_country_mix(*_ba(spark, folder))


def target_account_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Current-period bookings of any segment on the fourteen listed channels."""
    return A.target_account_bookings(*_ba(spark, folder))


def account_breakfast_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Breakfast take-up per listed sales channel (account as written), current period."""
    return A.account_breakfast_rate(*_ba(spark, folder))


def demand_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Room nights, revenue and net ADR by arrival date of current-period bookings."""
    return A.demand_matrix(*_ba(spark, folder))


# ---- budget and outlook -------------------------------------------------------

def _budget(p) -> DataFrame:
    return B.resolve_budget(p.budget_targets, p.budget_edits)


def resolve_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly targets per hotel after the latest manual edits."""
    return _budget(portfolio(spark, folder))


def production_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date bookings made against the month's budget."""
    p = portfolio(spark, folder)
    b, a = _ba(spark, folder)
    return B.production_attainment(A.kpi_summary(b, a), a, _budget(p), p.hotels)


def _month_attainment(spark: SparkSession, folder: str):
    p = portfolio(spark, folder)
    _, a = _ba(spark, folder)
    return B.otb_month_attainment(otb_of(p), a, _budget(p))


def otb_month_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Whole reporting-month OTB revenue and room nights against budget."""
    return _month_attainment(spark, folder).select(*B.MONTH_ATTAINMENT_COLUMNS)


def budget_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """What remains to sell this month: days left, gaps, rooms per day and required ADR."""
    return B.budget_shortfall(_month_attainment(spark, folder))


def shortfall_status(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting month labelled month_closed, near_target or behind."""
    att = _month_attainment(spark, folder)
    return B.shortfall_status(B.budget_shortfall(att), att)


def budget_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """OTB attainment for the reporting month and the next three months."""
    p = portfolio(spark, folder)
    _, a = _ba(spark, folder)
    return B.budget_outlook(otb_of(p), a, _budget(p), p.hotels)


def shortfall_daily_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """The month's room-night gap spread over the remaining days by free capacity."""
    p = portfolio(spark, folder)
    att = _month_attainment(spark, folder)
    return B.shortfall_daily_allocation(B.budget_shortfall(att), att, otb_of(p), p.hotels)


def portfolio_attainment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels ranked by reporting-month OTB revenue attainment."""
    return B.portfolio_attainment_ranking(_month_attainment(spark, folder))


def budget_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel and calendar month: target rows, repeats, edits and zero targets."""
    p = portfolio(spark, folder)
    return B.budget_coverage_check(p.hotels, p.budget_targets, p.budget_edits)


def budget_attainment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-snapshot OTB revenue and room nights against budget for every stay month."""
    p = portfolio(spark, folder)
    return B.budget_attainment_history(otb_latest_of(p), _budget(p))


# ---- on the books -------------------------------------------------------------

def _future(spark: SparkSession, folder: str) -> DataFrame:
    p = portfolio(spark, folder)
    _, a = _ba(spark, folder)
    return O.future_otb(otb_of(p), a)


def future_otb(spark: SparkSession, folder: str) -> DataFrame:
    """OTB rows on or after each hotel's reporting date."""
    return _future(spark, folder)


def pace_series(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy and ADR per future stay date as exported."""
    return O.pace_series(_future(spark, folder))


def otb_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """FIT and group rooms on the books per future stay date, long form."""
    return O.otb_segment_mix(_future(spark, folder))


def yield_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy, ADR, revenue and weekday per future stay date."""
    return O.yield_matrix(_future(spark, folder))


def high_occupancy_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Future stay dates with occupancy above 80%."""
    return O.high_occupancy_dates(_future(spark, folder), config.HIGH_OCCUPANCY_PCT)


def otb_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """OTB rows above hotel capacity or whose segment rooms exceed the total."""
    p = portfolio(spark, folder)
    return O.otb_consistency_check(otb_of(p), p.hotels)


def revpar_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly OTB occupancy, ADR and RevPAR per hotel."""
    p = portfolio(spark, folder)
    return O.revpar_by_month(otb_of(p), p.hotels)


def _snapshots(p):
    files = accepted_files(p.export_files, "otb")
    return O.snapshot_rows(clean_otb_lines(p.export_files, p.otb_lines)), files


def otb_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Change in rooms and revenue per stay date between consecutive OTB snapshots."""
    snaps, files = _snapshots(portfolio(spark, folder))
    return O.otb_pickup(snaps, files)


def stly_otb_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each OTB snapshot against the hotel's snapshot 52 weeks earlier."""
    snaps, files = _snapshots(portfolio(spark, folder))
    return O.stly_otb_comparison(snaps, files, config.STLY_DAYS)


# ---- whole history and data quality -------------------------------------------

def _bookings(spark: SparkSession, folder: str) -> DataFrame:
    return bookings_of(portfolio(spark, folder))


def daily_production_history(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, revenues, room nights and ADR per hotel and booking date, whole history."""
    return H.daily_production_history(_bookings(spark, folder))


def monthly_production_history(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and room nights per hotel, booking month and segment, with last year's."""
    return H.monthly_production_history(_bookings(spark, folder))


def account_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel, booking month and account: bookings, room nights, revenue, net ADR and share."""
    return H.account_monthly_trend(_bookings(spark, folder))


def country_mix_trend(spark: SparkSession, folder: str) -> DataFrame:
    """FIT nationality mix per hotel and booking month."""
    return H.country_mix_trend(_bookings(spark, folder))


def ota_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of room nights sold through global OTAs per hotel and booking month."""
    return H.ota_share_trend(_bookings(spark, folder))


def breakfast_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Breakfast share of booking lines per hotel and booking month: all, FIT and Group."""
    return H.breakfast_share_trend(_bookings(spark, folder))


def market_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw market code with its segment, hotels, rows and room nights."""
    return H.market_code_audit(_bookings(spark, folder))


def lead_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and room nights per lead-time band, per hotel and segment."""
    return H.lead_time_distribution(_bookings(spark, folder))


def los_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and room nights per length of stay, per hotel and segment."""
    return H.los_distribution(_bookings(spark, folder))


def arrival_weekday_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, room nights, revenue and net ADR per arrival weekday (Monday = 1)."""
    return H.arrival_weekday_mix(_bookings(spark, folder))


def stay_nights_from_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms and room revenue per occupied night, spreading every stay."""
    return H.stay_nights_from_bookings(_bookings(spark, folder))


def booking_otb_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms per night implied by bookings against rooms on the books, per stay date."""
    p = portfolio(spark, folder)
    return H.booking_otb_reconciliation(H.stay_nights_from_bookings(bookings_of(p)), otb_latest_of(p))


def booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Room nights booked at least N days before arrival, per hotel and arrival month."""
    return H.booking_curve(_bookings(spark, folder))


def cancellation_share_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Active, cancelled and other lines per account and booking month, before the status filter."""
    p = portfolio(spark, folder)
    return H.cancellation_share_by_account(lines_of_accepted_files(p.export_files, p.booking_lines, "production"))


def late_booking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings exported more than 31 days after they were made."""
    p = portfolio(spark, folder)
    return H.late_booking_lines(bookings_of(p), p.export_files, config.LATE_BOOKING_DAYS)


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines delivered more than once inside the same file, in both line tables."""
    p = portfolio(spark, folder)
    return H.duplicate_line_report(p.booking_lines, p.otb_lines)


def approx_adr_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th/50th/90th percentile of per-booking net rate per hotel and booking month."""
    return Q.approx_adr_quantiles(_bookings(spark, folder))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile lead time per hotel and segment."""
    return Q.approx_lead_time_quantiles(_bookings(spark, folder))


def approx_channel_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Sales accounts holding at least 1% of portfolio room nights, with their volumes."""
    return Q.approx_channel_heavy_hitters(_bookings(spark, folder))


def upsert_otb_snapshots_view(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-snapshot OTB view computed in one pass (no table kept)."""
    return otb_latest_of(portfolio(spark, folder))


def rate_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Raise / hold / promote advice per future stay date of every hotel."""
    p = portfolio(spark, folder)
    _, a = _ba(spark, folder)
    snaps, files = _snapshots(p)
    pickup = O.otb_pickup(snaps, files).join(files.select("file_id", "exported_at"), "file_id")
    return O.rate_advice(O.future_otb(otb_of(p), a), a, pickup)


def stay_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Final rooms per future stay date: rooms on the books plus the hotel's typical pickup."""
    p = portfolio(spark, folder)
    snaps, files = _snapshots(p)
    return O.stay_demand_forecast(snaps, otb_latest_of(p), files, p.hotels)


def month_end_attainment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast reporting-month revenue per hotel and the chance of reaching its budget."""
    p = portfolio(spark, folder)
    _, a = _ba(spark, folder)
    snaps, files = _snapshots(p)
    latest = otb_latest_of(p)
    forecast = O.stay_demand_forecast(snaps, latest, files, p.hotels)
    return F_.month_end_attainment_forecast(latest, forecast, files, a, _budget(p))


def production_stly_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Current-period bookings against the same dates a year earlier, per hotel, grain and segment."""
    return A.production_stly_comparison(*_ba(spark, folder))


def otb_segment_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """FIT and group pickup per stay date between consecutive OTB snapshots."""
    snaps, files = _snapshots(portfolio(spark, folder))
    return O.otb_segment_pickup(snaps, files)


# ---- coverage, pricing and demand ---------------------------------------------

def read_xlsx_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the booking and OTB workbooks among the delivered files, as text."""
    return workbook_records(portfolio(spark, folder).raw_files)


def booking_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of booking dates that no accepted export of a hotel covers."""
    return C.booking_coverage_gaps(C.covering_files(portfolio(spark, folder).export_files))


def production_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking month as it stood at every later month end, up to a year on."""
    p = portfolio(spark, folder)
    return C.production_as_known(bookings_of(p), C.covering_files(p.export_files))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Room revenue change between periods per account and country: volume and rate."""
    return P.revenue_change_drivers(*_ba(spark, folder))


def like_for_like_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's net rate against other accounts' for the same room type and arrival date."""
    return P.like_for_like_rates(bookings_of(portfolio(spark, folder)))


def city_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly occupancy, rate and RevPAR of each hotel against the others in its city."""
    return P.city_benchmark(revpar_by_month(spark, folder), portfolio(spark, folder).hotels)


def overbooking_limits(spark: SparkSession, folder: str, risk: float = 0.05) -> DataFrame:
    """Rooms each hotel can sell per future stay date at a small risk of turning guests away."""
    p = portfolio(spark, folder)
    lines = drop_total_rows(lines_of_accepted_files(p.export_files, p.booking_lines, "production"))
    return D.overbooking_limits(otb_latest_of(p), D.loss_rates(lines), p.hotels, risk)


def pace_shift_dates(spark: SparkSession, folder: str, threshold: float = 3.5) -> DataFrame:
    """Stay dates whose booking speed between two snapshots departs from the usual."""
    snaps, files = _snapshots(portfolio(spark, folder))
    return D.pace_shift_dates(O.otb_pickup(snaps, files), files, threshold)


def unconstrained_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand of past nights, including guests that a sold-out hotel turned away."""
    return N.unconstrained_demand(final_nights_of(portfolio(spark, folder)))


def seasonal_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms sold per hotel and night until the end of next year, with the range of likely outcomes."""
    return Y.seasonal_demand_forecast(final_nights_of(portfolio(spark, folder)))


def group_displacement(spark: SparkSession, folder: str, group_rooms: int = N.GROUP_ROOMS) -> DataFrame:
    """Lowest rate worth accepting for a group, per arrival date and length of stay."""
    p = portfolio(spark, folder)
    future = O.future_otb(otb_latest_of(p), anchors_of(bookings_of(p)))
    ahead = future.join(p.hotels.select("property_id", "capacity"), "property_id")
    return N.group_displacement(ahead, final_nights_of(p), group_rooms)


def account_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a sales account with the usual spelling of the same channel."""
    return S.account_identities(bookings_of(portfolio(spark, folder)))
