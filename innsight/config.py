"""Keyword lists and business constants used by the reports.

The values are the business rules the reports apply; they are kept here, in
one place, so a revenue team can review or extend them.
"""

from __future__ import annotations

# Export header text -> our column name, for production (booking) exports.
PRODUCTION_HEADERS = {
    "고객명": "guest_name",
    "상태": "status",
    "예약일자": "booked_on",
    "입실일자": "arrival_on",
    "퇴실일자": "departure_on",
    "객실수": "rooms",
    "박수": "los",
    "총금액": "gross_revenue",
    "객실료": "room_revenue",
    "시장": "market",
    "거래처": "account",
    "국적": "country",
    "객실타입": "room_type",
    "서비스코드": "service_code",
    "요금타입": "rate_type",
    "패키지": "package",
}

# Headers a production export must carry to be usable (status, booking date,
# arrival date, gross revenue, room revenue, nights, rooms, market, account,
# nationality).
REQUIRED_PRODUCTION_HEADERS = [
    "상태", "예약일자", "입실일자", "총금액", "객실료", "박수", "객실수", "시장", "거래처", "국적",
]

# Header text of the guest-name column; its presence switches on the
# total-row filter.
GUEST_NAME_HEADER = "고객명"

# A guest name containing this text ("total") marks a subtotal line.
TOTAL_ROW_MARKER = "합계"

# Reservation statuses that count as active business: reserved, checked in,
# reserved-confirmed.  Compared case-sensitively after trimming.
ACTIVE_STATUSES = ["RR", "CI", "RC"]

# Status text of a cancelled reservation.
CANCELLED_STATUS = "취소"

# Minimum number of positional columns an OTB export must carry.
OTB_MIN_COLUMNS = 19

# Breakfast keywords, tested as literal substrings of the upper-cased
# "service_code rate_type package" text.
BREAKFAST_KEYWORDS = ["BF", "조식", "BFR", "BB", "B.F"]

# Market-code keywords of group business; anything else is FIT.
GROUP_MARKET_KEYWORDS = ["GRP", "GROUP", "DOS", "BGRP", "MICE"]

# Account keywords of global online travel agencies (the enrichment flag).
GLOBAL_OTA_KEYWORDS = ["AGODA", "EXPEDIA", "BOOKING", "TRIP", "아고다", "부킹닷컴", "익스피디아", "트립닷컴"]

# Account keywords that mark MICE or group accounts, excluded from the
# "pure FIT" account analysis (case-insensitive).
MICE_ACCOUNT_KEYWORDS = ["마이스", "그룹", "GRP", "MICE"]

# Account keywords of the OTA nationality analysis.  This list is narrower than
# GLOBAL_OTA_KEYWORDS on purpose: English EXPEDIA and BOOKING do not match.
OTA_COUNTRY_KEYWORDS = ["아고다", "AGODA", "익스피디아", "부킹", "트립"]

# The fourteen sales channels of the breakfast take-up analysis, compared after
# lower-casing and removing ASCII spaces.
TARGET_ACCOUNTS = [
    "아고다", "부킹닷컴", "익스피디아 e.c", "익스피디아 h.c", "트립닷컴", "네이버", "홈페이지",
    "야놀자", "호텔타임", "트립비토즈", "마이리얼트립", "올마이투어", "타이드스퀘어", "personal",
]

# Budget revenue edits are entered in units of 100,000,000 KRW.
BUDGET_REVENUE_UNIT = 100_000_000

# Month-to-date production occupancy uses a fixed 30-day month.
PRODUCTION_OCC_DAYS = 30

# Revenue attainment (percent) from which a month counts as near target.
NEAR_TARGET_PCT = 90.0

# Number of months in the forward budget outlook (reporting month included).
OUTLOOK_MONTHS = 4

# Size of the account rankings and of the compact digest.
TOP_ACCOUNTS = 10
DIGEST_ACCOUNTS = 5

# Lead-time bands of the booking-window profile: (label, low, high) inclusive;
# None is open-ended.
LEAD_TIME_BANDS = [
    ("negative", None, -1),
    ("0", 0, 0),
    ("1-7", 1, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181+", 181, None),
]

# Days-before-arrival checkpoints of the booking curve.
BOOKING_CURVE_DAYS = [0, 7, 14, 30, 60, 90, 180]

# Occupancy (percent) above which a future stay date is a rate-raise candidate.
HIGH_OCCUPANCY_PCT = 80.0

# Bookings exported more than this many days after they were made are late.
LATE_BOOKING_DAYS = 31

# A same-time-last-year comparison looks back 52 weeks, keeping weekdays.
STLY_DAYS = 364

# Rate advice: occupancy (percent) at or below which a near stay date is weak,
# how many days ahead counts as near, and the suggested rate moves.
WEAK_OCCUPANCY_PCT = 40.0
PROMOTION_WINDOW_DAYS = 30
RAISE_PCT = 5.0
STRONG_RAISE_OCCUPANCY_PCT = 90.0
STRONG_RAISE_PCT = 10.0
PROMOTION_PCT = -10.0
