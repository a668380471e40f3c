"""Cell parsing against a plain-Python statement of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innsight.functions.parse import WHITE_SPACE_CHARS, parse_date, parse_money, parse_whole

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
DATE = re.compile(r"(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2}|\d{8})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?")


def rule_decimal(s):
    if s is None:
        return None
    t = s.strip(WHITE_SPACE_CHARS)
    if not NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 28 else None


def rule_money(s):
    d = rule_decimal(s)
    if d is None:
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 16 else None


def rule_whole(s):
    d = rule_decimal(s)
    if d is None or d != d.to_integral_value() or not -(2 ** 31) <= d < 2 ** 31:
        return None
    return int(d)


def rule_date(s):
    if s is None:
        return None
    t = s.strip(WHITE_SPACE_CHARS)
    if not DATE.fullmatch(t):
        return None
    digits = re.sub(r"[-/.]", "", t.split(" ")[0])
    try:
        return dt.date(int(digits[:4]), int(digits[4:6]), int(digits[6:8]))
    except ValueError:
        return None


pad = st.sampled_from(["", " ", "\t", "　", "  "])
numbers = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10 ** 9, max_value=10 ** 9).map(str),
    st.integers(-10 ** 6, 10 ** 6).map(str),
    st.sampled_from(["1e3", "2.0", "1.5", ".5", "1.", "+7", "-", "N/A", "NaN", "inf", "1,000", "₩100", "", "1e400",
                     "12%", "0x10", "1d"]),
)
dates = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2035, 12, 31)).flatmap(
        lambda x: st.sampled_from([x.strftime("%Y-%m-%d"), x.strftime("%Y/%m/%d"), x.strftime("%Y.%m.%d"),
                                   x.strftime("%Y%m%d"), x.strftime("%Y-%m-%d") + " 13:45",
                                   x.strftime("%Y-%m-%d") + " 08:00:00"])),
    st.sampled_from(["2026-02-30", "2026-13-01", "20261301", "2026-1-5", "2026/01-05", "2026", "예약일 미상", "",
                     "2026-01-05T10:00", "2026-01-05 abc"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(pad, numbers, pad, pad, dates, pad), min_size=40, max_size=80))
def test_parsers_match_plain_python_rules(spark, cells):
    rows = [(a + n + b, c + x + e) for a, n, b, c, x, e in cells] + [(None, None)]
    df = spark.createDataFrame(rows, "n string, d string")
    got = df.select(
        "n", "d", parse_money("n").alias("money"), parse_whole("n").alias("whole"), parse_date("d").alias("date")
    ).collect()
    for r in got:
        assert r["money"] == rule_money(r["n"]), r["n"]
        assert r["whole"] == rule_whole(r["n"]), r["n"]
        assert r["date"] == rule_date(r["d"]), r["d"]


def test_long_numbers_are_judged_by_all_digits(spark):
    texts = ["1e-21", "1.0000000000000000000001", "0.0049999999999999999999999", "-0.00500000000000000000000001", "0e-30",
             "1" + "0" * 25 + "e-25", "12300e-2", "1.50e1", "0.1e1", "1e-99999", "2." + "0" * 40, "2." + "0" * 40 + "1",
             "49999999999999999999999999e-28", "1e400"]
    rows = spark.createDataFrame([(t,) for t in texts], "n string").select("n", parse_money("n"), parse_whole("n")).collect()
    for text, money, whole in rows:
        exact = None if text in ("1e400",) else Decimal(text)
        assert money == (exact if exact is None else exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), text
        assert whole == (int(exact) if exact is not None and exact % 1 == 0 else None), text
