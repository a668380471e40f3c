"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from innsight.functions.parse import (
    WHITE_SPACE,
    is_blank,
    parse_date,
    parse_decimal,
    parse_money,
    parse_whole,
    trim_ws,
)
from innsight.functions.text import contains_any, upper_text
from innsight.functions.metrics import change_pct, ratio, ratio_or_zero

__all__ = [
    "WHITE_SPACE",
    "change_pct",
    "contains_any",
    "is_blank",
    "parse_date",
    "parse_decimal",
    "parse_money",
    "parse_whole",
    "ratio",
    "ratio_or_zero",
    "trim_ws",
    "upper_text",
]
