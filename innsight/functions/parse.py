"""Lenient parsing of PMS export cells.

Exports hold every cell as text.  Hotels pad values with tabs and ideographic
spaces, write dates in several layouts and decorate numbers with commas,
currency signs or placeholders such as ``N/A``.  These helpers turn such cells
into typed values, returning null where a cell does not parse so that callers
choose the default (0 for revenues, 1 for rooms, ...).

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points (tab, line breaks, space, NEL, no-break
# space, Ogham space, the U+2000..U+200A spaces, line/paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space),
# written as a regex character class understood by both Java and RE2.
WHITE_SPACE = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Accepted date layouts: yyyy-MM-dd, yyyy/MM/dd, yyyy.MM.dd or yyyyMMdd,
# optionally followed by one space and a time of day (HH:mm[:ss[.fraction]]).
DATE_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2}|\d{8})"
    r"( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
)

# The same White_Space code points as literal characters, for native trimming.
WHITE_SPACE_CHARS = "".join(
    chr(cp)
    for cp in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
)

# A finite decimal number, plain or with an exponent: 12, -3.5, .5, 1e3.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove Unicode white space (tabs and U+3000 included) at both ends.

    Uses Spark's native character-set trim, which is several times cheaper
    than a regular expression on every cell.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the cell is null or empty after trimming."""
    t = trim_ws(c)
    return t.isNull() | (t == F.lit(""))


def parse_date(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed cell in one of the accepted layouts naming a real date, else null."""
    t = _col(c) if trimmed else trim_ws(c)
    digits = F.translate(F.substring_index(t, " ", 1), "-/.", "")
    day = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return F.when(t.rlike(DATE_PATTERN) & ~F.startswith(t, F.lit("0000")), day.try_cast("date"))


def _digits(t: Column) -> tuple[Column, Column]:
    """All digits of a number's text without its exponent, and how many of them are decimals."""
    mantissa = F.substring_index(F.lower(t), "e", 1)
    power = F.substring_index(F.concat(F.lower(t), F.lit("e0")), "e", 2)
    power = F.substring_index(power, "e", -1)
    shift = F.coalesce(power.try_cast("int"), F.when(F.startswith(power, F.lit("-")), F.lit(-10**8)).otherwise(F.lit(10**8)))
    decimals = F.when(F.contains(mantissa, F.lit(".")), F.length(F.substring_index(mantissa, ".", -1))).otherwise(0)
    return F.translate(mantissa, "+-.", ""), decimals - shift


def _short(t: Column) -> Column:
    """Whether a text is too short for more than 20 decimals, as nearly all cells are."""
    return (F.length(t) <= 20) & ~F.contains(F.lower(t), F.lit("e"))


def parse_decimal(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed cell as decimal(38,20) when it is a finite decimal, else null.

    Further decimals are cut off, not rounded, so that rounding to cents happens once.
    """
    t = _col(c) if trimmed else trim_ws(c)
    digits, decimals = _digits(t)
    kept = F.left(digits, F.length(digits) - decimals + 20)
    cut = F.concat(F.when(F.startswith(t, F.lit("-")), "-").otherwise(""), F.lit("0"), kept, F.lit("e-20"))
    exact = F.when(_short(t) | (decimals <= 20), t).otherwise(cut)
    return F.when(t.rlike(NUMBER_PATTERN), exact.try_cast("decimal(38,20)"))


def _plain(t: Column) -> Column:
    """Whether a text is a few digits and nothing else, as most numbers are; it can be cast as it is."""
    return t.rlike(r"^[0-9]{1,9}$")


def parse_money(c: Column | str, trimmed: bool = False) -> Column:
    """Decimal rounded half up to cents as decimal(18,2); null when it fails."""
    t = _col(c) if trimmed else trim_ws(c)
    return F.when(_plain(t), t.try_cast("decimal(18,2)")).otherwise(
        F.round(parse_decimal(t, trimmed=True), 2).try_cast("decimal(18,2)"))


def parse_whole(c: Column | str, type_name: str = "int", trimmed: bool = False) -> Column:
    """Whole number (``2.0`` and ``1e3`` count); null for fractions, however small, or failures."""
    t = _col(c) if trimmed else trim_ws(c)
    d = parse_decimal(t, trimmed=True)
    digits, decimals = _digits(t)
    nonzero = F.length(F.rtrim(digits, F.lit("0")))
    whole = _short(t) | (nonzero == 0) | (decimals <= F.length(digits) - nonzero)
    return F.when(_plain(t), t.try_cast(type_name)).when((d == F.floor(d)) & whole, d.try_cast(type_name))
