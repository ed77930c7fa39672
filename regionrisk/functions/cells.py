"""Parsing of raw text cells into typed, normalised columns.

Workbook cells and log fields arrive as strings.  These helpers build Spark
column expressions (no Python UDFs) that strip Unicode whitespace, map the
usual missing-value tokens to null, parse lenient week dates and read numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_RUN_RE = rf"(?U){_WS}+"
# The same characters as a set, by code point: U+0009..U+000D, U+001C..U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WS_CODES = (list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
             + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
WHITESPACE = "".join(chr(c) for c in _WS_CODES)

# Cell texts read as missing values (case-sensitive), the default NA tokens
# of common CSV/Excel readers.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# A finite decimal number: optional sign, digits with optional fraction,
# optional exponent.  Surrounding whitespace is allowed.
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A week cell: ISO date, optionally followed by a time of day.
_WEEK_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tab and U+00A0 included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def collapse(c: str | Column) -> Column:
    """Strip, then turn every inner whitespace run into a single space."""
    return F.regexp_replace(strip(c), _RUN_RE, " ")


def null_if_na(c: str | Column) -> Column:
    """Null when the cell is null or one of the NA tokens."""
    c = _col(c)
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def clean_key(c: str | Column) -> Column:
    """A key cell: stripped, with NA tokens (after stripping) as null."""
    return null_if_na(strip(c))


def decimal_or_null(c: str | Column) -> Column:
    """The value of a cell that reads as a finite decimal number, else null."""
    s = strip(c)
    v = s.try_cast("double")
    # The cast alone also accepts forms such as '1.5d', 'Infinity' or 'NaN'; the
    # pattern, checked only for cells that cast, keeps plain finite decimals.
    return F.when(v.isNotNull() & s.rlike(_DECIMAL_RE) & (F.abs(v) < F.lit(float("inf"))), v)


def decimal_or_zero(c: str | Column, fill: float = 0.0) -> Column:
    """Like decimal_or_null, with junk and missing cells read as ``fill``."""
    return F.coalesce(decimal_or_null(c), F.lit(float(fill)))


def whole_or_zero(c: str | Column) -> Column:
    """A count cell: its value when it reads as a whole number ('12', '12.0'), else 0."""
    v = decimal_or_null(c)
    return F.when(v.isNotNull() & (v == F.floor(v)) & (F.abs(v) < 9.2e18), v.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def parse_week(c: str | Column) -> Column:
    """Lenient week date: 'YYYY-MM-DD' with an optional ' HH:MM:SS' or 'THH:MM:SS'.

    The time of day is dropped and the date is never moved to another weekday.
    Anything else, including impossible dates, gives null.
    """
    s = strip(c)
    # Once the pattern holds, the first ten characters are 'YYYY-MM-DD' and the
    # cast only has to reject impossible days such as 2025-02-30.
    return F.when(s.rlike(_WEEK_RE), F.substring(s, 1, 10).try_cast("date"))


def zero_if_missing(c: str | Column) -> Column:
    """A numeric column with null and NaN as 0.0, as DOUBLE."""
    v = _col(c).cast("double")
    return F.coalesce(F.nanvl(v, F.lit(None).cast("double")), F.lit(0.0))


def normalize_key(c: str | Column, mode: str = "strip") -> Column:
    """Key normalisation: 'strip', 'collapse' (strip, single inner spaces), 'upper' or 'lower' (stripped)."""
    if mode == "strip":
        return strip(c)
    if mode == "collapse":
        return collapse(c)
    if mode == "upper":
        return F.upper(strip(c))
    if mode == "lower":
        return F.lower(strip(c))
    raise ValueError(f"unknown key mode {mode!r}")
