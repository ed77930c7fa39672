"""Cleaning of raw workbook rows into typed conflict rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.cells import clean_key, decimal_or_null, decimal_or_zero, parse_week

KEY_COLUMNS = ["country", "admin1", "event_type"]
MEASURE_COLUMNS = ["events", "fatalities", "population_exposure"]
COORDINATE_COLUMNS = ["centroid_latitude", "centroid_longitude"]


def clean_conflict_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed conflict rows.

    Keys are stripped of Unicode whitespace with NA tokens as null (case and inner
    spaces are kept); measures read as finite decimals with junk as 0;
    coordinates read the same way with junk as null.  A ``week`` that is still a
    string is parsed leniently.  No row is dropped and repeats are kept.  The columns in
    ``keep`` are passed through.
    """
    week = F.col("week")
    if dict(raw.dtypes).get("week") == "string":
        week = parse_week(week)
    return raw.select(
        *keep, week.cast("date").alias("week"),
        *[clean_key(F.col(c)).alias(c) for c in KEY_COLUMNS],
        *[decimal_or_zero(F.col(c).cast("string")).alias(c) for c in MEASURE_COLUMNS],
        *[decimal_or_null(F.col(c).cast("string")).alias(c) for c in COORDINATE_COLUMNS],
    )


def faulty_rows(raw: DataFrame) -> DataFrame:
    """Raw rows (every cell as text) that cleaning would drop or read a number of as 0, with ``problems``.

    ``problems`` names the cells at fault: a week that does not parse, a missing country or
    admin1 (these rows never reach the panel), then measures that are no finite number.
    Repeated rows are all kept.
    """
    bad = [("week", parse_week(F.col("week"))), *[(c, clean_key(F.col(c))) for c in ("country", "admin1")],
           *[(c, decimal_or_null(F.col(c))) for c in MEASURE_COLUMNS]]
    named = F.filter(F.array(*[F.when(value.isNull(), F.lit(c)) for c, value in bad]), lambda x: x.isNotNull())
    return raw.withColumn("problems", named).where(F.size("problems") > 0)


# Reference statement of the cleaning rules in DuckDB SQL over a raw-rows
# relation named ``raw_rows`` (week already parsed).
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NA = "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_key(c: str) -> str:
    return f"CASE WHEN {_sql_strip(c)} IN ({_NA}) THEN NULL ELSE {_sql_strip(c)} END"


def _sql_num(c: str) -> str:
    s = _sql_strip(c)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END")


CLEAN_CONFLICT_ROWS_SQL = f"""
SELECT week,
       {_sql_key('country')} AS country, {_sql_key('admin1')} AS admin1, {_sql_key('event_type')} AS event_type,
       coalesce({_sql_num('events')}, 0.0) AS events,
       coalesce({_sql_num('fatalities')}, 0.0) AS fatalities,
       coalesce({_sql_num('population_exposure')}, 0.0) AS population_exposure,
       {_sql_num('centroid_latitude')} AS centroid_latitude,
       {_sql_num('centroid_longitude')} AS centroid_longitude
FROM raw_rows
"""
