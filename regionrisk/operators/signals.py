"""The media-count log: normalisation, de-duplication, and the merge into the panel.

The log is append-only: a (country, week) key can repeat, with corrections and
zero rows from failed fetches appended later, so "latest" means largest ``seq``.
De-duplication is a single hash aggregate with map-side partial aggregation
(``max_by`` over a struct), so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.cells import parse_week, strip, whole_or_zero
from regionrisk.functions.severity import LABELS

METRICS = ["gdelt_violence_count_30d", "gdelt_protest_count_30d", "gdelt_rebellion_count_30d"]
SIGNAL_KEY = ["country", "week"]


def rename_countries(df: DataFrame, renames: DataFrame, col: str = "country") -> DataFrame:
    """Strip ``col`` and replace it once where it equals a ``from_name`` exactly.

    The rename map is a fixed lexicon (a handful of spellings), so it is broadcast.
    """
    m = renames.select(F.col("from_name").alias("_from"), F.col("to_name").alias("_to"))
    out = df.withColumn(col, strip(F.col(col)))
    out = out.join(F.broadcast(m), out[col] == m["_from"], "left")
    return out.withColumn(col, F.coalesce(F.col("_to"), F.col(col))).drop("_from", "_to")


def normalise_signal_rows(signal_rows: DataFrame, renames: DataFrame, metrics=tuple(METRICS)) -> DataFrame:
    """Typed log rows: renamed country, parsed week (unparseable rows dropped), whole counts."""
    df = rename_countries(signal_rows, renames)
    return df.select(
        "seq", "country", parse_week(F.col("week")).alias("week"), "window_days",
        *[whole_or_zero(F.col(m).cast("string")).alias(m) for m in metrics],
    ).where(F.col("week").isNotNull())


def signals_latest(normalised: DataFrame, metrics=tuple(METRICS)) -> DataFrame:
    """The last appended row (largest ``seq``) per (country, week); window_days dropped."""
    if not metrics:
        raise ValueError("the media-count log has no metric column")
    last = F.max_by(F.struct(*metrics), "seq").alias("_last")
    return normalised.groupBy(*SIGNAL_KEY).agg(last).select(*SIGNAL_KEY, *[F.col(f"_last.{m}").alias(m) for m in metrics])


def signals_summed(normalised: DataFrame, metrics=tuple(METRICS)) -> DataFrame:
    """Counts summed over every row of each (country, week), repeats and zero rows included."""
    return normalised.groupBy(*SIGNAL_KEY).agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])


def signal_duplicate_keys(normalised: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most repeated (country, week) keys; ties by country, then week."""
    counts = normalised.groupBy(*SIGNAL_KEY).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1).orderBy(
        F.col("row_count").desc(), "country", "week"
    ).limit(k)


def merge_signals(panel: DataFrame, signals: DataFrame, renames: DataFrame, metrics=tuple(METRICS)) -> DataFrame:
    """Enrich panel rows with their country-week media counts.

    Panel countries are normalised like the log.  Only panel rows whose week
    occurs anywhere in the signals are kept (whatever the country); the left join
    on (country, week) gives every admin1 its country's counts and leaves
    unmatched rows null.  The job fails if the signal side repeats a key, which
    would multiply panel rows.
    """
    p = rename_countries(panel, renames)
    weeks = signals.select("week").distinct()
    p = p.join(weeks, "week", "left_semi").select(*p.columns)
    dup = signals.groupBy(*SIGNAL_KEY).count().where(F.col("count") > 1).exists()
    p = p.where(F.when(dup, F.raise_error(F.lit("signal rows repeat a (country, week) key"))).otherwise(F.lit(True)))
    s = signals.select(*SIGNAL_KEY, *metrics)
    return p.join(s, SIGNAL_KEY, "left").select(*panel.columns, *metrics)


def missing_by_country(merged: DataFrame, k: int = 25, metric: str = METRICS[0]) -> DataFrame:
    """Countries with the most merged rows lacking media counts, with the overall total."""
    miss = merged.where(F.col(metric).isNull())
    per = miss.groupBy("country").agg(F.count(F.lit(1)).alias("missing_rows"))
    total = miss.select(F.count(F.lit(1))).scalar()
    top = per.orderBy(F.col("missing_rows").desc(), "country").limit(k)
    return top.select("country", "missing_rows", total.alias("total_missing"))


def missing_by_week(merged: DataFrame, metric: str = METRICS[0]) -> DataFrame:
    """Merged rows lacking media counts, per week, in week order."""
    return (
        merged.where(F.col(metric).isNull())
        .groupBy("week").agg(F.count(F.lit(1)).alias("missing_rows"))
        .orderBy("week")
    )


def merge_summary(panel: DataFrame, signal_rows: DataFrame, latest: DataFrame, merged: DataFrame) -> DataFrame:
    """Row counts at each stage of the merge, as one row.

    Each figure is a scalar subquery (an independent aggregate), so no stage is
    joined to another.
    """
    restricted = panel.join(latest.select("week").distinct(), "week", "left_semi").select(*panel.columns)
    one = panel.sparkSession.range(1)
    return one.select(
        panel.select(F.count(F.lit(1))).scalar().alias("panel_rows"),
        restricted.select(F.count(F.lit(1))).scalar().alias("panel_rows_in_signal_weeks"),
        signal_rows.select(F.count(F.lit(1))).scalar().alias("signal_rows_raw"),
        latest.select(F.count(F.lit(1))).scalar().alias("signal_rows_deduped"),
        merged.select(F.count(F.lit(1))).scalar().alias("merged_rows"),
        latest.select(F.count_distinct("week")).scalar().alias("signal_weeks"),
    )


def signal_freshness(panel: DataFrame, merged: DataFrame) -> DataFrame:
    """Compare newest weeks; a merged table that lags the panel is flagged, never fatal."""
    one = panel.sparkSession.range(1)
    p = panel.select(F.max("week")).scalar()
    m = merged.select(F.max("week")).scalar()
    lag = F.datediff(p, m)
    return one.select(
        p.alias("panel_newest_week"), m.alias("merged_newest_week"),
        lag.cast("int").alias("lag_days"), (lag > 0).alias("merged_is_behind"),
    )


def class_distribution(merged: DataFrame, band: str = "severity_band_next_week") -> DataFrame:
    """Rows per next-week band among labelled rows, in band order."""
    names = F.array(*[F.lit(x) for x in LABELS])
    return (
        merged.where(F.col(band).isNotNull())
        .groupBy(F.col(band).cast("int").alias("band"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("band", F.try_element_at(names, F.col("band") + 1).alias("label"), "rows")
        .orderBy("band")
    )


# Reference statements in DuckDB SQL over ``signal_rows``, ``country_renames``
# and a panel relation named ``panel``.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_whole(c: str) -> str:
    s = _sql_strip(c)
    v = f"TRY_CAST({s} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite({v}) AND {v} = floor({v}) THEN {v}::BIGINT ELSE 0 END")


_SQL_WEEK = (f"CASE WHEN regexp_full_match({_sql_strip('week')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
             f"THEN try_strptime({_sql_strip('week')}[1:10], '%Y-%m-%d')::DATE END")

NORMALISED_SIGNALS_SQL = f"""
SELECT seq, coalesce(r.to_name, {_sql_strip('s.country')}) AS country, {_SQL_WEEK} AS week, window_days,
       {_sql_whole('gdelt_violence_count_30d')} AS gdelt_violence_count_30d,
       {_sql_whole('gdelt_protest_count_30d')} AS gdelt_protest_count_30d,
       {_sql_whole('gdelt_rebellion_count_30d')} AS gdelt_rebellion_count_30d
FROM signal_rows s LEFT JOIN country_renames r ON r.from_name = {_sql_strip('s.country')}
WHERE {_SQL_WEEK} IS NOT NULL
"""

SIGNALS_LATEST_SQL = f"""
SELECT country, week, arg_max(gdelt_violence_count_30d, seq) AS gdelt_violence_count_30d,
       arg_max(gdelt_protest_count_30d, seq) AS gdelt_protest_count_30d,
       arg_max(gdelt_rebellion_count_30d, seq) AS gdelt_rebellion_count_30d
FROM ({NORMALISED_SIGNALS_SQL}) GROUP BY country, week
"""

SIGNALS_SUMMED_SQL = f"""
SELECT country, week, sum(gdelt_violence_count_30d)::BIGINT AS gdelt_violence_count_30d,
       sum(gdelt_protest_count_30d)::BIGINT AS gdelt_protest_count_30d,
       sum(gdelt_rebellion_count_30d)::BIGINT AS gdelt_rebellion_count_30d
FROM ({NORMALISED_SIGNALS_SQL}) GROUP BY country, week
"""

SIGNAL_DUPLICATE_KEYS_SQL = f"""
SELECT country, week, count(*) AS row_count FROM ({NORMALISED_SIGNALS_SQL})
GROUP BY country, week HAVING count(*) > 1 ORDER BY row_count DESC, country, week LIMIT 15
"""

MERGE_SIGNALS_SQL = f"""
WITH sl AS ({SIGNALS_LATEST_SQL}),
p AS (
  SELECT coalesce(r.to_name, {_sql_strip('p.country')}) AS country, p.* EXCLUDE (country)
  FROM panel p LEFT JOIN country_renames r ON r.from_name = {_sql_strip('p.country')}
)
SELECT p.country, p.admin1, p.week, p.total_events, p.total_fatalities, p.population_exposure,
       p.centroid_latitude, p.centroid_longitude, p.events_4w_sum, p.fatalities_4w_sum,
       p.fatalities_next_week, p.severity_label_next_week, p.severity_band_next_week,
       sl.gdelt_violence_count_30d, sl.gdelt_protest_count_30d, sl.gdelt_rebellion_count_30d
FROM p LEFT JOIN sl ON p.country = sl.country AND p.week = sl.week
WHERE p.week IN (SELECT week FROM sl)
"""

MISSING_BY_COUNTRY_SQL = f"""
WITH m AS ({MERGE_SIGNALS_SQL}), miss AS (SELECT * FROM m WHERE gdelt_violence_count_30d IS NULL)
SELECT country, count(*) AS missing_rows, (SELECT count(*) FROM miss) AS total_missing
FROM miss GROUP BY country ORDER BY missing_rows DESC, country LIMIT 25
"""

MISSING_BY_WEEK_SQL = f"""
WITH m AS ({MERGE_SIGNALS_SQL})
SELECT week, count(*) AS missing_rows FROM m WHERE gdelt_violence_count_30d IS NULL GROUP BY week ORDER BY week
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH m AS ({MERGE_SIGNALS_SQL})
SELECT severity_band_next_week::INT AS band,
       ['none','low','medium','high'][severity_band_next_week + 1] AS label, count(*) AS rows
FROM m WHERE severity_band_next_week IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

MERGE_SUMMARY_SQL = f"""
WITH sl AS ({SIGNALS_LATEST_SQL}), m AS ({MERGE_SIGNALS_SQL})
SELECT (SELECT count(*) FROM panel) AS panel_rows,
       (SELECT count(*) FROM panel WHERE week IN (SELECT week FROM sl)) AS panel_rows_in_signal_weeks,
       (SELECT count(*) FROM signal_rows) AS signal_rows_raw,
       (SELECT count(*) FROM sl) AS signal_rows_deduped,
       (SELECT count(*) FROM m) AS merged_rows,
       (SELECT count(DISTINCT week) FROM sl) AS signal_weeks
"""

SIGNAL_FRESHNESS_SQL = f"""
WITH m AS ({MERGE_SIGNALS_SQL}),
x AS (SELECT (SELECT max(week) FROM panel) AS p, (SELECT max(week) FROM m) AS q)
SELECT p AS panel_newest_week, q AS merged_newest_week, (p - q)::INT AS lag_days, (p - q) > 0 AS merged_is_behind FROM x
"""
