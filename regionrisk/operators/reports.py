"""Map-ready report tables: centroids, coordinate backfill, series and snapshots.

Centroid tables hold one row per region, so they are joined by Spark's planner
(broadcast when their measured size allows, sort-merge otherwise).  Top-k and
last-n selections are bounded by k and n and are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.cells import collapse
from regionrisk.operators.panel import last_weeks, latest_week_rows


def normalise_region_keys(df: DataFrame) -> DataFrame:
    """Keys with U+00A0 as a space, stripped, inner whitespace runs collapsed; case kept."""
    return df.withColumn("country", collapse(F.col("country"))).withColumn("admin1", collapse(F.col("admin1")))


def first_centroids(panel: DataFrame) -> DataFrame:
    """Earliest valid centroid per normalised region.

    Among rows with both coordinates, the row first in (raw country, raw admin1,
    week) order decides; ``min_by`` keeps this a partial aggregate.
    """
    located = panel.where(F.col("centroid_latitude").isNotNull() & F.col("centroid_longitude").isNotNull())
    keyed = located.select(
        collapse(F.col("country")).alias("country"), collapse(F.col("admin1")).alias("admin1"),
        F.struct(F.col("country").alias("c"), F.col("admin1").alias("a"), F.col("week").alias("w")).alias("_order"),
        F.struct(F.col("centroid_latitude").alias("lat"), F.col("centroid_longitude").alias("lon")).alias("_pt"),
    )
    return keyed.groupBy("country", "admin1").agg(F.min_by("_pt", "_order").alias("_pt")).select(
        "country", "admin1", "_pt.lat", "_pt.lon"
    )


def latest_centroids(panel: DataFrame) -> DataFrame:
    """Centroid of each raw region at its own newest week, null when null there."""
    pt = F.struct(F.col("centroid_latitude").alias("lat"), F.col("centroid_longitude").alias("lon"))
    return panel.groupBy("country", "admin1").agg(F.max_by(pt, "week").alias("_pt")).select(
        "country", "admin1", "_pt.lat", "_pt.lon"
    )


def backfill_coordinates(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Normalised keys plus ``lat``/``lon`` from the panel's first centroids when missing.

    A table that already has some non-null lat and some non-null lon is returned
    with its coordinates unchanged; otherwise lat and lon are filled,
    independently, where null.  Row count never changes.
    """
    out = normalise_region_keys(df)
    has_cols = "lat" in df.columns and "lon" in df.columns
    if not has_cols:
        out = out.withColumn("lat", F.lit(None).cast("double")).withColumn("lon", F.lit(None).cast("double"))
    cents = first_centroids(panel).select(
        "country", "admin1", F.col("lat").alias("_flat"), F.col("lon").alias("_flon")
    )
    joined = out.join(cents, ["country", "admin1"], "left")
    fill_lat = F.coalesce(F.col("lat"), F.col("_flat"))
    fill_lon = F.coalesce(F.col("lon"), F.col("_flon"))
    if has_cols:
        gate = df.where(F.col("lat").isNotNull()).exists() & df.where(F.col("lon").isNotNull()).exists()
        fill_lat = F.when(gate, F.col("lat")).otherwise(fill_lat)
        fill_lon = F.when(gate, F.col("lon")).otherwise(fill_lon)
    cols = [c for c in out.columns if c not in ("lat", "lon")]
    return joined.select(*cols, fill_lat.cast("double").alias("lat"), fill_lon.cast("double").alias("lon"))


def time_series_report(merged: DataFrame, panel: DataFrame) -> DataFrame:
    """Merged rows with normalised keys and coordinates, sorted by region and week."""
    out = backfill_coordinates(merged, panel).withColumn("week", F.col("week").cast("date"))
    return out.orderBy("country", "admin1", "week")


def latest_week_report(report: DataFrame) -> DataFrame:
    """Report rows at the global newest week."""
    return latest_week_rows(report)


def top_countries(report: DataFrame, k: int = 12) -> DataFrame:
    """All rows of the ``k`` countries with most rows (ties by country)."""
    top = (
        report.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), "country").limit(k).select("country")
    )
    return report.join(F.broadcast(top), "country", "left_semi").select(*report.columns)


def demo_reports(report: DataFrame, n_weeks: int = 2, k: int = 12) -> DataFrame:
    """Last ``n_weeks`` weeks, then the ``k`` busiest countries there, then located rows only."""
    recent = report.join(F.broadcast(last_weeks(report, n_weeks)), "week", "left_semi").select(*report.columns)
    return top_countries(recent, k).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def located_rows(df: DataFrame) -> DataFrame:
    """Rows with both lat and lon."""
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


# Reference statements in DuckDB SQL over ``panel`` and a merged relation ``merged``.
_NK = r"regexp_replace(regexp_replace(replace({c}, chr(160), ' '), '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x85\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+', ' ', 'g')"

FIRST_CENTROIDS_SQL = f"""
SELECT {_NK.format(c='country')} AS country, {_NK.format(c='admin1')} AS admin1,
       arg_min(centroid_latitude, (country, admin1, week)) AS lat,
       arg_min(centroid_longitude, (country, admin1, week)) AS lon
FROM panel WHERE centroid_latitude IS NOT NULL AND centroid_longitude IS NOT NULL
GROUP BY 1, 2
"""

LATEST_CENTROIDS_SQL = """
SELECT country, admin1, arg_max({'lat': centroid_latitude, 'lon': centroid_longitude}, week).lat AS lat,
       arg_max({'lat': centroid_latitude, 'lon': centroid_longitude}, week).lon AS lon
FROM panel GROUP BY 1, 2
"""

TIME_SERIES_REPORT_SQL = f"""
WITH fc AS ({FIRST_CENTROIDS_SQL}),
m AS (SELECT {_NK.format(c='country')} AS country, {_NK.format(c='admin1')} AS admin1, merged.* EXCLUDE (country, admin1) FROM merged)
SELECT m.country, m.admin1, m.week, m.total_events, m.total_fatalities, m.population_exposure,
       m.centroid_latitude, m.centroid_longitude, m.events_4w_sum, m.fatalities_4w_sum, m.fatalities_next_week,
       m.severity_label_next_week, m.severity_band_next_week, m.gdelt_violence_count_30d,
       m.gdelt_protest_count_30d, m.gdelt_rebellion_count_30d, fc.lat, fc.lon
FROM m LEFT JOIN fc ON m.country = fc.country AND m.admin1 = fc.admin1
"""

LATEST_WEEK_REPORT_SQL = f"""
WITH r AS ({TIME_SERIES_REPORT_SQL}) SELECT * FROM r WHERE week = (SELECT max(week) FROM r)
"""

TOP_COUNTRIES_SQL = f"""
WITH r AS ({TIME_SERIES_REPORT_SQL}),
t AS (SELECT country FROM r GROUP BY country ORDER BY count(*) DESC, country LIMIT 12)
SELECT * FROM r WHERE country IN (SELECT country FROM t)
"""

DEMO_REPORTS_SQL = f"""
WITH r AS ({TIME_SERIES_REPORT_SQL}),
w AS (SELECT DISTINCT week FROM r ORDER BY week DESC LIMIT 2),
rw AS (SELECT * FROM r WHERE week IN (SELECT week FROM w)),
t AS (SELECT country FROM rw GROUP BY country ORDER BY count(*) DESC, country LIMIT 12)
SELECT * FROM rw WHERE country IN (SELECT country FROM t) AND lat IS NOT NULL AND lon IS NOT NULL
"""
