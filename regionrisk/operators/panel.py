"""The region-week panel: weekly roll-up, trailing sums and the next-week target.

Plan shape: a hash aggregate with map-side partial aggregation on
(country, admin1, week) -- hot regions and weeks are combined before the
shuffle -- then one window node clustered by (country, admin1) that computes
the trailing sums and the lead together.  Window partitions hold one row per
present week of a region, so their size is bounded by the calendar, not by the
number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.severity import label_to_band, severity_label

REGION = ["country", "admin1"]
PANEL_KEY = ["country", "admin1", "week"]

PANEL_COLUMNS = [
    "country", "admin1", "week", "total_events", "total_fatalities", "population_exposure",
    "centroid_latitude", "centroid_longitude", "events_4w_sum", "fatalities_4w_sum",
    "fatalities_next_week", "severity_label_next_week", "severity_band_next_week",
]


def weekly_rollup(rows: DataFrame) -> DataFrame:
    """One row per (country, admin1, week) of cleaned rows with non-null keys.

    Sums of events and fatalities, the maximum exposure and the plain mean of
    each centroid over its non-null values.
    """
    return (
        rows.where(F.col("country").isNotNull() & F.col("admin1").isNotNull() & F.col("week").isNotNull())
        .groupBy(*PANEL_KEY)
        .agg(
            F.sum("events").cast("double").alias("total_events"),
            F.sum("fatalities").cast("double").alias("total_fatalities"),
            F.max("population_exposure").cast("double").alias("population_exposure"),
            F.avg("centroid_latitude").alias("centroid_latitude"),
            F.avg("centroid_longitude").alias("centroid_longitude"),
        )
    )


def add_trailing_features(weekly: DataFrame, n_rows: int = 4) -> DataFrame:
    """Trailing sums over the previous ``n_rows`` rows and the next row's fatalities.

    Rows are present weeks: a gap is not filled, so "previous four" reaches
    further back across gaps.  The first row of a region gets 0 sums and the
    last row a null target.
    """
    w = Window.partitionBy(*REGION).orderBy("week")
    trailing = w.rowsBetween(-n_rows, -1)
    nxt = F.lead("total_fatalities", 1).over(w)
    out = weekly.select(
        "*",
        F.coalesce(F.sum("total_events").over(trailing), F.lit(0.0)).alias("events_4w_sum"),
        F.coalesce(F.sum("total_fatalities").over(trailing), F.lit(0.0)).alias("fatalities_4w_sum"),
        nxt.alias("fatalities_next_week"),
    )
    label = severity_label(F.col("fatalities_next_week"))
    return out.withColumn("severity_label_next_week", label).withColumn(
        "severity_band_next_week", label_to_band(F.col("severity_label_next_week"))
    ).select(*PANEL_COLUMNS)


def region_week_features(clean_rows: DataFrame) -> DataFrame:
    """The panel: weekly roll-up plus trailing four-row sums and next-week severity."""
    return add_trailing_features(weekly_rollup(clean_rows))


def panel_summary(panel: DataFrame) -> DataFrame:
    """One row: panel size and week range, and what the global newest week holds."""
    newest = panel.select(F.max("week")).scalar()
    at_newest = F.col("week") == newest
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count_if(at_newest).alias("newest_week_rows"),
        F.count_if(at_newest & F.col("fatalities_next_week").isNull()).alias("newest_week_missing_targets"),
        F.count_if(at_newest & F.col("centroid_latitude").isNotNull()).alias("newest_week_located"),
    )


def week_index(df: DataFrame) -> DataFrame:
    """Distinct weeks numbered 1.. in ascending order.

    The distinct weeks are a calendar-sized set, so one ordered window over them
    is cheap; join the result back rather than windowing over all rows.
    """
    weeks = df.where(F.col("week").isNotNull()).select("week").distinct()
    return weeks.select("week", F.row_number().over(Window.orderBy("week")).cast("int").alias("week_index"))


def last_weeks(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest distinct weeks of ``df`` (all of them when there are fewer)."""
    return df.where(F.col("week").isNotNull()).select("week").distinct().orderBy(F.col("week").desc()).limit(n)


def last_n_weeks(df: DataFrame, n: int = 8) -> DataFrame:
    """Rows of ``df`` in its last ``n`` distinct weeks; columns unchanged."""
    return df.join(F.broadcast(last_weeks(df, n)), "week", "left_semi").select(*df.columns)


def latest_week_rows(df: DataFrame) -> DataFrame:
    """Rows at the global newest week (one week for all regions)."""
    return df.where(F.col("week") == df.select(F.max("week")).scalar())


# Reference statement of the panel in DuckDB SQL over a cleaned-rows relation
# named ``clean_rows``.
WEEKLY_ROLLUP_SQL = """
SELECT country, admin1, week,
       sum(events)::DOUBLE AS total_events, sum(fatalities)::DOUBLE AS total_fatalities,
       max(population_exposure)::DOUBLE AS population_exposure,
       avg(centroid_latitude) AS centroid_latitude, avg(centroid_longitude) AS centroid_longitude
FROM clean_rows
WHERE country IS NOT NULL AND admin1 IS NOT NULL AND week IS NOT NULL
GROUP BY country, admin1, week
"""

REGION_WEEK_FEATURES_SQL = f"""
WITH weekly AS ({WEEKLY_ROLLUP_SQL}),
f AS (
  SELECT *,
    coalesce(sum(total_events) OVER w4, 0.0) AS events_4w_sum,
    coalesce(sum(total_fatalities) OVER w4, 0.0) AS fatalities_4w_sum,
    lead(total_fatalities) OVER w AS fatalities_next_week
  FROM weekly
  WINDOW w AS (PARTITION BY country, admin1 ORDER BY week),
         w4 AS (PARTITION BY country, admin1 ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
l AS (
  SELECT *, CASE WHEN fatalities_next_week IS NULL THEN NULL
                 WHEN fatalities_next_week = 0 THEN 'none'
                 WHEN fatalities_next_week BETWEEN 1 AND 5 THEN 'low'
                 WHEN fatalities_next_week BETWEEN 6 AND 20 THEN 'medium'
                 ELSE 'high' END AS severity_label_next_week
  FROM f
)
SELECT country, admin1, week, total_events, total_fatalities, population_exposure, centroid_latitude,
       centroid_longitude, events_4w_sum, fatalities_4w_sum, fatalities_next_week, severity_label_next_week,
       CASE severity_label_next_week WHEN 'none' THEN 0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END::INT
         AS severity_band_next_week
FROM l
"""

PANEL_SUMMARY_SQL = """
SELECT count(*) AS rows, min(week) AS first_week, max(week) AS last_week,
       count(*) FILTER (WHERE week = (SELECT max(week) FROM panel)) AS newest_week_rows,
       count(*) FILTER (WHERE week = (SELECT max(week) FROM panel) AND fatalities_next_week IS NULL)
         AS newest_week_missing_targets,
       count(*) FILTER (WHERE week = (SELECT max(week) FROM panel) AND centroid_latitude IS NOT NULL)
         AS newest_week_located
FROM panel
"""

WEEK_INDEX_SQL = """
SELECT week, (row_number() OVER (ORDER BY week))::INT AS week_index FROM (SELECT DISTINCT week FROM panel)
"""

LAST_N_WEEKS_SQL = """
SELECT * FROM panel WHERE week IN (SELECT DISTINCT week FROM panel ORDER BY week DESC LIMIT 8)
"""
