"""Table queries behind the interactive risk dashboard.

A session prepares the report rows once (``dashboard_rows``, worth caching) and
then re-runs ``dashboard_view`` and its dependent queries on each input change.
All of them are filters, small aggregates and bounded top-k queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.operators.panel import week_index

_TRIM_RE = r"^[ \t\n]+|[ \t\n]+$"

# Marker style per severity: colour and radius; anything else is 'other'.
MARKER_STYLE = {
    "high": ("#ef4444", 10),
    "medium": ("#f59e0b", 8),
    "low": ("#3b82f6", 6),
}
OTHER_STYLE = ("#52525b", 4)

# Severity rank for ordering; null and unknown severities rank below all.
SEVERITY_RANK = {"none": 0, "low": 1, "medium": 2, "high": 3}


def _trim(c):
    return F.regexp_replace(c, _TRIM_RE, "")


def dashboard_rows(report: DataFrame, severity_col: str = "severity_label_next_week") -> DataFrame:
    """Upper-cased, trimmed keys, the observed severity, located rows only.

    ``severity_col`` is the label shown; by default the observed next-week label
    (null for the newest week).  A report without that column shows 'none'.
    """
    sev = _trim(F.lower(F.col(severity_col))) if severity_col in report.columns else F.lit("none")
    return report.select(
        _trim(F.upper(F.col("country"))).alias("country"),
        _trim(F.upper(F.col("admin1"))).alias("admin1"),
        F.col("week").cast("date").alias("week"),
        sev.alias("severity"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def dashboard_view(rows: DataFrame, week_idx: int | None = None, search: str = "", only_high: bool = False) -> DataFrame:
    """Rows of one week (1 = earliest; default the last), an optional regex search and high-only switch."""
    if week_idx is None:
        view = rows.where(F.col("week") == rows.select(F.max("week")).scalar())
    else:
        chosen = week_index(rows).where(F.col("week_index") == int(week_idx)).select("week")
        view = rows.join(F.broadcast(chosen), "week", "left_semi")
    s = (search or "").strip()
    if s:
        pat = s.upper()
        view = view.where(F.col("country").rlike(pat) | F.col("admin1").rlike(pat))
    if only_high:
        view = view.where(F.col("severity") == "high")
    return view.select(*rows.columns)


def dashboard_stats(view: DataFrame) -> DataFrame:
    """Week label ('Jan 03'), rows, high rows and at-risk rows (not 'none'; null counts in neither)."""
    return view.agg(
        F.date_format(F.max("week"), "MMM dd").alias("week_label"),
        F.count(F.lit(1)).alias("regions"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") != "none").alias("at_risk"),
    )


def region_lookup(view: DataFrame, chosen: DataFrame) -> DataFrame:
    """Coordinates of the first view row, in (country, admin1) order, matching a chosen region.

    ``chosen`` holds the selected (country, admin1), normally one row.
    """
    hit = view.join(chosen.select("country", "admin1").limit(1), ["country", "admin1"], "left_semi")
    return hit.orderBy("country", "admin1").limit(1).select("lat", "lon")


def dashboard_markers(view: DataFrame) -> DataFrame:
    """Colour, radius, popup and region id per view row."""
    sev = F.col("severity")
    color = F.lit(OTHER_STYLE[0])
    radius = F.lit(OTHER_STYLE[1])
    for name in reversed(list(MARKER_STYLE)):
        c, r = MARKER_STYLE[name]
        color = F.when(sev == name, F.lit(c)).otherwise(color)
        radius = F.when(sev == name, F.lit(r)).otherwise(radius)
    popup = F.concat(
        F.lit("<b>"), F.coalesce(F.col("country"), F.lit("NA")), F.lit("</b><br>"),
        F.coalesce(F.col("admin1"), F.lit("NA")), F.lit("<br><b>Risk:</b> "),
        F.coalesce(F.upper(sev), F.lit("NA")),
    )
    region_id = F.concat(F.coalesce(F.col("country"), F.lit("NA")), F.lit("|"), F.coalesce(F.col("admin1"), F.lit("NA")))
    return view.select(
        "country", "admin1", color.alias("color"), radius.cast("int").alias("radius"),
        popup.alias("popup"), region_id.alias("region_id"), "lat", "lon",
    )


def severity_rank(sev):
    m = F.create_map(*[e for k, v in SEVERITY_RANK.items() for e in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, sev)


def top_risks(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` riskiest view rows by severity rank, ties by country then admin1."""
    ranked = view.select("country", "admin1", "severity", severity_rank(F.col("severity")).alias("_rank"))
    order = [F.col("_rank").desc_nulls_last(), F.col("country").asc(), F.col("admin1").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "country", "admin1", "severity",
    )


# Reference statements in DuckDB SQL over a report relation named ``report``.
DASHBOARD_ROWS_SQL = r"""
SELECT regexp_replace(upper(country), '^[ \t\n]+|[ \t\n]+$', '', 'g') AS country,
       regexp_replace(upper(admin1), '^[ \t\n]+|[ \t\n]+$', '', 'g') AS admin1,
       week::DATE AS week,
       regexp_replace(lower(severity_label_next_week), '^[ \t\n]+|[ \t\n]+$', '', 'g') AS severity,
       lat, lon
FROM report WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

DASHBOARD_VIEW_SQL = f"""
WITH d AS ({DASHBOARD_ROWS_SQL}) SELECT * FROM d WHERE week = (SELECT max(week) FROM d)
"""

DASHBOARD_STATS_SQL = f"""
WITH v AS ({DASHBOARD_VIEW_SQL})
SELECT strftime(max(week), '%b %d') AS week_label, count(*) AS regions,
       count(*) FILTER (WHERE severity = 'high') AS high, count(*) FILTER (WHERE severity <> 'none') AS at_risk
FROM v
"""

DASHBOARD_MARKERS_SQL = f"""
WITH v AS ({DASHBOARD_VIEW_SQL})
SELECT country, admin1,
       CASE severity WHEN 'high' THEN '#ef4444' WHEN 'medium' THEN '#f59e0b' WHEN 'low' THEN '#3b82f6' ELSE '#52525b' END AS color,
       CASE severity WHEN 'high' THEN 10 WHEN 'medium' THEN 8 WHEN 'low' THEN 6 ELSE 4 END::INT AS radius,
       '<b>' || country || '</b><br>' || admin1 || '<br><b>Risk:</b> ' || coalesce(upper(severity), 'NA') AS popup,
       country || '|' || admin1 AS region_id, lat, lon
FROM v
"""

TOP_RISKS_SQL = f"""
WITH v AS ({DASHBOARD_VIEW_SQL}),
r AS (SELECT *, CASE severity WHEN 'none' THEN 0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END AS rk FROM v)
SELECT (row_number() OVER (ORDER BY rk DESC NULLS LAST, country, admin1))::INT AS position, country, admin1, severity
FROM r ORDER BY rk DESC NULLS LAST, country, admin1 LIMIT 10
"""

REGION_LOOKUP_SQL = f"""
WITH v AS ({DASHBOARD_VIEW_SQL}), t AS ({TOP_RISKS_SQL})
SELECT lat, lon FROM v WHERE (country, admin1) IN (SELECT (country, admin1) FROM t WHERE position = 1)
ORDER BY country, admin1 LIMIT 1
"""
