"""Self-contained DuckDB statements of the deterministic queries, over the input tables by name.

Each constant wraps a query's reference SQL (kept beside its operator) with the
upstream stages it reads, so it runs against nothing but the input tables.
Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from regionrisk.operators import cleaning, dashboard, features, media, panel, reports, signals
from regionrisk.sources import workbooks

_RAW = f"raw_rows AS ({workbooks.INGEST_LATEST_WORKBOOKS_SQL})"
_CLEAN = f"clean_rows AS ({cleaning.CLEAN_CONFLICT_ROWS_SQL})"
_PANEL = f"panel AS ({panel.REGION_WEEK_FEATURES_SQL})"
_MERGED = f"merged AS ({signals.MERGE_SIGNALS_SQL})"
_REPORT = f"report AS ({reports.TIME_SERIES_REPORT_SQL})"


def _with(ctes: list[str], stmt: str) -> str:
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({stmt})"


SYNC_NEW_WORKBOOKS = workbooks.SYNC_NEW_WORKBOOKS_SQL
LATEST_SNAPSHOTS = workbooks.LATEST_SNAPSHOTS_SQL
WORKBOOK_SCHEMA_CHECK = workbooks.WORKBOOK_SCHEMA_CHECK_SQL
INGEST_LATEST_WORKBOOKS = workbooks.INGEST_LATEST_WORKBOOKS_SQL
CLEAN_CONFLICT_ROWS = _with([_RAW], cleaning.CLEAN_CONFLICT_ROWS_SQL)
WEEKLY_ROLLUP = _with([_RAW, _CLEAN], panel.WEEKLY_ROLLUP_SQL)
REGION_WEEK_FEATURES = _with([_RAW, _CLEAN], panel.REGION_WEEK_FEATURES_SQL)
SIGNALS_LATEST = signals.SIGNALS_LATEST_SQL
SIGNALS_SUMMED = signals.SIGNALS_SUMMED_SQL
SIGNAL_DUPLICATE_KEYS = signals.SIGNAL_DUPLICATE_KEYS_SQL
MERGE_SIGNALS = _with([_RAW, _CLEAN, _PANEL], signals.MERGE_SIGNALS_SQL)
MISSING_BY_COUNTRY = _with([_RAW, _CLEAN, _PANEL], signals.MISSING_BY_COUNTRY_SQL)
MISSING_BY_WEEK = _with([_RAW, _CLEAN, _PANEL], signals.MISSING_BY_WEEK_SQL)
CLASS_DISTRIBUTION = _with([_RAW, _CLEAN, _PANEL], signals.CLASS_DISTRIBUTION_SQL)
FIRST_CENTROIDS = _with([_RAW, _CLEAN, _PANEL], reports.FIRST_CENTROIDS_SQL)
LATEST_CENTROIDS = _with([_RAW, _CLEAN, _PANEL], reports.LATEST_CENTROIDS_SQL)
TIME_SERIES_REPORT = _with([_RAW, _CLEAN, _PANEL, _MERGED], reports.TIME_SERIES_REPORT_SQL)
BACKFILL_COORDINATES = TIME_SERIES_REPORT
LATEST_WEEK_REPORT = _with([_RAW, _CLEAN, _PANEL, _MERGED], reports.LATEST_WEEK_REPORT_SQL)
TOP_COUNTRIES = _with([_RAW, _CLEAN, _PANEL, _MERGED], reports.TOP_COUNTRIES_SQL)
DEMO_REPORTS = _with([_RAW, _CLEAN, _PANEL, _MERGED], reports.DEMO_REPORTS_SQL)
DASHBOARD_ROWS = _with([_RAW, _CLEAN, _PANEL, _MERGED, _REPORT], dashboard.DASHBOARD_ROWS_SQL)
DASHBOARD_VIEW = _with([_RAW, _CLEAN, _PANEL, _MERGED, _REPORT], dashboard.DASHBOARD_VIEW_SQL)
DASHBOARD_STATS = _with([_RAW, _CLEAN, _PANEL, _MERGED, _REPORT], dashboard.DASHBOARD_STATS_SQL)
DASHBOARD_MARKERS = _with([_RAW, _CLEAN, _PANEL, _MERGED, _REPORT], dashboard.DASHBOARD_MARKERS_SQL)
TOP_RISKS = _with([_RAW, _CLEAN, _PANEL, _MERGED, _REPORT], dashboard.TOP_RISKS_SQL)
REGION_LOOKUP = _with([_RAW, _CLEAN, _PANEL, _MERGED, _REPORT], dashboard.REGION_LOOKUP_SQL)

TIMELINE_TOTALS = media.TIMELINE_TOTALS_SQL
RESOLVE_RESPONSES = media.RESOLVE_RESPONSES_SQL
PANEL_SUMMARY = _with([_RAW, _CLEAN, _PANEL], panel.PANEL_SUMMARY_SQL)
WEEK_INDEX = _with([_RAW, _CLEAN, _PANEL], panel.WEEK_INDEX_SQL)
LAST_N_WEEKS = _with([_RAW, _CLEAN, _PANEL], panel.LAST_N_WEEKS_SQL)
SIGNAL_WORK_UNITS = _with([_RAW, _CLEAN, _PANEL], media.SIGNAL_WORK_UNITS_SQL)
PENDING_WORK_UNITS = _with([_RAW, _CLEAN, _PANEL], media.PENDING_WORK_UNITS_SQL)
MERGE_SUMMARY = _with([_RAW, _CLEAN, _PANEL], signals.MERGE_SUMMARY_SQL)
SIGNAL_FRESHNESS = _with([_RAW, _CLEAN, _PANEL], signals.SIGNAL_FRESHNESS_SQL)
MODEL_FEATURES = _with([_RAW, _CLEAN, _PANEL, _MERGED], features.MODEL_FEATURES_SQL)
SCORING_FEATURES = _with([_RAW, _CLEAN, _PANEL, _MERGED], features.SCORING_FEATURES_SQL)
WEEK_SPLIT = _with([_RAW, _CLEAN, _PANEL, _MERGED], features.WEEK_SPLIT_SQL)
POSITION_SPLIT = _with([_RAW, _CLEAN, _PANEL, _MERGED], features.POSITION_SPLIT_SQL)
CLASS_WEIGHTS = _with([_RAW, _CLEAN, _PANEL, _MERGED], features.CLASS_WEIGHTS_SQL)

# Query name -> statement, for every query with a reference statement.
BY_QUERY = {
    "sync_new_workbooks": SYNC_NEW_WORKBOOKS,
    "latest_snapshots": LATEST_SNAPSHOTS,
    "workbook_schema_check": WORKBOOK_SCHEMA_CHECK,
    "ingest_latest_workbooks": INGEST_LATEST_WORKBOOKS,
    "clean_conflict_rows": CLEAN_CONFLICT_ROWS,
    "weekly_rollup": WEEKLY_ROLLUP,
    "region_week_features": REGION_WEEK_FEATURES,
    "signals_latest": SIGNALS_LATEST,
    "signals_summed": SIGNALS_SUMMED,
    "signal_duplicate_keys": SIGNAL_DUPLICATE_KEYS,
    "merge_signals": MERGE_SIGNALS,
    "missing_by_country": MISSING_BY_COUNTRY,
    "missing_by_week": MISSING_BY_WEEK,
    "class_distribution": CLASS_DISTRIBUTION,
    "first_centroids": FIRST_CENTROIDS,
    "latest_centroids": LATEST_CENTROIDS,
    "backfill_coordinates": BACKFILL_COORDINATES,
    "time_series_report": TIME_SERIES_REPORT,
    "latest_week_report": LATEST_WEEK_REPORT,
    "top_countries": TOP_COUNTRIES,
    "demo_reports": DEMO_REPORTS,
    "dashboard_rows": DASHBOARD_ROWS,
    "dashboard_view": DASHBOARD_VIEW,
    "dashboard_stats": DASHBOARD_STATS,
    "dashboard_markers": DASHBOARD_MARKERS,
    "top_risks": TOP_RISKS,
    "region_lookup": REGION_LOOKUP,
    "panel_summary": PANEL_SUMMARY,
    "week_index": WEEK_INDEX,
    "last_n_weeks": LAST_N_WEEKS,
    "signal_work_units": SIGNAL_WORK_UNITS,
    "pending_work_units": PENDING_WORK_UNITS,
    "merge_summary": MERGE_SUMMARY,
    "signal_freshness": SIGNAL_FRESHNESS,
    "model_features": MODEL_FEATURES,
    "scoring_features": SCORING_FEATURES,
    "week_split": WEEK_SPLIT,
    "position_split": POSITION_SPLIT,
    "class_weights": CLASS_WEIGHTS,
    "timeline_totals": TIMELINE_TOTALS,
    "resolve_responses": RESOLVE_RESPONSES,
}
