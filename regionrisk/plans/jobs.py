"""Every query of the library as a job of (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs compose the
operators lazily; jobs with state (ingest runs, streams, model bundles) write
below a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.operators import (
    articles, backtests, calibration, cleaning, dashboard, evaluation, explanations, features, ingest_runs, maps, media, models,
    panel, panel_updates, region_names, reports, revisions, signals,
)
from regionrisk.session import fresh_state_dir, temporary_table
from regionrisk.sources import workbooks
from regionrisk.sources.tables import read_table
from regionrisk.sources.writers import write_jsonl
from regionrisk.streaming import articles as stream_articles
from regionrisk.streaming import responses as stream_responses

log = logging.getLogger(__name__)

#: Bytes of landed files that a stream takes at a time.  Small files share a batch, so batches follow the data, not the files.
LANDED_BYTES = 256 << 20


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df``, a result of its job, as the table ``name`` in a new folder on shared storage and read it from there.

    Stages that only the job itself reads more than once are temporary tables instead.
    """
    path = fresh_state_dir(df.sparkSession, name)
    df.write.parquet(path)
    log.info("wrote %s to %s", name, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _clean(spark, data_dir):
    return cleaning.clean_conflict_rows(
        workbooks.ingest_latest_workbooks(_t(spark, data_dir, "conflict_rows"), _t(spark, data_dir, "workbook_files")))


def _merge(spark, data_dir, panel_rows):
    return signals.merge_signals(panel_rows, signals_latest(spark, data_dir), _t(spark, data_dir, "country_renames"))


def _merged(spark, data_dir, panel_rows=None):
    """The merged table; it reads the panel once, so only callers that need the panel too have it written."""
    rows = panel.region_week_features(_clean(spark, data_dir)) if panel_rows is None else panel_rows
    return temporary_table(_merge(spark, data_dir, rows), "merged")


def _panel(spark, data_dir):
    return temporary_table(panel.region_week_features(_clean(spark, data_dir)), "panel")


def _report(spark, data_dir, write=temporary_table):
    """The report in ranges of weeks, so that queries on one week read only the files that hold it."""
    p = _panel(spark, data_dir)
    report = reports.backfill_coordinates(_merge(spark, data_dir, p), p)
    return write(report.repartitionByRange("week", "country", "admin1"), "report")


# -- workbooks and panel -----------------------------------------------------

def sync_new_workbooks(spark, data_dir):
    """Copy new workbooks into the raw folder's listing, which is written; one row per candidate file."""
    listing = _t(spark, data_dir, "workbook_files")
    sync = _written(workbooks.sync_new_workbooks(listing), "sync")
    counts = workbooks.sync_counts(sync).first()
    log.info("sync: %s new, %s skipped, %s seen", counts["new"], counts["skipped"], counts["seen"])
    _written(workbooks.apply_sync(listing, sync), "listing")
    return sync


def latest_snapshots(spark, data_dir):
    return workbooks.latest_snapshots(_t(spark, data_dir, "workbook_files"))


def workbook_schema_check(spark, data_dir):
    listing = _t(spark, data_dir, "workbook_files")
    return workbooks.workbook_schema_check(listing, workbooks.latest_snapshots(listing))


def ingest_latest_workbooks(spark, data_dir):
    listing = _t(spark, data_dir, "workbook_files")
    workbooks.report_skipped(workbooks.workbook_schema_check(listing, workbooks.latest_snapshots(listing)))
    return _written(workbooks.ingest_latest_workbooks(_t(spark, data_dir, "conflict_rows"), listing), "raw")


def quarantine_conflict_rows(spark, data_dir):
    """Rows of the newest usable workbooks that need correction at their source, with the cells at fault."""
    rows = workbooks.latest_usable_rows(_t(spark, data_dir, "conflict_rows"), _t(spark, data_dir, "workbook_files"))
    return _written(cleaning.faulty_rows(rows), "quarantine")


def snapshot_revisions(spark, data_dir):
    """Region-weeks that the newest workbook of a source region adds, removes or revises."""
    pairs = revisions.snapshot_pairs(_t(spark, data_dir, "workbook_files"))
    return revisions.snapshot_revisions(_t(spark, data_dir, "conflict_rows"), pairs)


def clean_conflict_rows(spark, data_dir):
    return _written(_clean(spark, data_dir), "clean")


def weekly_rollup(spark, data_dir):
    return panel.weekly_rollup(_clean(spark, data_dir))


def region_week_features(spark, data_dir):
    return _written(panel.region_week_features(_clean(spark, data_dir)), "panel")


def apply_new_workbooks(spark, data_dir):
    """Copy new workbooks into the raw folder's listing and update the stored panel; the region-weeks that differ."""
    rows, listing = _t(spark, data_dir, "conflict_rows"), _t(spark, data_dir, "workbook_files")
    root = fresh_state_dir(spark, "stored-panel")
    first = temporary_table(panel_updates.panel_of(rows, listing), "panel")
    panel_updates.store_regions(first, first.select(*panel.REGION).distinct(), root)
    updated = _written(workbooks.apply_sync(listing, workbooks.sync_new_workbooks(listing)), "listing")
    return panel_updates.update_panel(rows, listing, updated, root)


def reconcile_region_spellings(spark, data_dir):
    """Regions whose history is split over several spellings, with one spelling proposed for each."""
    return _written(region_names.reconciled_spellings(_panel(spark, data_dir)), "region-spellings")


def panel_summary(spark, data_dir):
    return panel.panel_summary(_panel(spark, data_dir))


def week_index(spark, data_dir):
    return panel.week_index(_panel(spark, data_dir))


def last_n_weeks(spark, data_dir):
    return panel.last_n_weeks(_panel(spark, data_dir), 8)


# -- signal log and merge ----------------------------------------------------

def _normalised_signals(spark, data_dir):
    return signals.normalise_signal_rows(_t(spark, data_dir, "signal_rows"), _t(spark, data_dir, "country_renames"))


def signals_latest(spark, data_dir):
    return signals.signals_latest(_normalised_signals(spark, data_dir))


def signals_summed(spark, data_dir):
    return signals.signals_summed(_normalised_signals(spark, data_dir))


def signal_duplicate_keys(spark, data_dir):
    return signals.signal_duplicate_keys(_normalised_signals(spark, data_dir))


def merge_signals(spark, data_dir):
    merged = _written(_merge(spark, data_dir, panel.region_week_features(_clean(spark, data_dir))), "merged")
    signals.missing_by_country(merged).show(truncate=False)
    return merged


def missing_by_country(spark, data_dir):
    return signals.missing_by_country(_merged(spark, data_dir))


def missing_by_week(spark, data_dir):
    return signals.missing_by_week(_merge(spark, data_dir, panel.region_week_features(_clean(spark, data_dir))))


def merge_summary(spark, data_dir):
    p = _panel(spark, data_dir)
    return signals.merge_summary(p, _t(spark, data_dir, "signal_rows"), signals_latest(spark, data_dir),
                                 _merged(spark, data_dir, p))


def signal_freshness(spark, data_dir):
    p = _panel(spark, data_dir)
    return signals.signal_freshness(p, _merged(spark, data_dir, p))


def class_distribution(spark, data_dir):
    return signals.class_distribution(_merge(spark, data_dir, panel.region_week_features(_clean(spark, data_dir))))


# -- media ingest --------------------------------------------------------------

def signal_work_units(spark, data_dir):
    return media.signal_work_units(_panel(spark, data_dir))


def pending_work_units(spark, data_dir):
    return media.pending_work_units(signal_work_units(spark, data_dir), _t(spark, data_dir, "work_done"))


def timeline_totals(spark, data_dir):
    return media.timeline_totals(_t(spark, data_dir, "media_responses"))


def resolve_responses(spark, data_dir):
    return media.resolve_responses(_t(spark, data_dir, "media_responses"))


def reuse_cached_counts(spark, data_dir):
    """Counts of the next units by topic; fresh ones are added to the count cache."""
    counts = _written(media.reuse_cached_counts(
        pending_work_units(spark, data_dir), _t(spark, data_dir, "topic_terms"),
        _t(spark, data_dir, "count_cache"), resolve_responses(spark, data_dir)), "unit-counts")
    ingest_runs.record_counts(_media_state(spark, data_dir), counts)
    return counts


def _media_state(spark, data_dir):
    return ingest_runs.MediaIngestState(
        spark, fresh_state_dir(spark, "media-ingest"), _t(spark, data_dir, "signal_rows"),
        _t(spark, data_dir, "work_done"), _t(spark, data_dir, "count_cache"))


def media_ingest_run(spark, data_dir):
    return ingest_runs.media_ingest_run(_media_state(spark, data_dir), signal_work_units(spark, data_dir),
                                        _t(spark, data_dir, "media_responses"), _t(spark, data_dir, "topic_terms"))


def drain_media_backlog(spark, data_dir):
    return ingest_runs.drain_media_backlog(_media_state(spark, data_dir), signal_work_units(spark, data_dir),
                                           _t(spark, data_dir, "media_responses"), _t(spark, data_dir, "topic_terms"))


def drain_ready_units(spark, data_dir, units_per_run: int = 500):
    """Process every unit that has all its counts, in runs of any size; units that wait for a count hold up no other."""
    topics = spark.createDataFrame([(t,) for t in media.TOPICS], "topic STRING")
    return ingest_runs.drain_media_backlog(
        _media_state(spark, data_dir), temporary_table(signal_work_units(spark, data_dir), "work-units"),
        _t(spark, data_dir, "media_responses"), topics, units_per_run, ready_only=True).drop("run")


def repair_media_gaps(spark, data_dir):
    """Country-weeks whose media counts are missing or all zero, repaired from landed responses where possible."""
    return ingest_runs.repair_media_gaps(_media_state(spark, data_dir), _merged(spark, data_dir),
                                         _t(spark, data_dir, "media_responses"))


def incremental_signals(spark, data_dir):
    """Stream the landed responses table, in batches of bounded size, into the signal log."""
    landing = f"{data_dir.rstrip('/')}/media_responses.parquet*"
    emitted = stream_responses.incremental_signals(spark, landing, fresh_state_dir(spark, "incremental-signals"),
                                                   _t(spark, data_dir, "country_aliases"), max_bytes_per_trigger=LANDED_BYTES)
    ingest_runs.record_signals(_media_state(spark, data_dir), emitted)
    return emitted


def topic_counts(spark, data_dir):
    return articles.topic_counts(_t(spark, data_dir, "articles"), signal_work_units(spark, data_dir),
                                 _t(spark, data_dir, "topic_terms"), _t(spark, data_dir, "country_aliases"))


def evidence_articles(spark, data_dir):
    """The ten most telling articles behind each unit's count, by topic."""
    found = _t(spark, data_dir, "articles")
    matches = articles.unit_article_matches(found, signal_work_units(spark, data_dir), _t(spark, data_dir, "topic_terms"),
                                            _t(spark, data_dir, "country_aliases"))
    return articles.evidence_articles(matches, found, _t(spark, data_dir, "topic_terms"))


def signals_from_articles(spark, data_dir):
    wide = _written(articles.signals_from_articles(topic_counts(spark, data_dir)), "article-signals")
    ingest_runs.record_signals(_media_state(spark, data_dir), wide)
    return wide


def streaming_topic_counts(spark, data_dir):
    """Stream the articles table, in batches of bounded size, into per-unit topic counts."""
    landing = f"{data_dir.rstrip('/')}/articles.parquet*"
    return stream_articles.streaming_topic_counts(
        spark, landing, fresh_state_dir(spark, "topic-stream"), signal_work_units(spark, data_dir),
        _t(spark, data_dir, "topic_terms"), _t(spark, data_dir, "country_aliases"), max_bytes_per_trigger=LANDED_BYTES)


# -- models --------------------------------------------------------------------

def model_features(spark, data_dir):
    return features.model_features(_merge(spark, data_dir, panel.region_week_features(_clean(spark, data_dir))))


def week_split(spark, data_dir):
    split = _written(features.week_split(temporary_table(model_features(spark, data_dir), "features")), "week-split")
    _report_split(split)
    return split


def _report_split(split):
    for r in features.split_report(split).collect():  # a row for each side
        log.info("%s: %s weeks (%s to %s), %s rows", r["split"], r["weeks"], r["first_week"], r["last_week"], r["rows"])


def position_split(spark, data_dir):
    labelled = _merged(spark, data_dir).where(F.col("severity_band_next_week").isNotNull())
    return features.position_split(labelled)


def _split_table(spark, data_dir, merged=None):
    feats = model_features(spark, data_dir) if merged is None else features.model_features(merged)
    return temporary_table(features.with_week_split(temporary_table(feats, "features")), "model-table")


def class_weights(spark, data_dir):
    return features.class_weights(_split_table(spark, data_dir).where(F.col("split") == "train"))


def scoring_features(spark, data_dir):
    return features.scoring_features(_merged(spark, data_dir))


def severity_bundle(spark, data_dir, rounds: int = models.BOOST_ROUNDS,
                    merged: DataFrame | None = None) -> tuple[DataFrame, models.SeverityBundle, str]:
    """Train the severity model on the earlier weeks; the split table, the bundle and the new folder it was saved to."""
    table = _split_table(spark, data_dir, merged)
    bundle = models.train_boosted(table.where(F.col("split") == "train"), rounds=rounds)
    path = fresh_state_dir(spark, "severity-bundle")
    models.save_bundle(bundle, path)
    return table, bundle, path


def train_severity_model(spark, data_dir, rounds: int = models.BOOST_ROUNDS):
    """Predictions on the later weeks; importance and metrics are written and shown beside them."""
    table, bundle, path = severity_bundle(spark, data_dir, rounds)
    held = _written(models.holdout_predictions(bundle, table.where(F.col("split") == "test")), "holdout-predictions")
    _written(models.feature_importance(spark, path), "feature-importance")
    scored = held.select(F.col(features.TARGET).alias("actual"), F.col("predicted_severity").alias("predicted"),
                         F.col("high_risk_probability").alias("score"))
    for metric in (evaluation.classification_report, evaluation.confusion_matrix, evaluation.threshold_sweep,
                   evaluation.roc_auc, evaluation.average_precision):
        metric(scored).show(truncate=False)
    return held


def train_risk_flag_model(spark, data_dir):
    """Regions at risk of a high next week, for the later weeks and the newest one, by a model of the earlier weeks."""
    merged = _merged(spark, data_dir)
    table = _split_table(spark, data_dir, merged)
    bundle = models.train_risk_flag(table.where(F.col("split") == "train"))
    models.save_bundle(bundle, fresh_state_dir(spark, "risk-flag-bundle"))
    weeks = table.where(F.col("split") == "test").select("week").union(merged.select(F.max("week"))).distinct()
    scored = merged.join(weeks, "week", "left_semi").select(*merged.columns)
    flags = _written(models.flag_risks(bundle, features.scored_rows(scored, bundle.per_capita)), "risk-flags")
    later = table.where(F.col("split") == "test").select(*features.KEYS)
    held = flags.join(later, features.KEYS, "left_semi").select(
        F.when(F.col("actual_high"), 3).otherwise(0).alias("actual"), F.col("high_risk_probability").alias("score"))
    evaluation.threshold_sweep(held, (bundle.threshold,)).show()
    evaluation.roc_auc(held).show()
    evaluation.average_precision(held).show()
    _written(panel.latest_week_rows(flags).where("flagged"), "regions-at-risk")
    return flags


def model_bundle_roundtrip(spark, data_dir, rounds: int = models.BOOST_ROUNDS):
    table, _, path = severity_bundle(spark, data_dir, rounds)
    pred = models.holdout_predictions(models.load_bundle(spark, path), table.where(F.col("split") == "test"))
    return pred.select(*features.KEYS, "predicted_severity", "high_risk_probability")


def feature_importance(spark, data_dir, rounds: int = models.BOOST_ROUNDS):
    _, _, path = severity_bundle(spark, data_dir, rounds)
    return models.feature_importance(spark, path)


def forecast_latest_week(spark, data_dir, rounds: int = models.BOOST_ROUNDS, panel_rows: DataFrame | None = None):
    """The newest week scored by the severity model; ``panel_rows`` is the panel, where the caller has it already."""
    p = _panel(spark, data_dir) if panel_rows is None else panel_rows
    merged = _merged(spark, data_dir, p)
    fresh = signals.signal_freshness(p, merged).first()
    if fresh is not None and fresh["merged_is_behind"]:
        log.warning("merged table lags the panel by %s days", fresh["lag_days"])
    _, _, path = severity_bundle(spark, data_dir, rounds, merged)
    bundle = models.load_bundle(spark, path)
    return _written(models.forecast(bundle, features.scoring_features(merged, bundle.per_capita)), "forecast")


def train_forest_model(spark, data_dir):
    labelled = _merged(spark, data_dir).where(F.col("severity_band_next_week").isNotNull())
    tab = temporary_table(features.with_position_split(labelled), "model-table")
    model = models.train_forest(tab.where(F.col("split") == "train"))
    models.save_forest(models.ForestBundle(model), fresh_state_dir(spark, "forest-model"))
    return models.forest_predictions(model, tab.where(F.col("split") == "test"))


def backtest_severity_forecasts(spark, data_dir, rounds: int = models.BOOST_ROUNDS):
    """The weekly forecast replayed over the later weeks, each by a model of what was known then."""
    merged = _merge(spark, data_dir, backtests.with_label_week(_panel(spark, data_dir)))
    table = temporary_table(backtests.replayed_rows(merged), "replayed-rows")
    later = table.where("split = 'test'")
    known = temporary_table(backtests.known_by(table, later.select(F.col("week").alias("as_of")).distinct()), "known-rows")
    trees = temporary_table(backtests.weekly_trees(known, rounds), "weekly-trees")
    forecasts = _written(backtests.backtest(later, trees, known.select("as_of", "train_rows").distinct()), "backtest")
    backtests.backtest_report(forecasts).show(100)
    return forecasts


def choose_severity_model(spark, data_dir, saved: dict[str, str] | None = None, rounds: int = models.BOOST_ROUNDS,
                          trees: int = models.FOREST_TREES):
    """Predictions of every saved model on the later weeks; the one with the best macro F1 forecasts the newest week.

    ``saved`` names the folders of further bundles to compare.
    """
    merged = _merged(spark, data_dir)
    labelled = temporary_table(features.with_week_split(merged.where(F.col("week").isNotNull() & F.col(features.TARGET).isNotNull())), "labelled-rows")
    with ThreadPoolExecutor(1) as beside:  # the boosters are few and long; the forest is fitted on the cores that they leave
        fitted = beside.submit(inheritable_thread_target(spark)(models.train_forest), labelled.where("split = 'train'"), trees=trees)
        _, _, path = severity_bundle(spark, data_dir, rounds, merged)
        forest = models.ForestBundle(fitted.result())
    forest_path = fresh_state_dir(spark, "forest-bundle")
    models.save_forest(forest, forest_path)
    bundles = {name: models.load_bundle(spark, at) for name, at in {"severity": path, "forest": forest_path, **(saved or {})}.items()}
    found = None
    for name, bundle in sorted(bundles.items()):  # a few named models
        own = models.predicted_bands(bundle, labelled.where("split = 'test'")).select(
            F.lit(name).alias("model"), *features.KEYS, F.col(features.TARGET).cast("int").alias(features.TARGET), "predicted_severity")
        found = own if found is None else found.unionByName(own)
    found = _written(found, "model-predictions")
    scores = models.macro_f1(found, features.TARGET, "predicted_severity", by=("model",)).orderBy(F.desc("macro_f1"), "model")
    scores.show()
    for name in bundles:
        evaluation.classification_report(found.where(F.col("model") == name).select(
            F.col(features.TARGET).alias("actual"), F.col("predicted_severity").alias("predicted"))).show()
    best = scores.first()
    chosen = best["model"] if best else min(bundles)
    newest = panel.latest_week_rows(merged)
    _written(models.predicted_bands(bundles[chosen], newest).select(*features.KEYS, "predicted_severity"), "chosen-forecast")
    return found.withColumn("chosen", F.col("model") == chosen)


def calibrate_risk_probability(spark, data_dir, rounds: int = models.BOOST_ROUNDS):
    """High-risk scores of the later weeks and the newest forecast, with the probability that past weeks give them."""
    merged = _merged(spark, data_dir)
    table, bundle, path = severity_bundle(spark, data_dir, rounds, merged)
    past = calibration.with_roles(table.where("split = 'test'")).withColumn("actual_high", F.col("label") == models.HIGH)
    coming = features.scored_rows(panel.latest_week_rows(merged).where(F.col(features.TARGET).isNull()), bundle.per_capita).withColumns(
        {"role": F.lit("forecast"), "actual_high": F.lit(None).cast("boolean")})
    columns = [*features.KEYS, "role", "actual_high"]
    scored = models.class_probabilities(bundle, past.select(*columns, *features.MODEL_FEATURES).unionByName(
        coming.select(*columns, *features.MODEL_FEATURES)))
    scored = temporary_table(scored.select(*columns, F.col("probability")[models.HIGH].alias("raw_probability")), "raw-probabilities")
    model = calibration.fit_calibration(scored)
    model.write().save(f"{path}/calibration")
    out = _written(calibration.calibrated(model, scored), "calibrated-probabilities")
    calibration.calibration_errors(out).show()
    return out


def explain_forecast(spark, data_dir, rounds: int = models.BOOST_ROUNDS):
    """How much each input raises or lowers the high-risk probability of every region in the newest week."""
    merged = _merged(spark, data_dir)
    table, bundle, _ = severity_bundle(spark, data_dir, rounds, merged)
    newest = panel.latest_week_rows(merged)
    _written(models.forecast(bundle, features.scored_rows(newest, bundle.per_capita)), "forecast")
    return _written(explanations.contributions(bundle, newest, explanations.typical_values(table.where("split = 'train'"))), "explanations")


# -- reports and dashboard -----------------------------------------------------

def first_centroids(spark, data_dir):
    return reports.first_centroids(_panel(spark, data_dir))


def latest_centroids(spark, data_dir):
    return reports.latest_centroids(_panel(spark, data_dir))


def backfill_coordinates(spark, data_dir):
    p = _panel(spark, data_dir)
    return reports.backfill_coordinates(_merged(spark, data_dir, p), p)


def time_series_report(spark, data_dir):
    return _report(spark, data_dir, _written).orderBy("country", "admin1", "week")


def latest_week_report(spark, data_dir):
    latest = _written(reports.latest_week_report(_report(spark, data_dir)), "latest-week")
    write_jsonl(latest, fresh_state_dir(spark, "latest-week-jsonl"))
    return latest


def top_countries(spark, data_dir):
    return reports.top_countries(_report(spark, data_dir), 12)


def demo_reports(spark, data_dir):
    demo = _written(reports.demo_reports(_report(spark, data_dir)), "demo-series")
    _written(reports.latest_week_report(demo), "demo-latest")
    return demo


def dashboard_rows(spark, data_dir):
    return dashboard.dashboard_rows(_report(spark, data_dir))


def dashboard_view(spark, data_dir):
    return dashboard.dashboard_view(dashboard_rows(spark, data_dir))


def dashboard_stats(spark, data_dir):
    return dashboard.dashboard_stats(dashboard_view(spark, data_dir))


def dashboard_markers(spark, data_dir):
    return dashboard.dashboard_markers(dashboard_view(spark, data_dir))


def top_risks(spark, data_dir):
    return dashboard.top_risks(dashboard_view(spark, data_dir))


def region_lookup(spark, data_dir):
    """Zoom coordinates for the region ranked first in the current view."""
    view = dashboard_view(spark, data_dir)
    return dashboard.region_lookup(view, dashboard.top_risks(view).where(F.col("position") == 1))


def forecast_markers_for(spark, data_dir, forecast: DataFrame, panel_rows: DataFrame | None = None) -> DataFrame:
    """Forecast markers located with each region's newest centroid."""
    return maps.forecast_markers(forecast, reports.latest_centroids(_panel(spark, data_dir) if panel_rows is None else panel_rows))


def write_layers(markers: DataFrame) -> DataFrame:
    """The markers by map layer, written as a table."""
    return _written(maps.risk_layers(markers), "risk-layers")


def forecast_markers(spark, data_dir):
    """Markers for the severity model's forecast of the newest week."""
    p = _panel(spark, data_dir)
    fc = forecast_latest_week(spark, data_dir, panel_rows=p).select(
        *features.KEYS, F.col("predicted_severity_label_next_week").alias("label"),
        F.col("predicted_confidence").alias("confidence"))
    markers = _written(forecast_markers_for(spark, data_dir, fc, p), "forecast-markers")
    write_layers(markers)
    return markers


def risk_layers(spark, data_dir):
    return write_layers(forecast_markers(spark, data_dir))


# -- whole-workflow jobs -------------------------------------------------------

def weekly_risk_refresh(spark, data_dir):
    """The full weekly refresh, written below a fresh folder; one row per written table."""
    from regionrisk.plans.refresh import weekly_risk_refresh as run
    return run(spark, data_dir)


def dashboard_session(spark, data_dir):
    """A scripted dashboard session: default view, a search, the high-only switch and the first week."""
    from regionrisk.plans.dashboard_session import DashboardInputs
    from regionrisk.plans.dashboard_session import dashboard_session as run
    changes = [DashboardInputs(), DashboardInputs(search="a"), DashboardInputs(only_high=True),
               DashboardInputs(week_idx=1)]
    return run(_report(spark, data_dir), changes)
