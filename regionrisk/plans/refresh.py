"""The weekly refresh: sync, ingest, clean, features, media, merge, train, forecast, reports.

Every stage reads the written output of the one before, so a failed stage is
rerun from stored tables and lineage never spans the whole refresh.  Outputs
land below ``out_dir``:

``listing``, ``raw``, ``clean``, ``panel``, ``media`` (ingest state),
``merged``, ``model_table``, ``bundle``, ``holdout_predictions``,
``feature_importance``, ``metrics/{classification_report,confusion_matrix,
threshold_sweep,curves}``, ``forecast``,
``reports/{series,latest,latest_jsonl,demo_series,demo_latest}`` and ``map_layers``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.operators import (
    articles, cleaning, evaluation, features, ingest_runs, maps, media, models, panel, reports, signals,
)
from regionrisk.session import fresh_state_dir
from regionrisk.sources import workbooks
from regionrisk.sources.tables import read_table
from regionrisk.sources.writers import write_jsonl, write_parquet

log = logging.getLogger(__name__)


def weekly_risk_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rounds: int = models.BOOST_ROUNDS, media_route: str = "responses") -> DataFrame:
    """Run the refresh over the tables of ``data_dir``; return one row per written table with its row count.

    ``media_route`` chooses where new media counts come from: landed API
    responses ('responses', one capped ingest run) or article topic counts
    ('articles').
    """
    out = (out_dir or fresh_state_dir(spark, "weekly-refresh")).rstrip("/")
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    written: list[tuple[str, str]] = []

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{out}/{name}"
        write_parquet(df, path)
        written.append((name, path))
        return spark.read.parquet(path)

    # 1 sync: copy new downloads into the raw listing.
    listing = t("workbook_files")
    sync = workbooks.sync_new_workbooks(listing)
    counts = workbooks.sync_counts(sync).first()
    log.info("sync: %s new, %s skipped, %s seen", counts["new"], counts["skipped"], counts["seen"])
    listing = save(workbooks.apply_sync(listing, sync), "listing")
    # 2 ingest: newest usable snapshot per region.
    chosen = workbooks.latest_snapshots(listing)
    workbooks.report_skipped(workbooks.workbook_schema_check(listing, chosen))
    raw = save(workbooks.ingest_latest_workbooks(t("conflict_rows"), listing), "raw")
    # 3 clean, 4 features.
    clean = save(cleaning.clean_conflict_rows(raw), "clean")
    pnl = save(panel.region_week_features(clean), "panel")
    # 5 media: one capped ingest run over the pending units.
    state = ingest_runs.MediaIngestState(spark, f"{out}/media", t("signal_rows"), t("work_done"), t("count_cache"))
    units = media.signal_work_units(pnl)
    if media_route == "articles":
        counts = articles.topic_counts(t("articles"), units, t("topic_terms"), t("country_aliases"))
        ingest_runs.record_signals(state, articles.signals_from_articles(counts))
    else:
        ingest_runs.media_ingest_run(state, units, t("media_responses"), t("topic_terms"))
    # 6 merge with the updated signal log.
    renames = t("country_renames")
    latest = signals.signals_latest(signals.normalise_signal_rows(state.signal_log(), renames))
    merged = save(signals.merge_signals(pnl, latest, renames), "merged")
    signals.missing_by_country(merged).show(truncate=False)
    # 7 train on earlier weeks, evaluate on later ones.
    feats = features.model_features(merged)
    tab = save(features.with_week_split(feats), "model_table")
    for r in features.split_report(tab).collect():
        log.info("%s: %s weeks (%s to %s), %s rows", r["split"], r["weeks"], r["first_week"], r["last_week"], r["rows"])
    bundle = models.train_boosted(tab.where(F.col("split") == "train"), rounds=rounds)
    models.save_bundle(bundle, f"{out}/bundle")
    hold = save(models.holdout_predictions(bundle, tab.where(F.col("split") == "test")), "holdout_predictions")
    save(models.feature_importance(spark, f"{out}/bundle"), "feature_importance")
    scored = hold.select(F.col("severity_band_next_week").alias("actual"), F.col("predicted_severity").alias("predicted"),
                         F.col("high_risk_probability").alias("score"))
    save(evaluation.classification_report(scored), "metrics/classification_report").show(truncate=False)
    save(evaluation.confusion_matrix(scored), "metrics/confusion_matrix").show()
    save(evaluation.threshold_sweep(scored), "metrics/threshold_sweep").show()
    curves = spark.range(1).select(
        evaluation.roc_auc(scored).select("roc_auc").scalar().alias("roc_auc"),
        evaluation.average_precision(scored).select("average_precision").scalar().alias("average_precision"))
    save(curves, "metrics/curves").show()
    # 8 forecast the newest week (warn when the merged table lags the panel).
    fresh = signals.signal_freshness(pnl, merged).first()
    if fresh["merged_is_behind"]:
        log.warning("merged table lags the panel by %s days", fresh["lag_days"])
    fc = save(models.forecast(bundle, features.scoring_features(merged, bundle.per_capita)), "forecast")
    # 9 reports and map layers.
    series = save(reports.time_series_report(merged, pnl), "reports/series")
    latest_rows = save(reports.latest_week_report(series), "reports/latest")
    write_jsonl(latest_rows, f"{out}/reports/latest_jsonl")
    demo = save(reports.demo_reports(series), "reports/demo_series")
    save(reports.latest_week_report(demo), "reports/demo_latest")
    markers = maps.forecast_markers(
        fc.select(*features.KEYS, F.col("predicted_severity_label_next_week").alias("label"),
                  F.col("predicted_confidence").alias("confidence")),
        reports.latest_centroids(pnl))
    save(maps.risk_layers(markers), "map_layers")
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(rows, "table STRING, path STRING, rows BIGINT")


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m regionrisk.plans.refresh DATA_DIR OUT_DIR [--rounds N]``."""
    import argparse

    from regionrisk.session import local_session

    ap = argparse.ArgumentParser(description="Run the weekly risk refresh over a folder of input tables.")
    ap.add_argument("data_dir")
    ap.add_argument("out_dir")
    ap.add_argument("--rounds", type=int, default=models.BOOST_ROUNDS)
    ap.add_argument("--cores", type=int, default=8)
    args = ap.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session(cores=args.cores)
    weekly_risk_refresh(spark, args.data_dir, args.out_dir, rounds=args.rounds).show(truncate=False)


if __name__ == "__main__":
    main()
