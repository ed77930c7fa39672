"""Keep a stored panel up to date: recompute only the regions that a new workbook touches.

The stored panel is a write-once table (``regionrisk.sources.store``): each update writes the rows of
the regions it recomputed and lists these regions; readers take each region from its last update.
Rows of all other regions stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.operators.cleaning import clean_conflict_rows
from regionrisk.operators.panel import PANEL_COLUMNS, PANEL_KEY, REGION, region_week_features
from regionrisk.operators.revisions import TOLERANCE
from regionrisk.session import materialised
from regionrisk.sources.store import commit_attempt, committed_batches, new_attempt, read_committed, write_attempt
from regionrisk.sources.workbooks import usable_snapshots

_DOUBLES = ["total_events", "total_fatalities", "population_exposure", "centroid_latitude", "centroid_longitude", "events_4w_sum",
            "fatalities_4w_sum", "fatalities_next_week"]
PANEL_SCHEMA = ", ".join(["country STRING, admin1 STRING, week DATE", *[f"{c} DOUBLE" for c in _DOUBLES],
                          "severity_label_next_week STRING, severity_band_next_week INT"])
REGION_SCHEMA = "country STRING, admin1 STRING"


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel as its last update left it; empty if none was stored."""
    last = read_committed(spark, root, "regions", REGION_SCHEMA).groupBy(*REGION).agg(F.max("batch").alias("batch"))
    return read_committed(spark, root, "panel", PANEL_SCHEMA).join(last, [*REGION, "batch"], "left_semi").select(*PANEL_COLUMNS)


def store_regions(panel: DataFrame, regions: DataFrame, root: str) -> None:
    """Store the rows of ``regions`` as ``panel`` has them, in place of what was stored for them; regions without rows go."""
    spark, attempt = panel.sparkSession, new_attempt()
    batch = max(committed_batches(spark, root), default=-1) + 1
    write_attempt(panel, root, "panel", batch, attempt)
    write_attempt(regions, root, "regions", batch, attempt)
    commit_attempt(spark, root, batch, attempt)


def touched_regions(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Regions with rows in a workbook that counts in only one of two folder listings."""
    old, new = usable_snapshots(before), usable_snapshots(after)
    changed = old.join(new, "source_file", "left_anti").unionByName(new.join(old, "source_file", "left_anti"))
    return clean_conflict_rows(rows.join(changed, "source_file", "left_semi")).select(*REGION).dropna().distinct()


def panel_of(rows: DataFrame, listing: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """The panel of the workbooks that count in ``listing``, of ``regions`` only if given."""
    cleaned = clean_conflict_rows(rows.join(usable_snapshots(listing), "source_file", "left_semi"))
    return region_week_features(cleaned if regions is None else cleaned.join(regions, REGION, "left_semi"))


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Region-weeks that differ, with ``change`` (added, removed or changed) and the later row, or the earlier if removed."""
    values = [c for c in PANEL_COLUMNS if c not in PANEL_KEY]
    sides = [df.select(*PANEL_KEY, F.struct(*values).alias(side)) for df, side in ((before, "old"), (after, "new"))]

    def differs(c):
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        if c in _DOUBLES:
            return (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > TOLERANCE, F.lit(False))
        return ~old.eqNullSafe(new)

    changed = F.lit(False)
    for c in values:
        changed = changed | differs(c)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(changed, "changed")
    row = F.coalesce("new", "old").alias("row")
    return sides[0].join(sides[1], PANEL_KEY, "full").select(change.alias("change"), *PANEL_KEY, row).where("change is not null").select(
        "change", *PANEL_KEY, *[f"row.{c}" for c in values])


def update_panel(rows: DataFrame, before: DataFrame, after: DataFrame, root: str) -> DataFrame:
    """Bring the panel stored at ``root`` from the folder listing ``before`` to ``after``; returns the rows that differ."""
    regions = materialised(touched_regions(rows, before, after))
    old = materialised(stored_panel(rows.sparkSession, root).join(regions, REGION, "left_semi").select(*PANEL_COLUMNS))
    new = materialised(panel_of(rows, after, regions))
    if not regions.isEmpty():
        store_regions(new, regions, root)
    return panel_changes(old, new)
