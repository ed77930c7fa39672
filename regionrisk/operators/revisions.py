"""What changed between the two newest workbooks of each source region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.operators.cleaning import clean_conflict_rows
from regionrisk.operators.panel import PANEL_KEY
from regionrisk.session import materialised
from regionrisk.sources.workbooks import dated_snapshots, latest_snapshots, workbook_schema_check

#: Totals that differ by less are equal: sums of the same cells can differ in their last digits.
TOLERANCE = 0.000001


def snapshot_pairs(listing: DataFrame, folder: str = "raw") -> DataFrame:
    """(source_region, source_file, newest): the newest dated workbook of each region and the one dated before it.

    Of several files with that earlier date the smallest name counts.  Regions where either
    file is absent or lacks a required column are left out.
    """
    newest = latest_snapshots(listing, folder).where(F.col("snapshot_date").isNotNull())
    older = dated_snapshots(listing, folder).alias("o").join(newest.alias("n"), "region").where(
        F.col("o.snapshot_date") < F.col("n.snapshot_date"))
    latest_first = Window.partitionBy("region").orderBy(F.desc("o.snapshot_date"), "o.name")
    previous = older.withColumn("_r", F.row_number().over(latest_first)).where("_r = 1").select("region", "o.name")
    both = newest.select("region", "name", F.lit(True).alias("newest")).unionByName(
        previous.withColumn("newest", F.lit(False)))
    usable = workbook_schema_check(listing, both, folder).where("usable").select("name")
    both = both.join(usable, "name", "left_semi")
    whole = both.groupBy("region").count().where("count = 2")
    return both.join(whole, "region", "left_semi").select(
        F.col("region").alias("source_region"), F.col("name").alias("source_file"), "newest")


def snapshot_revisions(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Region-weeks that the newest workbook adds, removes or revises against the one before it.

    Only weeks between the first and last week of the earlier workbook are compared.  Both
    files are rolled up in one aggregation, with a total for each side.
    """
    cleaned = clean_conflict_rows(rows.join(pairs, "source_file"), keep=("source_region", "newest"))
    side = lambda c, newest: F.sum(F.when(F.col("newest") == newest, F.col(c))).cast("double")
    totals = materialised(cleaned.where("country is not null and admin1 is not null and week is not null")
                          .groupBy("source_region", *PANEL_KEY).agg(
        side("events", False).alias("previous_events"), side("events", True).alias("newest_events"),
        side("fatalities", False).alias("previous_fatalities"), side("fatalities", True).alias("newest_fatalities")))
    span = totals.where("previous_events is not null").groupBy("source_region").agg(
        F.min("week").alias("_first"), F.max("week").alias("_last"))
    differs = lambda c: F.abs(F.col(f"previous_{c}") - F.col(f"newest_{c}")) > TOLERANCE
    change = (F.when(F.col("previous_events").isNull(), "added").when(F.col("newest_events").isNull(), "removed")
              .when(differs("events") | differs("fatalities"), "revised"))
    return totals.join(span, "source_region").where(F.col("week").between(F.col("_first"), F.col("_last"))).select(
        "source_region", *PANEL_KEY, change.alias("change"), "previous_events", "newest_events",
        "previous_fatalities", "newest_fatalities").where(F.col("change").isNotNull())
