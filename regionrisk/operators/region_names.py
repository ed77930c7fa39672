"""Find regions whose history is split over several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.cells import collapse
from regionrisk.functions.severity import severity_label
from regionrisk.operators.panel import REGION

_SAME = ["_country", "_admin1"]


def reconciled_spellings(panel: DataFrame) -> DataFrame:
    """One row per spelling of a region that has several: the spelling to use, its weeks, and its wrong severity labels.

    Spellings are one region if they differ only in white space and letter case.  The one with most
    rows is proposed, then the smallest.  A label is wrong if it differs from the one that the fatalities of all
    spellings together give for the region's next week.
    """
    keyed = panel.select(*REGION, "week", "total_fatalities", "severity_label_next_week",
                         *[F.upper(collapse(F.col(c))).alias(f"_{c}") for c in REGION])
    spellings = keyed.groupBy(*_SAME, *REGION).agg(F.count("*").alias("weeks"))
    best = F.min(F.struct((-F.col("weeks")).alias("rank"), *REGION)).alias("best")
    split = spellings.groupBy(*_SAME).agg(F.count("*").alias("_spellings"), best).where("_spellings > 1")
    rows = keyed.join(split, _SAME)
    joined = rows.groupBy(*_SAME, "week").agg(F.sum("total_fatalities").alias("_fatalities"))
    coming = F.lead("_fatalities").over(Window.partitionBy(*_SAME).orderBy("week"))
    labels = joined.select(*_SAME, "week", severity_label(coming).alias("_label"))
    wrong = F.count_if(~F.col("severity_label_next_week").eqNullSafe(F.col("_label")))
    return rows.join(labels, [*_SAME, "week"]).groupBy(*REGION, F.col("best.country").alias("canonical_country"), F.col("best.admin1").alias(
        "canonical_admin1")).agg(F.count("*").alias("weeks"), wrong.alias("wrong_labels"))
