"""Next-week severity bands.

Fatalities map to four ordinal labels; the rule is deliberately literal so that
fractions and negative values that fall between the closed ranges are 'high'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity labels in band order: band 0 is 'none', band 3 is 'high'.
LABELS = ["none", "low", "medium", "high"]


def severity_label(x: Column) -> Column:
    """Null for null; 'none' for 0; 'low' for 1..5; 'medium' for 6..20; else 'high'."""
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == 0, F.lit("none"))
        .when((x >= 1) & (x <= 5), F.lit("low"))
        .when((x >= 6) & (x <= 20), F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def label_to_band(label: Column) -> Column:
    """Band 0..3 of a label; null for null or an unknown label."""
    m = F.create_map(*[e for i, name in enumerate(LABELS) for e in (F.lit(name), F.lit(i))])
    return F.try_element_at(m, label).cast("int")


def band_to_label(band: Column) -> Column:
    """Label of a band 0..3; an unknown band gives its own digits."""
    m = F.create_map(*[e for i, name in enumerate(LABELS) for e in (F.lit(i), F.lit(name))])
    return F.coalesce(F.try_element_at(m, band.cast("int")), band.cast("string"))
