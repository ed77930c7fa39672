"""Static forecast map data: located forecast markers and their layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marker colour per forecast label; anything else is gray.
FORECAST_COLORS = {"high": "red", "medium": "orange", "low": "yellow"}
OTHER_COLOR = "gray"

# Layers a marker belongs to, by label: every marker is in 'All'.
LAYERS = [
    ("All", None),
    ("Medium + High", ("medium", "high")),
    ("High only", ("high",)),
]


def _shortest(x):
    """Text of a double in shortest form without a trailing '.0' ('0.35', '1', '0')."""
    s = x.cast("string")
    return F.regexp_replace(s, r"\.0$", "")


def forecast_markers(forecast: DataFrame, centroids: DataFrame,
                     label_col: str = "label", confidence_col: str | None = "confidence") -> DataFrame:
    """Locate forecast rows and style them.

    ``forecast`` has country, admin1, week, a label column and optionally a
    confidence column; ``centroids`` has one (country, admin1, lat, lon) per
    region.  Unlocated rows are dropped.  Confidence is clamped to [0, 1] (null
    stays null) and sets the radius 4 + 10 * confidence, or 7 without it.
    """
    f = forecast.join(centroids.select("country", "admin1", "lat", "lon"), ["country", "admin1"], "left")
    f = f.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    label = F.lower(F.col(label_col))
    color = F.lit(OTHER_COLOR)
    for name in reversed(list(FORECAST_COLORS)):
        color = F.when(label == name, F.lit(FORECAST_COLORS[name])).otherwise(color)
    if confidence_col and confidence_col in forecast.columns:
        raw = F.col(confidence_col).cast("double")
        conf = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))
        radius = F.lit(4.0) + F.lit(10.0) * conf
        conf_text = F.coalesce(_shortest(F.bround(conf, 3)), F.lit("NA"))
    else:
        conf = F.lit(None).cast("double")
        radius = F.lit(7.0)
        conf_text = F.lit("NA")
    popup = F.concat(
        F.lit("<b>"), F.col("country"), F.lit("</b><br>"), F.col("admin1"),
        F.lit("<br>Input week: "), F.date_format(F.col("week"), "yyyy-MM-dd"),
        F.lit("<br><b>Pred next-week risk:</b> "), F.coalesce(label, F.lit("NA")),
        F.lit("<br>Confidence: "), conf_text,
    )
    return f.select(
        "country", "admin1", F.col("week").cast("date").alias("week"), label.alias("label"),
        conf.alias("confidence"), color.alias("color"), radius.cast("double").alias("radius"),
        popup.alias("popup"), "lat", "lon",
    )


def risk_layers(markers: DataFrame) -> DataFrame:
    """One row per (layer, marker); layers overlap."""
    names = []
    for layer, labels in LAYERS:
        cond = F.lit(True) if labels is None else F.col("label").isin(list(labels))
        names.append(F.when(cond, F.lit(layer)))
    arr = F.filter(F.array(*names), lambda x: x.isNotNull())
    return markers.select(F.explode(arr).alias("layer"), "country", "admin1", "color", "radius")
