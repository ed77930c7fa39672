"""Model feature tables, train/test splits and class weights.

Splits never use a global row window: week splits number the (few) distinct
weeks, and the positional split numbers rows inside each region and adds
per-region offsets computed with distributed running sums.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.cells import zero_if_missing
from regionrisk.functions.ordered import running_sums
from regionrisk.operators.panel import latest_week_rows, week_index

log = logging.getLogger(__name__)

KEYS = ["country", "admin1", "week"]
TARGET = "severity_band_next_week"
BASE_FEATURES = [
    "total_events", "total_fatalities", "population_exposure", "events_4w_sum", "fatalities_4w_sum",
    "gdelt_violence_count_30d", "gdelt_protest_count_30d", "gdelt_rebellion_count_30d",
]
DERIVED_FEATURES = ["fatalities_per_event", "violence_per_capita", "events_x_gdelt"]
MODEL_FEATURES = BASE_FEATURES + DERIVED_FEATURES
FOREST_FEATURES = ["total_events", "total_fatalities", "population_exposure", "events_4w_sum", "fatalities_4w_sum"]
PER_CAPITA_RULES = ("zero_safe", "plus_one")


def add_model_features(df: DataFrame, per_capita: str = "zero_safe", keep_existing: bool = False) -> DataFrame:
    """Keys plus the eleven features: base columns with null/NaN as 0 and three derived ratios.

    ``per_capita`` is 'zero_safe' (fatalities / exposure, 0 at exposure 0; the
    training rule) or 'plus_one' (fatalities / (exposure + 1)).  With
    ``keep_existing`` a derived column already in the input is kept as it is.
    """
    if per_capita not in PER_CAPITA_RULES:
        raise ValueError(f"per_capita must be one of {PER_CAPITA_RULES}")
    base = {c: (zero_if_missing(F.col(c)) if c in df.columns else F.lit(0.0)) for c in BASE_FEATURES}
    ev, fat, pop, vio = (base["total_events"], base["total_fatalities"], base["population_exposure"],
                         base["gdelt_violence_count_30d"])
    if per_capita == "zero_safe":
        per_cap = F.when(pop == 0, F.lit(0.0)).otherwise(fat / pop)
    else:
        per_cap = fat / (pop + 1)
    derived = {
        "fatalities_per_event": fat / (ev + 1),
        "violence_per_capita": per_cap,
        "events_x_gdelt": ev * vio,
    }
    if keep_existing:
        derived = {k: (F.col(k).cast("double") if k in df.columns else v) for k, v in derived.items()}
    extra = [c for c in df.columns if c not in KEYS and c not in MODEL_FEATURES]
    return df.select(
        *KEYS, *[base[c].alias(c) for c in BASE_FEATURES], *[derived[c].alias(c) for c in DERIVED_FEATURES],
        *extra,
    )


def model_features(merged: DataFrame, per_capita: str = "zero_safe") -> DataFrame:
    """The training table: labelled merged rows (week and band non-null), features and ``label``."""
    lab = merged.where(F.col("week").isNotNull() & F.col(TARGET).isNotNull())
    feats = add_model_features(lab.select(*KEYS, *[c for c in BASE_FEATURES if c in lab.columns], TARGET), per_capita)
    return feats.select(*KEYS, *MODEL_FEATURES, F.col(TARGET).cast("int").alias("label"))


def scoring_features(merged: DataFrame, per_capita: str = "zero_safe") -> DataFrame:
    """The eleven features for every region at the table's global newest week, labelled or not."""
    return scored_rows(latest_week_rows(merged), per_capita).drop(TARGET)


def scored_rows(rows: DataFrame, per_capita: str = "zero_safe") -> DataFrame:
    """The eleven features of merged rows, labelled or not, and their band if they have one."""
    keep = [c for c in rows.columns if c in BASE_FEATURES or c in DERIVED_FEATURES or c == TARGET]
    feats = add_model_features(rows.select(*KEYS, *keep), per_capita, keep_existing=True)
    return feats.select(*KEYS, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MODEL_FEATURES],
                        *[c for c in keep if c == TARGET])


def aligned_features(rows: DataFrame, listed: list[str], per_capita: str = "zero_safe") -> DataFrame:
    """``rows`` with exactly the features that a saved model lists, in its order, before all other columns.

    Features of the training table follow its rules; any other is the column of that name as a
    number, with missing values as 0, and 0 throughout if there is none.
    """
    known = add_model_features(rows.drop(*DERIVED_FEATURES), per_capita)
    others = [c for c in known.columns if c not in MODEL_FEATURES and c not in listed]
    return known.select(*[zero_if_missing(F.col(c)).alias(c) if c in known.columns else F.lit(0.0).alias(c) for c in listed],
                        *others)


def week_split(table: DataFrame, test_frac: float = 0.2, min_weeks: int = 5) -> DataFrame:
    """Keys and 'train'/'test' of every row, see ``with_week_split``."""
    return with_week_split(table, test_frac, min_weeks).select(*KEYS, "split")


def with_week_split(table: DataFrame, test_frac: float = 0.2, min_weeks: int = 5) -> DataFrame:
    """``table`` with ``split``, 'train' or 'test': the first max(1, floor((1 - f) * n)) of n distinct weeks train.

    Fails when the table has fewer than ``min_weeks`` distinct weeks.
    """
    idx = week_index(table)
    n = idx.select(F.count(F.lit(1))).scalar()
    frac = 1.0 - test_frac
    n_train = F.greatest(F.lit(1), F.floor(n * F.lit(frac)))
    guard = F.when(n < min_weeks, F.raise_error(F.concat(
        F.lit("need at least %d distinct weeks to split, found " % min_weeks), n.cast("string"))))
    split = F.when(F.col("week_index") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    labelled = idx.select("week", F.coalesce(guard, split).alias("split"))
    return table.join(F.broadcast(labelled), "week").select(*table.columns, "split")


def split_report(split: DataFrame) -> DataFrame:
    """Weeks, rows and week range per side of a split."""
    return split.groupBy("split").agg(
        F.count_distinct("week").alias("weeks"), F.count(F.lit(1)).alias("rows"),
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
    ).orderBy("split")


def position_split(labelled: DataFrame, frac: float = 0.8) -> DataFrame:
    """Keys and 'train'/'test' of every row, see ``with_position_split``."""
    return with_position_split(labelled.select(*KEYS), frac).select(*KEYS, "split")


def with_position_split(labelled: DataFrame, frac: float = 0.8) -> DataFrame:
    """``labelled`` with ``split`` by position in (country, admin1, week) order: first floor(frac * N) train.

    Rows are numbered inside each region, and each region's offset is the
    running count of all earlier regions (distributed running sums), so no task
    ever sees the whole table.
    """
    per_region = labelled.groupBy("country", "admin1").agg(F.count(F.lit(1)).alias("n"))
    offsets = running_sums(per_region, ["country", "admin1"], ["n"]).select(
        "country", "admin1", (F.col("cum_n") - F.col("n")).alias("_offset")
    )
    n_total = labelled.select(F.count(F.lit(1))).scalar()
    n_train = F.floor(n_total * F.lit(float(frac)))
    w = Window.partitionBy("country", "admin1").orderBy("week")
    numbered = labelled.join(offsets, ["country", "admin1"]).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(w)
    )
    return numbered.select(*labelled.columns, F.when(F.col("_pos") <= n_train, "train").otherwise("test").alias("split"))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights N / (K * rows) per label present in the training rows."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    n = train.select(F.count(F.lit(1))).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    return counts.select("label", "rows", (n / (k * F.col("rows"))).cast("double").alias("weight")).orderBy("label")


def with_class_weights(train: DataFrame, label: str = "label", weight_col: str = "weight") -> DataFrame:
    """Training rows with their balanced class weight (at most one row per class is broadcast)."""
    w = class_weights(train, label).select(F.col("label").alias("_l"), F.col("weight").alias(weight_col))
    return train.join(F.broadcast(w), F.col(label).cast("int") == F.col("_l")).drop("_l")


# Reference statements in DuckDB SQL over a merged relation named ``merged``.
_SQL_FEATURES = """
  coalesce(total_events, 0)::DOUBLE AS total_events, coalesce(total_fatalities, 0)::DOUBLE AS total_fatalities,
  coalesce(population_exposure, 0)::DOUBLE AS population_exposure, coalesce(events_4w_sum, 0)::DOUBLE AS events_4w_sum,
  coalesce(fatalities_4w_sum, 0)::DOUBLE AS fatalities_4w_sum,
  coalesce(gdelt_violence_count_30d, 0)::DOUBLE AS gdelt_violence_count_30d,
  coalesce(gdelt_protest_count_30d, 0)::DOUBLE AS gdelt_protest_count_30d,
  coalesce(gdelt_rebellion_count_30d, 0)::DOUBLE AS gdelt_rebellion_count_30d,
  coalesce(total_fatalities, 0) / (coalesce(total_events, 0) + 1) AS fatalities_per_event,
  CASE WHEN coalesce(population_exposure, 0) = 0 THEN 0.0
       ELSE coalesce(total_fatalities, 0) / population_exposure END AS violence_per_capita,
  coalesce(total_events, 0) * coalesce(gdelt_violence_count_30d, 0)::DOUBLE AS events_x_gdelt
"""

MODEL_FEATURES_SQL = f"""
SELECT country, admin1, week, {_SQL_FEATURES}, severity_band_next_week::INT AS label
FROM merged WHERE week IS NOT NULL AND severity_band_next_week IS NOT NULL
"""

SCORING_FEATURES_SQL = f"""
SELECT country, admin1, week, {_SQL_FEATURES} FROM merged WHERE week = (SELECT max(week) FROM merged)
"""

WEEK_SPLIT_SQL = f"""
WITH f AS ({MODEL_FEATURES_SQL}),
w AS (SELECT week, row_number() OVER (ORDER BY week) AS i FROM (SELECT DISTINCT week FROM f)),
n AS (SELECT count(*) AS n FROM w)
SELECT f.country, f.admin1, f.week,
       CASE WHEN w.i <= greatest(1, floor(n.n * 0.8)) THEN 'train' ELSE 'test' END AS split
FROM f JOIN w USING (week), n
"""

POSITION_SPLIT_SQL = """
WITH l AS (SELECT country, admin1, week FROM merged WHERE severity_band_next_week IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY country, admin1, week) AS pos, count(*) OVER () AS n FROM l)
SELECT country, admin1, week, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""

CLASS_WEIGHTS_SQL = f"""
WITH f AS ({MODEL_FEATURES_SQL}), s AS ({WEEK_SPLIT_SQL}),
t AS (SELECT f.label FROM f JOIN s USING (country, admin1, week) WHERE s.split = 'train'),
c AS (SELECT label, count(*) AS rows FROM t GROUP BY label)
SELECT label, rows, (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * rows)::DOUBLE AS weight FROM c
"""
