"""Ensembles, saved bundles of either kind, backtests, calibration and explanations on small invented tables."""

import datetime as dt
import itertools
import threading

import numpy as np
import pytest

from regionrisk.operators import  calibration, features

START = dt.date(2025, 1, 4)


def merged_table(spark, regions=12, weeks=12, seed=1, bands=(0, 1, 3)):
    """Invented merged rows: the next week is high after many fatalities; each region's last row has no next week."""
    rng = np.random.default_rng(seed)
    rows = []
    for region, week in itertools.product(range(regions), range(weeks)):
        events, fatalities = float(rng.integers(0, 40)), float(rng.integers(0, 30))
        band = None if week == weeks - 1 else bands[int(fatalities > 10) + int(fatalities > 20)]
        rows.append(("A", f"r{region:02}", START + dt.timedelta(7 * week), events, fatalities, 1000.0, events * 3, fatalities * 2, None, 4, 1, band))
    kinds = ["string", "string", "date", *["double"] * 5, *["long"] * 3, "int"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip([*features.KEYS, *features.BASE_FEATURES, features.TARGET], kinds, strict=True)))


def test_split_column_keeps_repeated_keys(spark):
    merged = merged_table(spark)
    table = features.model_features(merged.unionByName(merged.where("admin1 = 'r01'")))
    assert features.with_week_split(table).count() == features.with_position_split(table).count() == table.count() == 13 * 11


def test_calibration_is_the_best_rising_function(spark):
    rng = np.random.default_rng(3)
    raw = np.round(rng.random(80), 1)
    high = rng.random(80) < raw**2
    rows = [("A", str(i), START, "fit" if i < 60 else "check", bool(h), float(x)) for i, (h, x) in enumerate(zip(high, raw, strict=True))]
    scored = spark.createDataFrame(rows, "country string, admin1 string, week date, role string, actual_high boolean, raw_probability double")
    got = {r.raw_probability: r.calibrated_probability for r in calibration.calibrated(calibration.fit_calibration(scored), scored).collect()}
    blocks = [[[x], high[:60][raw[:60] == x].mean(), (raw[:60] == x).sum()] for x in np.unique(raw[:60])]
    at = 0
    while at < len(blocks) - 1:  # pool neighbours that fall
        if blocks[at][1] > blocks[at + 1][1]:
            (a, p, n), (b, q, m) = blocks[at], blocks.pop(at + 1)
            blocks[at], at = [a + b, (p * n + q * m) / (n + m), n + m], max(at - 1, 0)
        else:
            at += 1
    assert all(got[x] == pytest.approx(p) for xs, p, _ in blocks for x in xs)
