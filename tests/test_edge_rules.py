"""Small worked cases of rules that ordinary rows do not touch."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionrisk.operators import evaluation, media
from regionrisk.session import materialised
from regionrisk.sources import workbooks


def test_roc_auc_is_exact_on_many_distinct_scores(spark):
    n = 300_000
    df = materialised(spark.range(n).select(F.rand(7).alias("score"), F.when(F.rand(8) < 0.3, 3).otherwise(0).alias("actual")).withColumn(
        "score", F.col("score") + F.when(F.col("actual") == 3, 0.2).otherwise(0.0)))
    rows = df.toPandas().sort_values("score")
    positive = (rows.actual == 3).to_numpy()
    want = (~positive).cumsum()[positive].sum() / (positive.sum() * (~positive).sum())
    for _ in range(2):
        assert evaluation.roc_auc(df).first()[0] == pytest.approx(want, abs=1e-9)


def test_empty_header_cell_does_not_hide_a_missing_column(spark):
    header = [None if c == "fatalities" else c for c in workbooks.REQUIRED_COLUMNS]
    listing = spark.createDataFrame([("raw", "a.xlsx", header)], "folder string, name string, header array<string>")
    row = workbooks.workbook_schema_check(listing, listing.select("name")).first()
    assert row.missing_columns == ["fatalities"] and not row.usable


def test_text_that_only_starts_as_json_is_not_a_timeline(spark):
    # Bodies made up for the test.
    bodies = ["429 Too many", "{} x", '{"timeline":[{"value":2}]}', "1],[2", "{}", ""]
    day = dt.date(2025, 1, 4)
    df = spark.createDataFrame([("A", day, 30, "protest", i, b) for i, b in enumerate(bodies)],
                               "country string, week date, window_days int, topic string, candidate_rank int, body string")
    got = {r.candidate_rank: r.timeline_total for r in media.timeline_totals(df).collect()}
    assert got == {2: 2, 4: 0}


def test_windows_start_at_midnight_utc_in_any_session_zone(spark):
    panel = spark.createDataFrame([("A", dt.date(2025, 2, 1))], "country string, week date")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = media.signal_work_units(panel).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.window_start, row.window_end) == ("20250102000000", "20250201000000")


@pytest.fixture()
def news(spark):
    # Articles made up for the test.
    rows = [(1, dt.datetime(2025, 1, 20), "Strike in Velmora"), (2, dt.datetime(2025, 2, 3), "Velmora: flood and strike")]
    arts = spark.createDataFrame([(i, t, None, None, x) for i, t, x in rows], "article_id long, published_at timestamp, source string, title string, text string")
    topics = spark.createDataFrame([("protest", ["strike"]), ("weather", ["flood"])], "topic string, terms array<string>")
    aliases = spark.createDataFrame([], "country string, candidate_rank int, terms array<string>")
    units = spark.createDataFrame([("Velmora", dt.date(2025, 2, 1), 30), ("Velmora", dt.date(2025, 2, 8), 30)],
                                  "country string, week date, window_days int")
    return arts, units, topics, aliases
