"""Faulty rows, workbook revisions, media gaps and the early-warning model on small tables made up for the tests."""

import datetime as dt
import json

import pytest

from regionrisk.operators import cleaning, features, ingest_runs, revisions
from regionrisk.sources.workbooks import REQUIRED_COLUMNS

WEEK = dt.date(2025, 12, 27)
ROWS = "source_file string, " + ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)
METRICS = "gdelt_violence_count_30d {0}, gdelt_protest_count_30d {0}, gdelt_rebellion_count_30d {0}"


def row(name, week="2025-12-27", country="A", admin1="a", events="1", fatalities="0", exposure="10"):
    return (name, week, country, admin1, "Riot", events, fatalities, exposure, "1", "2")


def test_faulty_rows_name_their_cells(spark):
    rows = [row("f"), row("f", week="soon", country=" NA ", events="12,000"), row("f", fatalities="NaN", exposure=None), row("f", events="-1", fatalities="0.5")]
    got = cleaning.faulty_rows(spark.createDataFrame(rows, ROWS)).collect()
    assert {r.week: r.problems for r in got} == {"soon": ["week", "country", "events"], "2025-12-27": ["fatalities", "population_exposure"]}


def test_revisions_compare_the_two_newest_workbooks(spark):
    name = "R_aggregated_data_up_to-2025-12-{}.xlsx".format
    header = list(REQUIRED_COLUMNS)
    listing = spark.createDataFrame(
        [("raw", name(d), header) for d in ("13", "20", "27")] + [("raw", "S_aggregated_data_up_to-2025-12-27.xlsx", header)],
        "folder string, name string, header array<string>")
    old, new = name("20"), name("27")
    rows = [row(name("13"), events="9"), row(old, "2025-12-06"), row(old, "2025-12-13", events="2"), row(old, "2025-12-20"),
            row(new, "2025-12-06"), row(new, "2025-12-13"), row(new, "2025-12-13"), row(new, "2025-12-13", fatalities="3", events="0"),
            row(new, "2025-12-13", admin1="b"), row(new, "2025-12-27")]
    got = revisions.snapshot_revisions(spark.createDataFrame(rows, ROWS), revisions.snapshot_pairs(listing)).collect()
    assert {(r.admin1, str(r.week), r.change, r.previous_fatalities, r.newest_fatalities) for r in got} == {
        ("a", "2025-12-13", "revised", 0.0, 3.0), ("b", "2025-12-13", "added", None, 0.0), ("a", "2025-12-20", "removed", 0.0, None)}


@pytest.fixture()
def state(spark, tmp_dir):
    log = spark.createDataFrame([(7, "Z", "2025-12-27", 30, "1", "1", "1")], ingest_runs.SIGNAL_LOG_SCHEMA)
    return ingest_runs.MediaIngestState(spark, f"{tmp_dir}/state", log, spark.createDataFrame([], ingest_runs.DONE_SCHEMA),
                                        spark.createDataFrame([], ingest_runs.CACHE_SCHEMA))


@pytest.fixture()
def responses(spark):
    body = json.dumps({"timeline": [{"value": 5}]})
    found = [(c, WEEK, 30, t, 0, 200, "application/json", body if c != "C" else '{"timeline": []}', None)
             for c in "BCD" for t in ("violence", "protest", "rebellion")]
    return spark.createDataFrame(found + [("A", WEEK, 30, "protest", 0, 200, "application/json", body, None)], (
        "country string, week date, window_days int, topic string, candidate_rank int, http_status int, "
        "content_type string, body string, fetched_at timestamp"))


def test_gaps_are_repaired_once(spark, state, responses):
    merged = spark.createDataFrame(
        [("A", WEEK, None, None, None), ("B", WEEK, 0, 0, 0), ("B", WEEK, 0, 0, 0), ("C", WEEK, 0, 0, 0), ("D", WEEK, 0, 1, 0)],
        "country string, week date, " + METRICS.format("bigint"))
    got = {r.country: (r.reason, r.outcome, r.gdelt_protest_count_30d) for r in ingest_runs.repair_media_gaps(state, merged, responses).collect()}
    assert got == {"A": ("missing", "open", None), "B": ("zero", "repaired", 5), "C": ("zero", "confirmed", 0)}
    assert [(r.seq, r.country) for r in state.signal_log().orderBy("seq").collect()] == [(7, "Z"), (8, "B")]


def test_waiting_units_hold_up_no_other(spark, state, responses):
    units = spark.createDataFrame([(c, WEEK, 30) for c in "ABCD"], "country string, week date, window_days int")
    topics = spark.createDataFrame([(t,) for t in ("violence", "protest", "rebellion")], "topic string")
    got = ingest_runs.drain_media_backlog(state, units, responses, topics, limit=2, ready_only=True)
    assert sorted((r.country, r.run) for r in got.collect()) == [("B", 1), ("C", 1), ("D", 2)]
