import datetime as dt
import json

from pyspark.sql import functions as F

from regionrisk.operators import ingest_runs, media
from regionrisk.sources.store import committed_batches

RESP = ("country string, week date, window_days int, topic string, candidate_rank int, http_status int, "
        "content_type string, body string, fetched_at timestamp")
W = dt.date(2025, 12, 27)
T = dt.datetime(2025, 12, 28, 1, 0, 0)


def resp(country, topic, rank, status, ctype, body):
    return (country, W, 30, topic, rank, status, ctype, body, T)


def test_timeline_totals_shapes(spark):
    series = {"timeline": [{"series": "a", "data": [{"value": 2.9}, {"value": "4"}, {"value": " -3 "},
                                                    {"value": True}, {"value": "2.9"}, {"x": 1}, {"value": None}, 5]},
                           {"series": "b", "data": [{"value": 10}]}]}
    flat = {"timeline": [{"date": "d", "value": 3}, {"value": "7"}, {"value": [1]}, {"value": {"a": 1}}]}
    bodies = [json.dumps(series), json.dumps(flat), '{"timeline": []}', "{}", "[1, 2]", '{"timeline": null}',
              '{"timeline": [{"value": 1', "<html>error</html>"]
    rows = [resp("A", f"t{i}", 0, 200, "application/json", b) for i, b in enumerate(bodies)]
    got = {r.topic: r.timeline_total for r in media.timeline_totals(spark.createDataFrame(rows, RESP)).collect()}
    assert got == {"t0": 2 + 4 - 3 + 1 + 10, "t1": 10, "t2": 0, "t3": 0, "t4": 0, "t5": 0}


def test_resolve_semantic_failed_exhausted(spark):
    ok = json.dumps({"timeline": [{"value": 5}]})
    sem = "The specified phrase is too short. xxx"
    rows = [
        resp("A", "violence", 0, 200, "text/html", sem),
        resp("A", "violence", 1, 200, "Application/JSON", ok),
        resp("A", "violence", 1, 200, "Application/JSON", ok),
        resp("A", "protest", 0, 429, "text/plain", "Too many requests"),
        resp("A", "rebellion", 0, 200, "text/html", "Boolean OR's may only appear\ninside of a () clause"),
        resp("A", "rebellion", 1, 200, "text/html", "Your query is invalid"),
        resp("B", "violence", 0, 200, "application/json", '{"timeline": [1'),
        resp("B", "protest", 0, None, None, None),
        resp("B", "rebellion", 0, 200, "text/html", "x" * 250 + "query is invalid"),
    ]
    got = {(r.country, r.topic): (r["count"], r.status, r.decided_rank)
           for r in media.resolve_responses(spark.createDataFrame(rows, RESP)).collect()}
    assert got[("A", "violence")] == (5, "counted", 1)
    assert got[("A", "protest")] == (0, "failed", 0)
    assert got[("A", "rebellion")] == (0, "exhausted", None)
    assert got[("B", "violence")] == (0, "failed", 0)
    assert got[("B", "protest")] == (0, "failed", 0)
    assert got[("B", "rebellion")] == (0, "failed", 0)


def test_work_units_and_pending_cap(spark):
    panel = spark.createDataFrame(
        [(" Velmora ", "a", dt.date(2025, 12, 20)), ("Velmora", "b", dt.date(2025, 12, 27)),
         ("Oru  Land", "c", dt.date(2025, 12, 27)), ("Oru", "c", dt.date(2025, 1, 4))],
        "country string, admin1 string, week date")
    units = media.signal_work_units(panel, n_weeks=2)
    got = {(r.country, r.week): (r.window_start, r.window_end, r.unit_key) for r in units.collect()}
    assert got[("Velmora", dt.date(2025, 12, 27))] == ("20251127000000", "20251227000000", "Velmora|2025-12-27|30d")
    assert ("Oru Land", dt.date(2025, 12, 27)) in got and len(got) == 3
    done = spark.createDataFrame([("Oru Land", dt.date(2025, 12, 27), 30)], "country string, week date, window_days int")
    pend = media.pending_work_units(units, done, limit=1).collect()
    assert [(p.country, p.week, p.position) for p in pend] == [("Velmora", dt.date(2025, 12, 20), 1)]


def test_ingest_run_resumes_without_duplicates(spark, tmp_dir):
    def ok(n):
        return json.dumps({"timeline": [{"value": n}]})

    units = spark.createDataFrame([("A", W, 30), ("B", W, 30), ("C", W, 30)], "country string, week date, window_days int")
    rows = [resp(c, t, 0, 200, "application/json", ok(i)) for i, c in enumerate("AB") for t in media.TOPICS]
    rows += [resp("C", "violence", 0, 200, "application/json", ok(9))]
    responses = spark.createDataFrame(rows, RESP)
    topics = spark.createDataFrame([(t, [t]) for t in media.TOPICS], "topic string, terms array<string>")
    log0 = spark.createDataFrame([(1, "A", "2025-12-20", 30, "1", "1", "1")],
                                 "seq bigint, country string, week string, window_days int, "
                                 "gdelt_violence_count_30d string, gdelt_protest_count_30d string, gdelt_rebellion_count_30d string")
    done0 = spark.createDataFrame([], "country string, week date, window_days int, done_at timestamp")
    cache0 = spark.createDataFrame([("B", W, 30, "protest", 0, T)],
                                   "country string, week date, window_days int, topic string, count bigint, cached_at timestamp")
    state = ingest_runs.MediaIngestState(spark, f"{tmp_dir}/state", log0, done0, cache0)
    first = ingest_runs.media_ingest_run(state, units, responses, topics, limit=2).collect()
    got = {r.country: (r.gdelt_violence_count_30d, r.gdelt_protest_count_30d) for r in first}
    assert got == {"A": (0, 0), "B": (1, 0)}
    assert committed_batches(spark, f"{tmp_dir}/state") == [1]
    # A second run sees A and B done; C lacks two topics and stays pending.
    second = ingest_runs.media_ingest_run(state, units, responses, topics, limit=2)
    assert second.count() == 0
    log = state.signal_log().orderBy("seq").collect()
    assert [r.seq for r in log] == [1, 2, 3] and [r.country for r in log] == ["A", "A", "B"]
    assert state.done().count() == 2
    assert {(r.country, r.topic) for r in state.cache().collect()} >= {("A", "violence"), ("B", "violence")}


def test_drain_reports_runs(spark, tmp_dir):
    ok = json.dumps({"timeline": [{"value": 1}]})
    names = [f"K{i}" for i in range(5)]
    units = spark.createDataFrame([(c, W, 30) for c in names], "country string, week date, window_days int")
    responses = spark.createDataFrame([resp(c, t, 0, 200, "application/json", ok) for c in names for t in media.TOPICS], RESP)
    topics = spark.createDataFrame([(t, [t]) for t in media.TOPICS], "topic string, terms array<string>")
    empty_log = spark.createDataFrame([], ingest_runs.SIGNAL_LOG_SCHEMA)
    state = ingest_runs.MediaIngestState(spark, f"{tmp_dir}/s", empty_log,
                                         spark.createDataFrame([], ingest_runs.DONE_SCHEMA),
                                         spark.createDataFrame([], ingest_runs.CACHE_SCHEMA))
    out = ingest_runs.drain_media_backlog(state, units, responses, topics, limit=2)
    runs = {r.country: r.run for r in out.collect()}
    assert runs == {"K0": 1, "K1": 1, "K2": 2, "K3": 2, "K4": 3}
    assert state.signal_log().select(F.countDistinct("seq")).first()[0] == 5


def test_drain_resolves_responses_once_for_all_runs(spark, tmp_dir, monkeypatch):
    ok = json.dumps({"timeline": [{"value": 1}]})
    names = [f"K{i}" for i in range(5)]
    units = spark.createDataFrame([(c, W, 30) for c in names], "country string, week date, window_days int")
    answered = [c for c in names if c != "K1"]  # K1 waits, and keeps its place in every run
    responses = spark.createDataFrame([resp(c, t, 0, 200, "application/json", ok) for c in answered for t in media.TOPICS], RESP)
    topics = spark.createDataFrame([(t, [t]) for t in media.TOPICS], "topic string, terms array<string>")
    state = ingest_runs.MediaIngestState(spark, f"{tmp_dir}/s", spark.createDataFrame([], ingest_runs.SIGNAL_LOG_SCHEMA),
                                         spark.createDataFrame([], ingest_runs.DONE_SCHEMA),
                                         spark.createDataFrame([], ingest_runs.CACHE_SCHEMA))
    calls = []
    resolve = ingest_runs.resolve_responses
    monkeypatch.setattr(ingest_runs, "resolve_responses", lambda rows: calls.append(1) or resolve(rows))
    out = ingest_runs.drain_media_backlog(state, units, responses, topics, limit=2)
    assert {r.country: r.run for r in out.collect()} == {"K0": 1, "K2": 2, "K3": 3, "K4": 4}
    assert [r.country for r in state.signal_log().orderBy("seq").collect()] == answered
    assert len(calls) == 1 and state.cache().count() == 12


def test_drain_needs_no_more_jobs_for_more_runs(spark, tmp_dir):
    ok = json.dumps({"timeline": [{"value": 1}]})
    topics = spark.createDataFrame([(t, [t]) for t in media.TOPICS], "topic string, terms array<string>")
    tracker, jobs = spark.sparkContext.statusTracker(), {}
    names = [f"K{i:02}" for i in range(24)]
    units = spark.createDataFrame([(c, W, 30) for c in names], "country string, week date, window_days int")
    responses = spark.createDataFrame([resp(c, t, 0, 200, "application/json", ok) for c in names for t in media.TOPICS], RESP)
    for limit in (12, 2):
        state = ingest_runs.MediaIngestState(spark, f"{tmp_dir}/{limit}", spark.createDataFrame([], ingest_runs.SIGNAL_LOG_SCHEMA),
                                             spark.createDataFrame([], ingest_runs.DONE_SCHEMA),
                                             spark.createDataFrame([], ingest_runs.CACHE_SCHEMA), merge_every=100)
        spark.sparkContext.setJobGroup(f"drain-{limit}", "drain")
        out = ingest_runs.drain_media_backlog(state, units, responses, topics, limit=limit)
        jobs[limit] = len(tracker.getJobIdsForGroup(f"drain-{limit}"))
        assert {r.country: r.run for r in out.collect()} == {c: i // limit + 1 for i, c in enumerate(names)}
        assert state.next_run() == 24 // limit + 2  # the last run finds nothing
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[2] <= jobs[12] + 2


def test_units_that_wait_keep_their_place_in_every_run():
    def one_by_one(waiting, total, limit):
        pending, ends, seen = list(range(1, total + 1)), [], 0
        while True:
            mine = pending[:limit]
            seen = max([seen, *mine])
            ends.append(seen)
            done = {p for p in mine if p not in waiting}
            if not done:
                return ends
            pending = [p for p in pending if p not in done]

    for waiting, total, limit in (([], 0, 3), ([], 7, 3), ([2, 3], 9, 3), ([1, 2, 3], 9, 3), ([1, 5, 6, 8], 20, 3), ([4, 9], 9, 4), ([3, 4, 5], 6, 4)):
        assert ingest_runs._run_ends(waiting[:limit], total, limit) == one_by_one(waiting, total, limit)


def test_uncommitted_attempt_is_ignored(spark, tmp_dir):
    from regionrisk.sources.store import write_attempt
    ok = json.dumps({"timeline": [{"value": 2}]})
    units = spark.createDataFrame([("A", W, 30)], "country string, week date, window_days int")
    responses = spark.createDataFrame([resp("A", t, 0, 200, "application/json", ok) for t in media.TOPICS], RESP)
    topics = spark.createDataFrame([(t, [t]) for t in media.TOPICS], "topic string, terms array<string>")
    state = ingest_runs.MediaIngestState(spark, f"{tmp_dir}/s", spark.createDataFrame([], ingest_runs.SIGNAL_LOG_SCHEMA),
                                         spark.createDataFrame([], ingest_runs.DONE_SCHEMA),
                                         spark.createDataFrame([], ingest_runs.CACHE_SCHEMA))
    # A run that stopped after writing its output but before committing.
    half = spark.createDataFrame([(1, "A", W, 30, 2, 2, 2, T)], ingest_runs.OUTPUT_SCHEMA)
    write_attempt(half, state.root, "output", 1, "0stopped")
    assert state.done().count() == 0 and state.next_run() == 1
    out = ingest_runs.media_ingest_run(state, units, responses, topics).collect()
    assert len(out) == 1 and state.signal_log().count() == 1 and state.next_run() == 2
    assert ingest_runs.media_ingest_run(state, units, responses, topics).count() == 0


def test_record_signals_appends_once(spark, tmp_dir):
    wide = spark.createDataFrame([("A", W, 30, 1, 2, 3)], "country string, week date, window_days int, "
                                 "gdelt_violence_count_30d bigint, gdelt_protest_count_30d bigint, "
                                 "gdelt_rebellion_count_30d bigint")
    state = ingest_runs.MediaIngestState(spark, f"{tmp_dir}/s", spark.createDataFrame([], ingest_runs.SIGNAL_LOG_SCHEMA),
                                         spark.createDataFrame([], ingest_runs.DONE_SCHEMA),
                                         spark.createDataFrame([], ingest_runs.CACHE_SCHEMA))
    assert ingest_runs.record_signals(state, wide).count() == 1
    assert ingest_runs.record_signals(state, wide).count() == 0
    log = state.signal_log().collect()
    assert len(log) == 1 and log[0].gdelt_rebellion_count_30d == "3" and log[0].week == "2025-12-27"
