"""Resumable media-ingest runs over write-once state.

Each run n writes, as one attempt (see ``regionrisk.sources.store``), the units
it processed with their signal-log seq (``output``) and the fresh counts it
resolved (``fresh``), then commits.  The signal log, done units and count
cache are the initial tables plus every committed run, so after a stop at any
point the next call simply runs n again: an uncommitted attempt is ignored,
no unit is appended twice and none is lost.  Nothing is overwritten.
"""

from __future__ import annotations

import logging
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionrisk.functions.ordered import running_sums
from regionrisk.operators.media import (
    TOPICS, UNIT, media_gaps, metric_column, pending_work_units, processable_counts, resolve_responses, reuse_cached_counts,
)
from regionrisk.session import materialised, temporary_table
from regionrisk.sources.store import commit_attempt, committed_batches, merge_batches, new_attempt, read_committed, write_attempt, write_attempts

log = logging.getLogger(__name__)

SIGNAL_LOG_SCHEMA = ("seq BIGINT, country STRING, week STRING, window_days INT, "
                     "gdelt_violence_count_30d STRING, gdelt_protest_count_30d STRING, gdelt_rebellion_count_30d STRING")
DONE_SCHEMA = "country STRING, week DATE, window_days INT, done_at TIMESTAMP"
CACHE_SCHEMA = "country STRING, week DATE, window_days INT, topic STRING, count BIGINT, cached_at TIMESTAMP"
OUTPUT_SCHEMA = ("seq BIGINT, country STRING, week DATE, window_days INT, gdelt_violence_count_30d BIGINT, "
                 "gdelt_protest_count_30d BIGINT, gdelt_rebellion_count_30d BIGINT, done_at TIMESTAMP")
FRESH_SCHEMA = "country STRING, week DATE, window_days INT, topic STRING, count BIGINT, cached_at TIMESTAMP"


def _names(schema: str) -> list[str]:
    return [c.split(" ")[0] for c in schema.split(", ")]


class MediaIngestState:
    """The signal log, done units and count cache: initial tables plus every committed run."""

    def __init__(self, spark: SparkSession, root: str, signal_rows: DataFrame, work_done: DataFrame,
                 count_cache: DataFrame, merge_every: int = 16):
        self.spark, self.root, self.merge_every = spark, root.rstrip("/"), merge_every
        self.base_log, self.base_done, self.base_cache = signal_rows, work_done, count_cache

    def commit(self, run: int, attempt: str, upto: int | None = None) -> None:
        """Mark a run, or each from ``run`` to ``upto`` in turn, as complete; now and then the files of earlier runs are merged."""
        for number in range(run, (upto or run) + 1):
            commit_attempt(self.spark, self.root, number, attempt)
        merge_batches(self.spark, self.root, {"output": OUTPUT_SCHEMA, "fresh": FRESH_SCHEMA}, self.merge_every)

    def next_run(self) -> int:
        runs = committed_batches(self.spark, self.root)
        return (max(runs) if runs else 0) + 1

    def outputs(self) -> DataFrame:
        """Processed units of every committed run, with ``run``."""
        return read_committed(self.spark, self.root, "output", OUTPUT_SCHEMA).withColumnRenamed("batch", "run")

    def signal_log(self) -> DataFrame:
        appended = self.outputs().select(
            "seq", "country", F.date_format("week", "yyyy-MM-dd").alias("week"), "window_days",
            *[F.col(metric_column(t)).cast("string").alias(metric_column(t)) for t in TOPICS])
        return self.base_log.select(*_names(SIGNAL_LOG_SCHEMA)).unionByName(appended)

    def done(self) -> DataFrame:
        return self.base_done.select(*_names(DONE_SCHEMA)).unionByName(self.outputs().select(*_names(DONE_SCHEMA)))

    def cache(self) -> DataFrame:
        fresh = read_committed(self.spark, self.root, "fresh", FRESH_SCHEMA).drop("batch")
        return self.base_cache.select(*_names(CACHE_SCHEMA)).unionByName(fresh)


def media_ingest_run(state: MediaIngestState, units: DataFrame, responses: DataFrame, topic_terms: DataFrame,
                     limit: int = 500, topics=tuple(TOPICS), ready_only: bool = False) -> DataFrame:
    """Run the next ingest run and return the rows it processed.

    The next ``limit`` pending units get their topic counts from the cache or
    from the resolved responses; units with a missing topic stay pending.
    Processed units are appended to the signal log after its last seq, marked
    done, and their fresh counts are cached -- all by one commit.  With ``ready_only`` the
    units with a missing topic do not count towards ``limit``, so they never hold up others.
    """
    spark, n, attempt = state.spark, state.next_run(), new_attempt()
    if ready_only:
        pending = units.select(*UNIT).distinct().join(state.done().select(*UNIT), UNIT, "left_anti")
    else:
        pending = pending_work_units(units, state.done(), limit)
    counts = reuse_cached_counts(pending, topic_terms, state.cache(), resolve_responses(responses))
    wide = processable_counts(counts, topics).orderBy("week", "country").limit(limit)
    last_seq = state.signal_log().select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    now = F.current_timestamp()
    out = wide.select(
        (last_seq + F.row_number().over(Window.orderBy("week", "country"))).cast("bigint").alias("seq"), *UNIT,
        *[metric_column(t) for t in topics], now.alias("done_at"),
    )
    write_attempt(out, state.root, "output", n, attempt)
    stored = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{state.root}/output/batch={n}/attempt={attempt}")
    fresh = counts.where(F.col("source") == "fresh").join(stored.select(*UNIT), UNIT, "left_semi")
    write_attempt(fresh.select("country", "week", "window_days", "topic", "count", now.alias("cached_at")),
                  state.root, "fresh", n, attempt)
    state.commit(n, attempt)
    log.info("media ingest run %d committed", n)
    return stored.select(*UNIT, *[metric_column(t) for t in topics])


def _queue(state: MediaIngestState, units: DataFrame, responses: DataFrame, topic_terms: DataFrame, topics: tuple[str, ...],
           ready_only: bool) -> DataFrame:
    """Pending units by ``place`` in (week, country) order, with their counts, the fresh ones also by topic.

    ``ready`` units have all counts, and ``nth`` numbers them; with ``ready_only`` there are no others.
    """
    pending = units.select(*UNIT).distinct().join(state.done().select(*UNIT), UNIT, "left_anti")
    counts = temporary_table(reuse_cached_counts(pending, topic_terms, state.cache(), resolve_responses(responses)), "unit-counts")
    fresh = counts.groupBy(*UNIT).agg(F.collect_list(F.when(F.col("source") == "fresh", F.struct("topic", "count"))).alias("fresh"))
    found = processable_counts(counts, topics).join(fresh, UNIT).withColumn("ready", F.lit(1))
    queue = found if ready_only else pending.join(found, UNIT, "left").fillna(0, ["ready"])
    placed = running_sums(queue.withColumn("one", F.lit(1)), ["week", "country", "window_days"], ["one", "ready"])
    return temporary_table(placed.withColumns({"place": F.col("cum_one"), "nth": F.col("cum_ready"), "ready": F.col("ready") == 1})
                           .drop("one", "cum_one", "cum_ready"), "media-queue")


def _run_ends(waiting: list[int], total: int, limit: int) -> list[int]:
    """The last place in the queue that each run comes to; the last run processes nothing.

    Units at the places ``waiting`` lack a count and stay among the ``limit`` units of every later run.
    """
    ends, seen, held, processed = [], 0, 0, -1
    while processed:
        upto = min(seen + limit - held, total)
        now_held = bisect_right(waiting, upto)
        processed = upto - seen - (now_held - held)
        ends.append(upto)
        seen, held = upto, now_held
    return ends


def drain_media_backlog(state: MediaIngestState, units: DataFrame, responses: DataFrame, topic_terms: DataFrame,
                        limit: int = 500, topics=tuple(TOPICS), ready_only: bool = False) -> DataFrame:
    """Repeat capped runs until one processes nothing; rows of every run with their run number.

    The counts of all pending units are resolved once, and the units get their place in the queue.  Places
    tell where each run ends, so all runs are written together and then committed one after the other.
    """
    spark, first, attempt, now = state.spark, state.next_run(), new_attempt(), F.current_timestamp()
    queue = _queue(state, units, responses, topic_terms, topics, ready_only)
    last_seq = state.signal_log().select(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    # Runs end once ``limit`` units wait, so no more of them matter.
    waiting = [r.place for r in queue.where(~F.col("ready")).select("place").orderBy("place").limit(limit).collect()]
    ends = _run_ends(waiting, queue.count(), limit)
    runs = spark.createDataFrame([(first + i, begin + 1, end) for i, (begin, end) in enumerate(zip([0, *ends], ends)) if end > begin],
                                 "batch BIGINT, begin BIGINT, end BIGINT")
    places = runs.select("batch", F.explode(F.sequence("begin", "end")).alias("place"))
    mine = temporary_table(queue.where("ready").join(places, "place"), "media-runs")
    last = first + len(ends) - 1
    numbers = list(range(first, last + 1))
    write_attempts(mine.select("batch", (last_seq + F.col("nth")).alias("seq"), *UNIT, *[metric_column(t) for t in topics], now.alias("done_at")),
                   state.root, "output", numbers, attempt)
    write_attempts(mine.select("batch", *UNIT, F.explode("fresh").alias("f")).select("batch", *UNIT, "f.topic", "f.count", now.alias("cached_at")),
                   state.root, "fresh", numbers, attempt)
    state.commit(first, attempt, last)
    log.info("media ingest runs %d to %d committed", first, last)
    outs = state.outputs().where(F.col("run") >= first)
    return outs.select(*UNIT, *[metric_column(t) for t in topics], (F.col("run") - first + 1).cast("int").alias("run"))


def record_signals(state: MediaIngestState, wide: DataFrame, topics=tuple(TOPICS), corrections: bool = False) -> DataFrame:
    """Append wide signal rows from another route (e.g. article counts) to the log as one committed run.

    Units already done are skipped, so recording the same rows again appends nothing;
    ``corrections`` are appended all the same, and replace earlier rows of their key.
    """
    spark, n, attempt = state.spark, state.next_run(), new_attempt()
    new = wide.select(*UNIT, *[metric_column(t) for t in topics])
    if not corrections:
        new = new.join(state.done().select(*UNIT), UNIT, "left_anti")
    last_seq = state.signal_log().select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    numbered = running_sums(new.withColumn("nth", F.lit(1)), ["week", "country", "window_days"], ["nth"])
    out = numbered.select(
        (last_seq + F.col("cum_nth")).cast("bigint").alias("seq"), *UNIT,
        *[metric_column(t) for t in topics], F.current_timestamp().alias("done_at"),
    )
    write_attempt(out, state.root, "output", n, attempt)
    write_attempt(spark.createDataFrame([], FRESH_SCHEMA), state.root, "fresh", n, attempt)
    state.commit(n, attempt)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{state.root}/output/batch={n}/attempt={attempt}").select(
        *UNIT, *[metric_column(t) for t in topics])


def record_counts(state: MediaIngestState, counts: DataFrame) -> None:
    """Add the fresh ones of ``counts`` (unit, topic, count, source) to the count cache, as one committed run."""
    spark, n, attempt = state.spark, state.next_run(), new_attempt()
    fresh = counts.where(F.col("source") == "fresh").select(
        *UNIT, "topic", "count", F.current_timestamp().alias("cached_at"))
    write_attempt(spark.createDataFrame([], OUTPUT_SCHEMA), state.root, "output", n, attempt)
    write_attempt(fresh, state.root, "fresh", n, attempt)
    state.commit(n, attempt)


def repair_media_gaps(state: MediaIngestState, merged: DataFrame, responses: DataFrame) -> DataFrame:
    """Repair the gaps of ``merged`` from landed responses; one row per gap with its reason and outcome.

    Repaired counts are appended to the signal log, so the next merge holds them and another
    run finds nothing to repair.
    """
    gaps = materialised(media_gaps(merged, resolve_responses(responses)))
    record_signals(state, gaps.where("outcome = 'repaired'").withColumn("window_days", F.lit(30)), corrections=True)
    return gaps
