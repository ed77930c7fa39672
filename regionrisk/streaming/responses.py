"""Incremental ingest of landed media responses into the signal log.

Responses land as files in a folder and are read as a file stream in bounded
batches.  Each micro-batch:

1. writes its distinct, classified candidates as a new attempt of the batch;
2. re-decides only the units touched by the batch, from the candidates of all
   committed earlier batches plus its own, and writes the units whose three
   topics are decided and that no earlier batch emitted;
3. commits the attempt.

State is laid out by week, and a batch reads only the weeks it touches.  Files of
earlier batches are merged now and then, so their number stays bounded.

Writes are write-once attempts (``regionrisk.sources.store``): a batch replayed
after a failure -- Spark replays the same files under the same batch id --
writes an identical attempt and readers keep one committed attempt per batch.
Progress is tracked by the stream checkpoint.  The final signal rows do not
depend on batch sizes, arrival order, repeats or restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.operators.media import (
    CANDIDATE_KEY, TOPICS, UNIT, classify_candidates, decide_counts, metric_column, pivot_counts,
)
from regionrisk.sources.store import commit_attempt, merge_batches, new_attempt, read_committed, write_attempt
from regionrisk.sources.tables import batch_size

RESPONSE_SCHEMA = ("country STRING, week DATE, window_days INT, topic STRING, candidate_rank INT, http_status INT, "
                   "content_type STRING, body STRING, fetched_at TIMESTAMP")
CANDIDATE_SCHEMA = ("country STRING, week DATE, window_days INT, topic STRING, candidate_rank INT, semantic BOOLEAN, "
                    "count BIGINT, status STRING")
EMITTED_SCHEMA = ("country STRING, week DATE, window_days INT, gdelt_violence_count_30d BIGINT, "
                  "gdelt_protest_count_30d BIGINT, gdelt_rebellion_count_30d BIGINT")


def decided_units(cands: DataFrame, aliases: DataFrame, topics=tuple(TOPICS)) -> DataFrame:
    """Wide counts of units whose every topic is decided.

    A topic is decided by a non-semantic candidate, or when every rank the
    country may use (its alias ranks, or rank 0 when it has none) is a semantic
    error.
    """
    max_rank = aliases.groupBy("country").agg(F.max("candidate_rank").alias("_max_rank"))
    per_topic = cands.groupBy(*UNIT, "topic").agg(
        F.max((~F.col("semantic")).cast("int")).alias("_has_answer"),
        F.count_distinct(F.when(F.col("semantic"), F.col("candidate_rank"))).alias("_semantic_ranks"),
    ).join(F.broadcast(max_rank), "country", "left")
    decided = (F.col("_has_answer") == 1) | (
        F.col("_semantic_ranks") >= F.coalesce(F.col("_max_rank"), F.lit(0)) + 1)
    ready = per_topic.where(decided).groupBy(*UNIT).agg(F.count_distinct("topic").alias("_n")).where(
        F.col("_n") == len(topics)).select(*UNIT)
    counts = decide_counts(cands.join(ready, UNIT, "left_semi"))
    return pivot_counts(counts, topics=topics)


def earlier_rows(spark: SparkSession, state_dir: str, table: str, schema: str, batch_id: int, weeks: list[dt.date]) -> DataFrame:
    """Rows of ``table`` that batches before ``batch_id`` wrote for ``weeks``; files of other weeks are not read."""
    return read_committed(spark, state_dir, table, schema).where(F.col("week").isin(weeks) & (F.col("batch") < batch_id)).drop("batch")


def incremental_signals(spark: SparkSession, landing: str, state_dir: str, aliases: DataFrame,
                        max_files_per_trigger: int = 1, topics=tuple(TOPICS), schema: str = RESPONSE_SCHEMA,
                        merge_every: int = 16, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file not yet seen, then return all units emitted so far (one row each).

    A micro-batch takes a number of files or, if that is given, files of so many bytes.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        s, attempt = batch.sparkSession, new_attempt()
        write_attempt(classify_candidates(batch), state_dir, "candidates", batch_id, attempt, by="week")
        mine = s.read.schema(CANDIDATE_SCHEMA).parquet(
            f"{state_dir}/candidates/batch={batch_id}/attempt={attempt}")
        weeks = [r.week for r in mine.select("week").distinct().collect()]  # the calendar bounds them
        earlier = earlier_rows(s, state_dir, "candidates", CANDIDATE_SCHEMA, batch_id, weeks)
        touched = mine.select(*UNIT).distinct()
        # Landed copies of a candidate are identical, so any one of them stands for all.
        scope = earlier.unionByName(mine).join(touched, UNIT, "left_semi").dropDuplicates(CANDIDATE_KEY)
        emitted = earlier_rows(s, state_dir, "emitted", EMITTED_SCHEMA, batch_id, weeks)
        new = decided_units(scope, aliases, topics).join(emitted.select(*UNIT), UNIT, "left_anti")
        write_attempt(new, state_dir, "emitted", batch_id, attempt, by="week")
        commit_attempt(s, state_dir, batch_id, attempt)
        merge_batches(s, state_dir, {"candidates": CANDIDATE_SCHEMA, "emitted": EMITTED_SCHEMA}, merge_every, by="week")

    stream = (spark.readStream.schema(schema).options(**batch_size(max_files_per_trigger, max_bytes_per_trigger))
              .parquet(landing))
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return emitted_signals(spark, state_dir, topics)


def emitted_signals(spark: SparkSession, state_dir: str, topics=tuple(TOPICS)) -> DataFrame:
    """All units emitted by the stream so far."""
    out = read_committed(spark, state_dir, "emitted", EMITTED_SCHEMA)
    return out.select(*UNIT, *[metric_column(t) for t in topics])
