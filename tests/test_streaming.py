import os

from pyspark.sql import functions as F

from regionrisk.operators import media
from regionrisk.streaming import responses as stream_responses
from regionrisk.streaming.responses import decided_units


def land(df, folder, key, parts):
    """Write ``df`` as ``parts`` separate Parquet files in ``folder``, split by ``key``."""
    tagged = df.withColumn("_part", F.pmod(F.hash(key), F.lit(parts)))
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return folder


def test_incremental_signals_equal_batch_and_survive_restart(spark, sf01, tmp_dir):
    responses = spark.read.parquet(f"{sf01}/media_responses.parquet")
    aliases = spark.read.parquet(f"{sf01}/country_aliases.parquet")
    landing = land(responses, f"{tmp_dir}/landing", F.col("fetched_at"), 4)
    state = f"{tmp_dir}/state"
    first = stream_responses.incremental_signals(spark, f"{landing}/*", state, aliases)
    n1 = first.count()
    # A restart over the same checkpoint finds no new files and emits nothing twice.
    again = stream_responses.incremental_signals(spark, f"{landing}/*", state, aliases)
    assert again.count() == n1
    batch = decided_units(media.classify_candidates(responses), aliases)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    # Files landing later (here: repeats of earlier rows) change nothing.
    responses.limit(50).coalesce(1).write.parquet(f"{landing}/part_late")
    later = stream_responses.incremental_signals(spark, f"{landing}/*", state, aliases)
    assert later.count() == n1 and later.select("country", "week").distinct().count() == n1


def test_small_files_share_a_batch(spark, sf01, tmp_dir):
    from regionrisk.plans import jobs
    from regionrisk.sources.store import committed_batches
    responses = spark.read.parquet(f"{sf01}/media_responses.parquet")
    aliases = spark.read.parquet(f"{sf01}/country_aliases.parquet")
    landing = land(responses, f"{tmp_dir}/landing", F.col("fetched_at"), 4)
    got = stream_responses.incremental_signals(spark, f"{landing}/*", f"{tmp_dir}/st", aliases, max_bytes_per_trigger=jobs.LANDED_BYTES)
    assert len(committed_batches(spark, f"{tmp_dir}/st")) == 1
    batch = decided_units(media.classify_candidates(responses), aliases)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_merged_state_is_read_instead_of_its_batches(spark, tmp_dir):
    from regionrisk.sources import store
    schema = "week DATE, n BIGINT"

    def add(batch, attempt="a"):
        rows = spark.sql(f"select date'2025-01-04' + {batch % 2} * 7 as week, {batch}L as n")
        store.write_attempt(rows, tmp_dir, "numbers", batch, attempt, by="week")
        store.commit_attempt(spark, tmp_dir, batch, attempt)

    read = lambda: store.read_committed(spark, tmp_dir, "numbers", schema)
    assert read().isEmpty()
    for batch in range(4):
        add(batch)
    assert not store.merge_batches(spark, tmp_dir, {"numbers": schema}, every=5, by="week")
    # A merge that stopped half-way is not read.
    read().withColumnRenamed("batch", "of_batch").limit(1).write.parquet(f"{tmp_dir}/_merged/upto=3/attempt=0/numbers")
    assert {(r.n, r.batch) for r in read().collect()} == {(i, i) for i in range(4)}
    assert store.merge_batches(spark, tmp_dir, {"numbers": schema}, every=4, by="week")
    add(4)
    add(2, "late")  # a batch replayed after it was merged
    assert {(r.n, r.batch) for r in read().collect()} == {(i, i) for i in range(5)} and read().count() == 5
    files = read().where("week = '2025-01-11'").inputFiles()
    assert len(read().inputFiles()) == 3 and not any("batch=0" in f for f in files)
    plan = read().where("week = '2025-01-11'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(week") == 2
