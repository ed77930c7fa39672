"""The corpus operators as queries over the tables of one folder, each over every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.llm import (
    line_dedup, minhash, packing, periodic, quality_rules, repeats, simhash, source_mix, spelling, top_k, toxicity, url_rules, warc,
)
from regionrisk.sources.tables import read_table

URL_LIST = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
MIN_WORDS, MAX_REPEATED = 50, 0.5


def packed_sequences(spark: SparkSession, data_dir: str, capacity: int = 1024) -> DataFrame:
    """Every document packed into sequences of 1024 tokens: one row per piece with its place."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(read_table(spark, data_dir, "documents"), ranks, capacity)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = top_k.whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url with its host, path and verdict, by the list or by mined rules."""
    return url_rules.judge(read_table(spark, data_dir, "pages"), URL_LIST).drop("url")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it, in training order."""
    mixed = source_mix.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        F.get("positions", F.lit(0)).alias("first_position")).orderBy("first_position", "doc_id")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether base limits and learned rules keep it."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(documents, read_table(spark, data_dir, "labels"))
    failed = (F.col("s.n_words") < MIN_WORDS) | (F.col("s.n_repeat_words") > MAX_REPEATED * F.col("s.n_words"))
    return quality_rules.with_statistics(documents.select("doc_id", "text"), "s").select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
        failed.alias("base_failed"), (~failed & ~quality_rules.rejected(rules, "s")).alias("kept"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes."""
    cut = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line windows that occur earlier."""
    return line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from normalised web archives."""
    return warc.archived(read_table(spark, data_dir, "pages"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the labelled documents is held out from training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").alias("offending_sentences"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates: those that share 85 % of their three-word shingles."""
    found = minhash.near_duplicates(read_table(spark, data_dir, "documents"), percent=85, shingle=3)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word of ``documents`` of seven letters or more that occurs twice, with the spelling it may stand for."""
    return spelling.variants(documents)


def looping_documents(documents: DataFrame) -> DataFrame:
    """Every document with its longest periodic run, and digests of all its runs and of the text without repetitions.

    Of runs equally long the first counts, then the one with the smaller period; without runs its columns are null.
    """
    found = periodic.collapsed(documents)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"], r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.rank")).alias("length"),
        F.col("longest.period").alias("period"), F.floor(-1000 * F.col("longest.rank") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
