"""Turn raw documents into packed training sequences, stage by stage.

``run`` writes each stage as Parquet in shared storage and hands it to the next, so a run
that loses executors repeats at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from regionrisk.llm import line_dedup, packing, quality_rules, simhash, source_mix
from regionrisk.llm.frames import saved
from regionrisk.llm.queries import MAX_REPEATED, MIN_WORDS
from regionrisk.sources.tables import read_table

#: The column that hands the training order from mixing to packing.
MOMENT = "training_moment"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that base limits or learned quality rules reject."""
    rules = quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, rules, MIN_WORDS, MAX_REPEATED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut three-line windows, and texts of fewer lines, that occur earlier in the corpus."""
    return line_dedup.without_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks, in training order."""
    return source_mix.in_training_order(docs, source_mix.mix(docs), MOMENT)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, numbered in training order; each piece carries its token ids."""
    return packing.pack_in_order(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), MOMENT)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
