"""Near-duplicate documents by SimHash fingerprints, linked at a small bit distance.

Equal fingerprints are collapsed first.  Two fingerprints that differ in at most r of 64
bits agree in three of r + 3 blocks of bits at least, so distinct fingerprints meet once under
each three of their blocks, about half of all bits.  There they are sorted by population count and compared tile against
tile with exclusive-or and bit counts; a pair of tiles whose population counts lie further
apart than r is skipped.  Comparison is exact: no link is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.components import components
from regionrisk.llm.frames import free_name, row_key, saved, whole_groups

TILE = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The 64 majority bits of the XXH64 hashes of all word shingles; 0 without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(b" ".join(run), seed) for run in runs), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of each row: the fingerprint as a signed long, 0 for null and empty texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle, seed) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, text_hash long, fingerprint long")


def _local_links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the fingerprints of equal buckets; each that has a link, and the first of its group here."""
    weight = np.bitwise_count(prints).astype(np.int16)
    order = np.lexsort((weight, bucket))
    bucket, prints, weight = bucket[order], prints[order], weight[order]
    n = len(prints)
    tiles = -(-n // TILE)
    pad = np.full(tiles * TILE, -1)
    pad[:n] = np.arange(n)
    pad = pad.reshape(tiles, TILE)
    first, last = pad[:, 0], np.minimum(pad[:, 0] + TILE, n) - 1
    parent = np.arange(n)

    def join(left: np.ndarray, right: np.ndarray) -> None:
        nonlocal parent
        while True:
            a, b = parent[left], parent[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (up := parent[parent], (up != parent).any())[1]:
                parent = up

    near = np.arange(tiles)
    step = 0
    while len(near):
        for part in range(0, len(near), 256):
            x = pad[near[part : part + 256]]
            y = pad[near[part : part + 256] + step]
            close = np.bitwise_count(prints[x][:, :, None] ^ prints[y][:, None, :]) <= radius
            close &= (bucket[x][:, :, None] == bucket[y][:, None, :]) & (x[:, :, None] < y[:, None, :]) & (x[:, :, None] >= 0)
            t, i, j = np.nonzero(close)
            join(x[t, i], y[t, j])
        # The next tile along matters where the bucket goes on and population counts stay within the radius.
        step += 1
        near = near[near + step < tiles]
        near = near[(bucket[last[near]] == bucket[first[near + step]]) & (weight[first[near + step]] - weight[last[near]] <= radius)]
    linked = np.flatnonzero(parent != np.arange(n))
    return prints[linked], prints[parent[linked]]


def links(prints: DataFrame, radius: int = 3, most: int = 1 << 14) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values of ``prints`` as all pairs within ``radius`` bits do.

    Of the links inside a group only enough to connect it are returned.  A block value
    shared by more than ``most`` fingerprints is cut into parts, and each pair of parts is
    compared in a task of its own.
    """
    edges = [64 * i // (radius + 3) for i in range(radius + 4)]
    blocks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]
    masks = [sum(three) for three in itertools.combinations(blocks, 3)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(signed(mask)).cast("long")), F.lit(k)) for k, mask in enumerate(masks)])).alias("block"))
    # One row for each crowded block; all others stay whole.
    crowded = keyed.groupBy("block").count().where(F.col("count") > most).select(
        "block", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    parted = keyed.join(crowded, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    met = parted.select("fingerprint", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64(
        "block", F.least("part", other), F.greatest("part", other)))).alias("meeting"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "meeting"):
            a, b = _local_links(rows["meeting"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """One row per row of ``documents``: doc_id, text_hash, fingerprint (long), root and component_id.

    Documents are linked if their fingerprints differ in at most ``radius`` bits.  ``root`` is
    the same for all that links connect, and ``component_id`` is the smallest doc_id among
    them (null if none has an id).  Texts without words have fingerprint 0 and are linked like
    any other.
    """
    prints = saved(fingerprints(documents, shingle, seed), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(links(distinct, radius))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def one_of_each(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with the columns it had.

    It is the row with the smallest doc_id; rows without an id come last, and of rows that
    share an id, or repeat a document whole, one stays.
    """
    key = free_name(documents, "_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    kept = near_duplicates(documents, shingle, radius).groupBy("root").agg(first.alias("first")).select(
        F.struct("first.doc_id", "first.text_hash").alias(key))
    # The join has brought rows of one key together, so dropping repeats moves nothing again.
    return documents.withColumn(key, row_key()).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
