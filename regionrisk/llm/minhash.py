"""Near-duplicate documents by the similarity of their word shingles, found with b-bit MinHash.

A document is the set of its distinct shingles.  Of 128 minima over the set, bands of four give
candidates, and only the two low bits of each are kept to compare them: equal bits, corrected
for those equal by chance, estimate the similarity.  Two sets above the limit miss all bands, or
fail the estimate, about once in a thousand million pairs.

Candidates decide only which documents are looked at together.  There every link is confirmed on
full sets, read from the texts once more.  Equal sets are one node from the start, and inside a
group only links that connect it are passed on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.components import components, local_roots
from regionrisk.llm.frames import meetings, row_key, saved, tile_pairs, whole_groups
from regionrisk.llm.simhash import LOWER

#: Minima of a signature, minima in a band, and low bits kept of each minimum.
MINIMA, BAND, BITS = 128, 4, 2
#: Odd factors that give each minimum its own order of the shingle hashes.
FACTORS = np.random.default_rng(1).integers(1 << 62, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
#: Rows of a tile, and groups from which on pivots replace the comparison of all pairs.
TILE, PIVOTS_FROM = 64, 512


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of ``text``; fewer words are one shingle, no words none."""
    words = text.translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*[words[i:] for i in range(size)]) if len(words) >= size else [words]
    hashed = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((hashed(b" ".join(run)) for run in runs), np.uint64))


def signature(hashes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The band keys of a set, and the low bits of its minima, one bit plane after the other."""
    minima = np.full(MINIMA, np.iinfo(np.uint64).max)
    for part in range(0, len(hashes), 4096):
        np.minimum(minima, (hashes[part : part + 4096, None] * FACTORS).min(axis=0), out=minima)
    bands = (minima.reshape(-1, BAND) * FACTORS[:BAND]).sum(axis=1, dtype=np.uint64) ^ FACTORS[: MINIMA // BAND]
    # The lowest bits of a product follow those of the hash, so bits from its middle are kept.
    planes = (minima >> np.uint64(32)) >> np.arange(BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    return bands, np.packbits(planes.astype(np.uint8), axis=1).tobytes()


def signatures(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_key, signature, bands) of each row; equal sets have one set_key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, low, bands = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_buffer().to_pybytes() if text.is_valid else b"", shingle)
                own, bits = signature(found)
                counts.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                low.append(bits)
                bands.append(own.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(low, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_key", "signature", "bands"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, text_hash long, n_shingles long, set_key binary, "
                                "signature binary, bands array<long>")


def most_different(percent: int) -> int:
    """Of the kept minima, how many differ at most between sets of that similarity: the mean and six deviations."""
    differs = (1 - 2.0**-BITS) * (1 - percent / 100)
    return int(MINIMA * differs + 6 * (MINIMA * differs * (1 - differs)) ** 0.5)


def _different(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many kept minima differ, for signatures as (..., plane, word)."""
    return np.bitwise_count(np.bitwise_or.reduce(a ^ b, axis=-2)).sum(axis=-1, dtype=np.int32)


def _pivot_links(bits: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect at least all rows with ``near`` or fewer differences, without comparing all pairs.

    A pivot is linked to every row within ``2 * near`` and stands in for those within ``near``.
    Differences obey the triangle inequality: of two near rows with a pivot each, either pivot
    reaches both.
    """
    left, right, waiting = [], [], np.ones(len(bits), bool)
    for pivot in range(len(bits)):
        if waiting[pivot]:
            apart = _different(bits[pivot], bits)
            reached = np.flatnonzero(apart <= 2 * near)
            left.append(np.full(len(reached), pivot))
            right.append(reached)
            waiting[apart <= near] = False
    return np.concatenate(left), np.concatenate(right)


def candidate_links(sets: DataFrame, percent: int, most: int = 1 << 14) -> DataFrame:
    """Links (a, b) between the nodes of ``sets`` (node, signature, bands) that connect all sets as similar as ``percent``, and others."""
    near = most_different(percent)
    banded = sets.select("node", "signature", F.explode("bands").alias("band"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "meeting"):
            node, meeting = rows["node"].to_numpy(), rows["meeting"].to_numpy()
            bits = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(len(node), BITS, -1)
            starts = np.flatnonzero(np.diff(meeting, prepend=~meeting[:1]))
            sizes = np.diff(starts, append=len(meeting))
            few = np.flatnonzero(np.repeat(sizes < PIVOTS_FROM, sizes))
            left, right = [np.empty(0, int)], [np.empty(0, int)]
            for x, y, compared in tile_pairs(meeting[few], TILE, 64) if len(few) else ():
                p, i, j = np.nonzero(compared)
                x, y = few[x[p, i]], few[y[p, j]]
                close = _different(bits[x], bits[y]) <= near
                left.append(x[close])
                right.append(y[close])
            for start, size in zip(starts[sizes >= PIVOTS_FROM], sizes[sizes >= PIVOTS_FROM], strict=True):
                x, y = _pivot_links(bits[start : start + size], near)
                left.append(start + x)
                right.append(start + y)
            root = local_roots(len(node), np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    met = meetings(banded, "band", "node", most).select("node", "signature", "meeting")
    return met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def _shared(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many hashes each set of ``left`` shares with each of ``right``, by products of 0/1 matrices ``width`` hashes wide."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        row, value = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.minimum(np.searchsorted(both, value), max(len(both) - 1, 0))
        known = both[at] == value if len(both) else np.zeros(len(value), bool)
        order = np.argsort(at[known], kind="stable")
        sides.append((row[known][order], at[known][order]))
    out = np.zeros((len(left), len(right)), np.int64)
    for part in range(0, len(both), width):
        ones = []
        for sets, (row, at) in zip((left, right), sides, strict=True):
            some = slice(*np.searchsorted(at, [part, part + width]))
            matrix = np.zeros((len(sets), width), np.float32)
            matrix[row[some], at[some] - part] = 1
            ones.append(matrix)
        out += (ones[0] @ ones[1].T).astype(np.int64)
    return out


def similar_pairs(sets: list[np.ndarray], percent: int, tile: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``sets`` whose shared hashes are at least ``percent`` of all their hashes."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    tiles = [order[at : at + tile] for at in range(0, len(order), tile)]
    left, right = [np.empty(0, int)], [np.empty(0, int)]
    for number, x in enumerate(tiles):
        for y in tiles[number:]:
            if 100 * size[x[-1]] < percent * size[y[0]]:
                break  # all later sets are too large
            shared = _shared([sets[i] for i in x], [sets[i] for i in y])
            i, j = np.nonzero(100 * shared >= percent * (size[x][:, None] + size[y][None, :] - shared))
            left.append(x[i])
            right.append(y[j])
    return np.concatenate(left), np.concatenate(right)


def confirmed_links(texts: DataFrame, percent: int, shingle: int, most: int = 1 << 21) -> DataFrame:
    """Links (a, b) that connect the nodes of ``texts`` (node, root, n_shingles, text) as all links on full sets within a root do.

    A root with more than ``most`` shingles is cut into parts that meet pair by pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "meeting"):
            node, meeting = rows["node"].to_numpy(), rows["meeting"].to_numpy()
            starts = np.flatnonzero(np.diff(meeting, prepend=~meeting[:1]))
            found = []
            for start, end in zip(starts, [*starts[1:], len(node)], strict=True):
                sets = [shingles(t.as_buffer().to_pybytes(), shingle) for t in rows["text"].slice(start, end - start)]
                root = local_roots(len(sets), *similar_pairs(sets, percent))
                linked = np.flatnonzero(root != np.arange(len(sets)))
                found.append((node[start + linked], node[start + root[linked]]))
            a, b = (np.concatenate(side) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    met = meetings(texts, "root", "node", most, F.col("n_shingles")).select("node", F.col("text").cast("binary").alias("text"), "meeting")
    return met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """One row per row of ``documents``: doc_id, text_hash, n_shingles and component_id.

    Documents are linked if at least ``percent`` in a hundred of all their distinct shingles of
    ``shingle`` words, A-Z lower-cased, are in both.  Texts with fewer words have one shingle;
    null texts and texts without words have none and are linked with nothing.  component_id is the
    smallest doc_id among all that links connect; it is null if none has an id.
    """
    rows = saved(signatures(documents, shingle), "signatures")
    alike = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first(F.struct("doc_id", "text_hash")).alias("key"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    sets = saved(alike.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    near = components(candidate_links(sets, percent))
    members = sets.join(near, "node").select("key", "node", "root", "n_shingles")
    texts = documents.select(row_key().alias("key"), "text").join(members, "key").dropDuplicates(["key"])
    groups = components(confirmed_links(texts, percent, shingle))
    rooted = sets.join(groups, "node", "left").select("set_key", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_set = rooted.join(smallest, "root").select("set_key", "component_id")
    return rows.join(of_set, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
