"""Best-fit packing of tokenised documents into sequences of a fixed length.

Packing depends on piece lengths alone, and there are at most as many lengths as a sequence
has tokens.  So documents are counted by length, the counts are packed as a small plan, and
every piece finds its place in the plan from its rank among the pieces of its length.

The plan begins with a dominance reduction: for each length, longest first, a sequence is
fixed for good where it provably does as well as any other that holds such a piece, either
because nothing else fits, or because the best partner fills the sequence, or because no
two pieces together fit in its stead.  What is left is packed best-fit, longest first.

Where the order of training matters, documents are packed in short consecutive runs instead,
each by a plan of its own.
"""

from __future__ import annotations

import base64
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.llm.frames import row_key, saved

#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Two spaces in a row, or a space beside other white space or at an end: words can't be encoded one by one.
UNEVEN = re.compile(r"\s\s|^\s|\s\Z")
#: Stands for one token of its own, the one after all byte pairs, wherever a text has it.
SEPARATOR = "<|endoftext|>"


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers; ``ranks`` is a file of byte-pair ranks."""

    def __init__(self, ranks: str, room: int = 300_000):
        with open(ranks, "rb") as f:
            merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={SEPARATOR: len(merges)})
        self.words: dict[str, bytes] = {}
        self.room = room

    def _ids(self, text: str) -> bytes:
        ids = self.model.encode(text, allowed_special="all") if SEPARATOR in text else self.model.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Words recur, and a word after a single space always has the same ids, so they are kept."""
        if UNEVEN.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        words = self.words
        try:
            return self._ids(first) + b"".join(map(words.__getitem__, rest))
        except KeyError:
            if len(words) > self.room:
                words.clear()
            for word in rest:
                if word not in words:
                    words[word] = self._ids(" " + word)
            return self._ids(first) + b"".join(map(words.__getitem__, rest))


@dataclass
class Sequences:
    """``count`` sequences that each hold the lengths of ``pieces``, with ``room`` tokens to spare."""

    count: int
    pieces: tuple[int, ...]
    room: int


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[Sequences], dict[int, int]]:
    """The sequences that can be fixed for good, and the pieces left over, by length."""
    left = {n: c for n, c in counts.items() if c}
    fixed: list[Sequences] = []

    def take(count: int, *pieces: int) -> None:
        fixed.append(Sequences(count, pieces, capacity - sum(pieces)))
        for n in pieces:
            left[n] -= count
            if not left[n]:
                del left[n]

    while True:
        before = len(fixed)
        for n in sorted(left, reverse=True):
            while n in left:
                room = capacity - n
                others = sorted(m for m in left if m <= room and (m != n or left[n] > 1))
                if not others:
                    take(left[n], n)
                    continue
                best = others[-1]
                smallest_two = 2 * others[0] if left[others[0]] - (others[0] == n) > 1 else sum(others[:2]) if len(others) > 1 else capacity + 1
                if best != room and smallest_two <= room:
                    break
                # Only as many as leave the argument true: it holds again for each sequence as long as both lengths last.
                take(left[n] // 2 if best == n else min(left[n], left[best]), n, best)
        if len(fixed) == before:
            return fixed, left


def best_fit(counts: dict[int, int], capacity: int) -> list[Sequences]:
    """Pack the longest pieces first, each into the open sequence with the least room that still takes it."""
    done: list[Sequences] = []
    open_by_room: dict[int, list[Sequences]] = {capacity: []}
    for n in sorted(counts, reverse=True):
        left = counts[n]
        while left:
            room = min((r for r, s in open_by_room.items() if r >= n and s), default=None)
            group = open_by_room[room].pop() if room else Sequences(left, (), capacity)
            each = min(group.room // n, left)
            filled = min(group.count, left // each)
            if filled < group.count and group.pieces:
                open_by_room.setdefault(group.room, []).append(Sequences(group.count - filled, group.pieces, group.room))
            open_by_room.setdefault(group.room - each * n, []).append(Sequences(filled, group.pieces + (n,) * each, group.room - each * n))
            left -= filled * each
    for groups in open_by_room.values():
        done += groups
    return done


@dataclass
class Plan:
    """For each length: from which rank on pieces go to which sequences, so many to each, at which offset."""

    slots: dict[int, tuple[np.ndarray, ...]]
    sequences: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            first, base, each, start = self.slots[int(n)]
            k = np.searchsorted(first, ranks[at], "right") - 1
            inside = ranks[at] - first[k]
            sequence[at] = base[k] + inside // each[k]
            offset[at] = start[k] + inside % each[k] * n
        return sequence, offset


def plan(counts: dict[int, int], capacity: int) -> Plan:
    fixed, left = reduce_by_dominance(counts, capacity)
    slots: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in counts}
    used = dict.fromkeys(counts, 0)
    base = 0
    for group in fixed + best_fit(left, capacity):
        start = 0
        for n in dict.fromkeys(group.pieces):
            each = group.pieces.count(n)
            slots[n].append((used[n], base, each, start))
            used[n] += each * group.count
            start += each * n
        base += group.count
    return Plan({n: tuple(np.array(s, np.int64).T) for n, s in slots.items()}, base)


def tokenised(documents: DataFrame, ranks: str, capacity: int, end: int, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, part and local_rank, and ids if asked for.

    A document's ids end with ``end``; a null text counts as empty.  Documents longer than
    ``capacity`` are cut into full pieces, the first of which may be shorter.  ``local_rank``
    numbers the pieces of a length within their ``part`` of the table.
    """
    columns = ["piece", "start", "length", "ids_crc32", "part", "local_rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = Encoder(ranks), TaskContext.get().partitionId(), [0] * (capacity + 1)
        close = struct.pack("<I", end)
        for batch in batches:
            rows, owner, kept = [], [], []
            for i, text in enumerate(batch["text"]):
                ids = encoder.encode(text.as_py() or "") + close
                total = len(ids) // 4
                stop = (total - 1) % capacity + 1
                start = piece = 0
                while start < total:
                    held = ids[4 * start : 4 * stop]
                    n = stop - start
                    rows.append((piece, start, n, zlib.crc32(held), part, seen[n]))
                    owner.append(i)
                    if keep_ids:
                        kept.append(np.frombuffer(held, "<i4"))
                    seen[n] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            table = np.array(rows, np.int64).reshape(-1, len(columns)).T
            arrays = [batch["doc_id"].take(pa.array(owner, pa.int64())), *map(pa.array, table)]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(kept, pa.list_(pa.int32()))] * keep_ids, ["doc_id", *columns, *["ids"] * keep_ids])

    kind = dict(documents.dtypes)["doc_id"]
    schema = ", ".join([f"doc_id {kind}", *[f"{c} long" for c in columns], *["ids array<int>"] * keep_ids])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pack(documents: DataFrame, ranks: str, capacity: int = 1024, end: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pack ``documents`` into sequences of at most ``capacity`` tokens; one row per piece.

    Columns: doc_id, piece, start (its document's tokens before it), length, ids_crc32,
    sequence_id, offset, and ids if ``keep_ids``.  Sequences have no gaps.  ``ranks`` must be
    a path that every executor can open.
    """
    pieces = saved(tokenised(documents, ranks, capacity, end, keep_ids), "pieces")
    by_part = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row for each length
    made = plan(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"])
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["before"].to_numpy() + batch["local_rank"].to_numpy()
            places = made.place(batch["length"].to_numpy(), rank)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *map(pa.array, places)], [*kept, "sequence_id", "offset"])

    rows = ranked.select(*kept, "local_rank", "before")
    schema = ", ".join(f"{c} {dict(rows.dtypes)[c]}" for c in kept) + ", sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumn("piece", F.col("piece").cast("int"))


def _runs(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.Table]:
    """The pieces of ``batches`` in their order, as tables of ``tokens`` tokens or just above; the last may have fewer."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while batch.num_rows:
            total = size + np.cumsum(batch["length"].to_numpy())
            cut = int(np.searchsorted(total, tokens)) + 1
            held.append(batch.slice(0, cut))
            if cut > batch.num_rows:
                size = int(total[-1])
                break
            yield pa.Table.from_batches(held)
            held, size, batch = [], 0, batch.slice(cut)
    if held:
        yield pa.Table.from_batches(held)


def pack_in_order(documents: DataFrame, ranks: str, order: str, capacity: int = 1024, end: int = 2, together: int = 256) -> DataFrame:
    """Pack ``documents`` so that sequences, by ``sequence_id``, follow the column ``order``; columns as ``pack`` with ids.

    Pieces are packed in consecutive runs that fill about ``together`` sequences, so none
    moves further than that from its place.  Within a run, sequences are numbered by the mean
    place of their pieces.  Larger runs leave less room unused but keep the order less closely.
    """
    pieces = tokenised(documents.orderBy(order, row_key()), ranks, capacity, end, keep_ids=True)
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for table in _runs(batches, together * capacity):
            lengths = table["length"].to_numpy()
            ranked = np.empty(len(lengths), np.int64)
            counts = {}
            for n in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == n)
                ranked[at] = np.arange(len(at))
                counts[n] = len(at)
            made = plan(counts, capacity)
            sequence, offset = made.place(lengths, ranked)
            mean = np.bincount(sequence, np.arange(len(sequence))) / np.bincount(sequence)
            number = np.empty(made.sequences, np.int64)
            number[np.argsort(mean, kind="stable")] = np.arange(done, done + made.sequences)
            done += made.sequences
            places = table.select(["part", *kept]).append_column("sequence", pa.array(number[sequence])).append_column("offset", pa.array(offset))
            yield from places.to_batches()

    types = dict(pieces.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in ["part", *kept]) + ", sequence long, offset long"
    packed = saved(pieces.mapInArrow(run, schema), "packed-runs")
    # Parts of the sorted table are numbered in its order; there is one row for each.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = packed.groupBy("part").agg((F.max("sequence") + 1).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return packed.join(F.broadcast(before), "part").select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "ids",
        (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset")
