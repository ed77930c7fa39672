"""Exact removal of long repeated byte strings, with a transform built column by column.

A string of ``span`` bytes is repeated if it starts at another place of the corpus too.
Every string of that length is filed under its anchor, the place in it where the hash of
64 bytes is least.  Equal strings have equal anchors at the same distance, so strings that
share no anchor need no comparison, and those that do can be written below each other with
the anchor in one column.

The pieces of text around anchors that occur more than once form a collection.  Its
columns lie in an external file that is read once, last column first.  Each round inserts
one symbol of every piece: the Burrows-Wheeler order of the pieces, as sorted by what
follows the column, is updated to the order that includes it, together with the length of
the prefix that each piece shares with the one before.  Where that prefix reaches ``span``,
the string that starts in the column is repeated.

Collections hold whole anchors and stay small.  An anchor with more pieces than one task
should hold, such as a notice that a large part of the documents has, each time in another
surrounding, is not made into a collection: its strings are counted across the cluster.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.frames import row_key, saved, whole_groups

GRAM = 64
#: Starts of strings that are looked at together, as a power of two.
STRETCH_BITS = 18
MULTIPLIER = 0x9E3779B97F4A7C15
#: Never a byte of UTF-8.
GAP = 0xFF


class Anchors:
    """Finds the runs of string starts that share an anchor."""

    def __init__(self, span: int):
        self.span, self.window = span, span - GRAM + 1
        n = (1 << STRETCH_BITS) + span
        self.power = np.ones(n + 1, np.uint64)
        self.inverse = np.ones(n + 1, np.uint64)
        np.multiply.accumulate(np.full(n, MULTIPLIER, np.uint64), out=self.power[1:])
        np.multiply.accumulate(np.full(n, pow(MULTIPLIER, -1, 1 << 64), np.uint64), out=self.inverse[1:])

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(anchor hash, start, number of starts, distance from start to anchor) of each run."""
        for at in range(0, len(text) - self.span + 1, 1 << STRETCH_BITS):
            x = np.frombuffer(text, np.uint8, min(len(text) - at, (1 << STRETCH_BITS) + self.span - 1), at)
            sums = np.zeros(len(x) + 1, np.uint64)
            np.cumsum((x + np.uint64(1)) * self.power[: len(x)], out=sums[1:])
            grams = (sums[GRAM:] - sums[:-GRAM]) * self.inverse[: len(x) - GRAM + 1]
            grams ^= grams >> np.uint64(31)
            grams *= np.uint64(0xD6E8FEB86659FD93)
            grams ^= grams >> np.uint64(32)
            # The low bits of the key are the position, so that ties go to the first.
            low = np.uint64((1 << (STRETCH_BITS + 1)) - 1)
            least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
            wide = 1
            while 2 * wide <= self.window:
                least = np.minimum(least[:-wide], least[wide:])
                wide *= 2
            rest = self.window - wide
            least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
            anchor = (least & low).astype(np.int64)
            starts = np.flatnonzero(np.diff(anchor, prepend=-1))
            counts = np.diff(starts, append=len(anchor))
            yield from zip(grams[anchor[starts]].view(np.int64).tolist(), (starts + at).tolist(), counts.tolist(), (anchor[starts] - starts).tolist(), strict=True)


def pieces(documents: DataFrame, span: int) -> DataFrame:
    """(anchor, digest, key, start, starts, lead) of each run of string starts with one anchor; digest is that of the run's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(span)
        for batch in batches:
            rows, owner = [], []
            for i, text in enumerate(batch["text"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                before = len(rows)
                for anchor, start, n, lead in anchors.runs(data):
                    rows.append((anchor, xxhash.xxh3_64_intdigest(data[start : start + n - 1 + span]) - (1 << 63), start, n, lead))
                owner += [i] * (len(rows) - before)
            table = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([*map(pa.array, table[:2]), batch["key"].take(pa.array(owner, pa.int64())), *[pa.array(x.astype(np.int32)) for x in table[2:]]],
                                             ["anchor", "digest", "key", "start", "starts", "lead"])

    rows = documents.select("key", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"anchor long, digest long, key {dict(rows.dtypes)['key']}, start int, starts int, lead int")


def repeated_starts(texts: list[bytes], leads: np.ndarray, copies: np.ndarray, span: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of repeated string starts in a collection of aligned pieces: (piece, first start, number of starts).

    ``leads`` are the bytes before each anchor; a piece that stands for several ``copies``
    is repeated throughout.
    """
    n, before = len(texts), int(leads.max())
    first = before - leads  # the column of each piece's first byte
    sizes = np.array([len(t) for t in texts])
    last = first + sizes - span  # the column of its last string
    width = int((first + sizes).max())
    with tempfile.TemporaryFile() as file:
        columns = np.memmap(file, np.uint8, "w+", shape=(width, n))
        for at in range(0, n, 4096):
            rows = np.full((min(4096, n - at), width), GAP, np.uint8)
            for i, row in enumerate(rows):
                row[first[at + i] : first[at + i] + sizes[at + i]] = np.frombuffer(texts[at + i], np.uint8)
            columns[:, at : at + 4096] = rows.T
        order, shared = np.arange(n), np.zeros(n + 1, np.int32)  # shared has one end mark more
        opened = np.full(n, -1)
        for column in range(width - 1, -1, -1):
            symbols = np.asarray(columns[column])[order]
            moved = np.argsort(symbols, kind="stable")
            # Between a symbol and its last occurrence before, the least shared prefix counts.
            symbols = symbols[moved]
            fresh = np.minimum.reduceat(shared, np.append(0, moved + 1))[:n] + 1
            fresh[np.flatnonzero(np.diff(symbols, prepend=symbols[0])) if n > 1 else []] = 0
            fresh[0] = 0
            order, shared = order[moved], np.append(fresh, 0).astype(np.int32)
            long = shared >= span
            hit = np.zeros(n, bool)
            hit[order] = long[:-1] | long[1:]
            hit = (hit | (copies > 1)) & (first <= column) & (column <= last)
            begun, ended = hit & (opened < 0), ~hit & (opened >= 0)
            if ended.any():
                at = np.flatnonzero(ended)
                yield at, column + 1 - first[at], opened[at] - column
                opened[at] = -1
            opened[begun] = column
        at = np.flatnonzero(opened >= 0)
        yield at, -first[at], opened[at] + 1
        del columns


def each_string(pieces: DataFrame, span: int) -> DataFrame:
    """One row per string of each of ``pieces``: its anchor and digest, where it starts (skip), copies, and what tells strings apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, copies, lead, text in zip(*[batch[c] for c in ("anchor", "digest", "copies", "lead", "text")], strict=True):
                data = text.as_buffer().to_pybytes()
                n = len(data) - span + 1
                hashes = np.fromiter((xxhash.xxh3_64_intdigest(data[i : i + span]) for i in range(n)), np.uint64, n)
                skip = np.arange(n, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(anchor, n), pa.repeat(digest, n), pa.repeat(copies, n), pa.array(skip),
                    pa.array((lead.as_py() - skip).astype(np.int32)), pa.array(hashes.view(np.int64))], ["anchor", "digest", "copies", "skip", "distance", "string"])

    return pieces.mapInArrow(run, "anchor long, digest long, copies long, skip int, distance int, string long")


def repeated(documents: DataFrame, span: int, most: int = 1 << 15) -> DataFrame:
    """(key, runs) of each document (key, text) that has repeated strings; runs has start and starts of each run of them.

    Anchors with more than ``most`` different pieces have their strings counted one by one.
    """
    found = saved(pieces(documents, span), "pieces")
    # Written on its own: the join can then split an anchor that a large part of all pieces share.
    common = saved(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "common-anchors")
    suspects = saved(found.join(common, "anchor", "left_semi"), "suspects")
    # One piece stands for all with the same text.
    distinct = saved(suspects.groupBy("anchor", "digest").agg(F.min(F.struct("key", "start", "starts", "lead")).alias("at"), F.count("*").alias("copies")), "distinct-pieces")
    crowded = saved(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > most).select("anchor"), "crowded-anchors")

    def with_text(rows: DataFrame) -> DataFrame:
        wanted = rows.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(F.struct(
            "anchor", "digest", "copies", "at.lead", (F.col("at.start") + 1).alias("from"), (F.col("at.starts") + span - 1).alias("bytes"))).alias("cuts"))
        return documents.join(wanted, "key").select(F.col("text").cast("binary").alias("text"), F.explode("cuts").alias("c")).select(
            "c.anchor", "c.digest", "c.copies", "c.lead", F.substring("text", F.col("c.from"), F.col("c.bytes")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "anchor", most):
            texts = [x.as_buffer().to_pybytes() for x in rows["text"]]
            runs = list(repeated_starts(texts, rows["lead"].to_numpy(), rows["copies"].to_numpy(), span))
            at, start, count = (np.concatenate(x) for x in zip(*runs, strict=True))
            yield pa.RecordBatch.from_arrays([rows["anchor"].combine_chunks().take(pa.array(at)), rows["digest"].combine_chunks().take(pa.array(at)),
                                              pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))], ["anchor", "digest", "skip", "starts"])

    collections = with_text(distinct.join(crowded, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor")
    verdicts = saved(collections.mapInArrow(run, "anchor long, digest long, skip int, starts int"), "repeated-pieces")
    if not crowded.isEmpty():
        strings = saved(each_string(with_text(distinct.join(crowded, "anchor", "left_semi")), span), "crowded-strings")
        same = ["anchor", "distance", "string"]
        often = saved(strings.groupBy(*same).agg(F.sum("copies").alias("n")).where("n > 1").select(*same), "repeated-strings")
        verdicts = verdicts.union(strings.join(often, same, "left_semi").select("anchor", "digest", "skip", F.lit(1)))
    return suspects.select("anchor", "digest", "key", "start").join(verdicts, ["anchor", "digest"]).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("skip")).alias("start"), "starts"))).alias("runs"))


def without_repeats(documents: DataFrame, span: int = 400, most: int = 1 << 15) -> DataFrame:
    """Remove every byte of ``text`` covered by a string of ``span`` bytes that also starts elsewhere.

    Texts are taken as UTF-8 bytes, null as empty; strings do not cross documents.  Returns
    one row per document: doc_id, text_hash, n_bytes, removed (array of start and end, apart
    from each other) and kept (the other bytes, as binary).  Rows that repeat a document
    whole count as documents of their own.  ``most`` bounds the pieces of text that a task
    compares at once; it does not change the result.
    """
    rows = documents.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    joined = rows.join(repeated(rows, span, most), "key", "left").select("key", F.col("text").cast("binary").alias("text"), "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(batch["text"], batch["runs"].to_pylist(), strict=True):
                data, spans = text.as_buffer().to_pybytes(), []
                for r in runs or []:
                    start, end = r["start"], r["start"] + r["starts"] - 1 + span
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                edges = [0, *[x for s in spans for x in (s["start"], s["end"])], len(data)]
                sizes.append(len(data))
                removed.append(spans)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                                             ["key", "n_bytes", "removed", "kept"])

    return joined.mapInArrow(run, f"key {dict(joined.dtypes)['key']}, n_bytes long, removed array<struct<start: int, end: int>>, kept binary").select(
        "key.doc_id", "key.text_hash", "n_bytes", "removed", "kept")
