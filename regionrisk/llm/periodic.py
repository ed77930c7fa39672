"""Find stretches of text that repeat with a period, such as looping boilerplate or stuck generators.

Words are appended in order.  Whenever a block of 2^k words is complete it becomes a catcher,
which waits for a repetition at a distance of 2^k to 2^(k+1) words: each further word completes
a suffix of the length of the block, to be compared with it.  A match is a square, and squares
of one period that follow each other merge into a run.  Catchers of one size do not depend on
each other, so all of them take a word at a time together.  A run of four periods always holds a
block that recurs twice, so a catcher asks for both.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text searched at a time; a longer text is searched alone.
TEXT_BYTES = 1 << 22
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of suffixes twice as long, from those of their halves."""
    both = (first * FACTOR + second) * MIX
    return both ^ (both >> np.uint64(31))


def runs(words: np.ndarray, longest: int, least: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among the word numbers ``words``, by start, then period.

    A run is a longest stretch with its smallest period, at least ``periods`` (4 or more) of them and
    ``least`` words long.  None is longer than ``longest``.
    """
    found: dict[tuple[int, int], int] = {}
    suffixes, block = _joined(words.astype(np.uint64), words.astype(np.uint64)), 1
    while periods * block <= longest:
        whole = suffixes[: len(suffixes) // block * block].reshape(-1, block)
        # Row b holds the suffixes that end while block b + 1 is appended: at a distance of block..2 * block - 1 from block b - 1.
        catcher, late = np.nonzero(whole[1:] == whole[:-1, :1])
        start, period = catcher * block, block + late
        again = start + 2 * period
        fits = again < len(suffixes)
        start, period, again = start[fits], period[fits], again[fits]
        recurs = suffixes[again] == suffixes[start]
        start, period = start[recurs], period[recurs]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        new = (np.diff(start, prepend=-2 * block) != block) | (np.diff(period, prepend=0) != 0)
        firsts = np.flatnonzero(new)
        lasts = np.append(firsts[1:], len(start))[: len(firsts)] - 1
        for first, last, q in zip(start[firsts].tolist(), start[lasts].tolist(), period[firsts].tolist(), strict=True):
            # The run goes on for less than a block before its first catcher, and less than two periods and blocks after the last.
            low, high = max(0, first - block), min(len(words) - q, last + 2 * block + q)
            breaks = np.flatnonzero(words[low:high] != words[low + q : high + q]) + low
            at = np.searchsorted(breaks, first)
            begin = int(breaks[at - 1]) + 1 if at else low
            length = (int(breaks[at]) if at < len(breaks) else high) + q - begin
            if length >= max(least, periods * q):
                found[begin, length] = min(q, found.get((begin, length), q))
        suffixes = _joined(suffixes[:-block], suffixes[block:])
        block *= 2
    return sorted((begin, length, q) for (begin, length), q in found.items())


def _searched(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Of each text the number of words, its runs, and what is left when each run keeps its first period."""
    numbers: defaultdict[bytes, int] = defaultdict(itertools.count(len(texts)).__next__)
    split = [text.split() for text in texts]
    # Each text ends with a number of its own, which no run can cross.
    joined = np.fromiter(itertools.chain.from_iterable(itertools.chain(map(numbers.__getitem__, words), (i,)) for i, words in enumerate(split)),
                         np.int64, sum(map(len, split)) + len(split))
    ends = np.cumsum([len(words) + 1 for words in split])
    found = runs(joined, max(map(len, split)))
    of_text = np.searchsorted(ends, [begin for begin, _, _ in found], "right")
    own = defaultdict(list)
    for i, (begin, length, q) in zip(of_text.tolist(), found, strict=True):
        own[i].append((begin - (int(ends[i - 1]) if i else 0), length, q))
    for i, words in enumerate(split):
        keep = np.ones(len(words), bool)
        for begin, length, q in own[i]:
            keep[begin + q : begin + length] = False
        yield len(words), own[i], b" ".join(itertools.compress(words, keep.tolist()) if own[i] else words)


def collapsed(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_words, runs and collapsed.

    ``runs`` lists (start, length, period) in words, by start, then period: every longest stretch of
    six words or more that repeats its smallest period at least four times.  ``collapsed`` is the text
    without the words that a run repeats, joined by single spaces.  Words are separated by white
    space; null texts have none, no runs and an empty ``collapsed``.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]])
            part = np.cumsum(lengths) // TEXT_BYTES
            for start, end in itertools.pairwise([*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(lengths)]):
                counts, found, texts = zip(*_searched([t.as_py() or b"" for t in batch["text"][start:end]]), strict=True)
                rows = [[{"start": a, "length": n, "period": q} for a, n, q in own] for own in found]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array(counts, pa.int64()), pa.array(rows, pa.list_(run)),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        search, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
