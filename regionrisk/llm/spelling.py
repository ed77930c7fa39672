"""Group spelling variants: rare words that are one edit away from a much more frequent one.

Two words one edit apart share the first or the last half of the shorter one, so words meet
under their halves.  There they are compared as dense matrices of code points, tile against
tile: where common prefix and common suffix together reach the longer length less one, a single
code point was inserted, deleted or replaced.  Each pair counts in one place only, and a task
passes on counts and best partners, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.frames import meetings, saved, tasks, tile_pairs, whole_groups
from regionrisk.llm.url_rules import CAPITALS, SMALL

#: Latin letters; runs of them are words.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
#: Code points compared at once, over all pairs of rows in the tiles at hand.
CELLS = 1 << 24


def vocabulary(documents: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the runs of Latin letters of all texts, A-Z lower-cased, of enough code points and occurrences."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    as_written = documents.select(F.explode(runs).alias("run")).groupBy("run").count()
    return as_written.groupBy(F.translate("run", CAPITALS, SMALL).alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= least_count)


def _matrix(words: list[str], width: int) -> np.ndarray:
    """The code points of ``words``, one row each, padded with zeros."""
    lengths = np.array([len(w) for w in words])
    out = np.zeros((len(words), width), np.uint32)
    out[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return out


def single_edits(words: list[str], shorter: int, by_suffix: bool, group: np.ndarray, part: np.ndarray,
                 whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that are one edit apart, the shorter one of ``shorter`` code points.

    Pairs that share the first half are left to the groups by prefix, and pairs of one part to
    the meeting of that part alone.
    """
    width = shorter + 1
    forward, backward = _matrix(words, width), _matrix([w[::-1] for w in words], width)
    longer = forward[:, -1] != 0
    tile = max(1, min(32, isqrt(CELLS // width)))
    left, right = [np.empty(0, int)], [np.empty(0, int)]
    for x, y, compared in tile_pairs(group, tile, max(1, CELLS // (tile * tile * width))):
        prefix, suffix = ((m[x][:, :, None] != m[y][:, None, :]).argmax(axis=3) for m in (forward, backward))
        long_x, long_y = longer[x][:, :, None], longer[y][:, None, :]
        near = compared & ~(long_x & long_y) & (prefix + suffix >= shorter + (long_x | long_y) - 1)
        near &= (prefix < shorter // 2) == by_suffix
        near &= whole[x][:, :, None] | (part[x][:, :, None] != part[y][:, None, :])
        p, i, j = np.nonzero(near)
        left.append(x[p, i])
        right.append(y[p, j])
    return np.concatenate(left), np.concatenate(right)


def near_words(words: DataFrame, most: int = 1 << 13) -> DataFrame:
    """(word, n_near, near): of the words of ``words`` (word, n) that have near words, how many, and the most frequent of them.

    ``near`` has its count and the word; ties go to the smallest word in code-point order.
    """
    length = F.char_length("word")
    halves = []
    for shorter in (length, length - 1):
        for by_suffix in (False, True):
            half = F.right("word", F.floor(shorter / 2)) if by_suffix else F.left("word", F.floor(shorter / 2))
            halves.append(F.struct(shorter.alias("shorter"), F.lit(by_suffix).alias("by_suffix"),
                                   F.xxhash64(half, shorter, F.lit(by_suffix)).alias("half")))
    rows = words.select("word", "n", F.explode(F.array(*halves)).alias("at")).select("word", "n", "at.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            kind = table["shorter"].to_numpy() * 2 + table["by_suffix"].to_numpy()
            starts = np.flatnonzero(np.diff(kind, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(kind)], strict=True):
                some = table.slice(start, end - start)
                names = some["word"].to_pylist()
                left, right = single_edits(names, int(kind[start]) // 2, bool(kind[start] % 2),
                                           *(some[c].to_numpy() for c in ("meeting", "part", "whole")))
                # Rows of a meeting come with the most frequent word first, so the first partner is the best.
                best = np.full(len(names), len(names))
                np.minimum.at(best, left, right)
                np.minimum.at(best, right, left)
                found = np.bincount(np.concatenate([left, right]), minlength=len(names))
                has = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [some["word"].take(has).combine_chunks(), pa.array(found[has]), some["word"].take(best[has]).combine_chunks(),
                     some["n"].take(best[has]).combine_chunks()], ["word", "found", "near_word", "near_n"])

    met = meetings(rows, "half", "word", most).repartition(tasks(rows), "meeting").sortWithinPartitions(
        "shorter", "by_suffix", "meeting", F.desc("n"), "word")
    counted = met.mapInArrow(run, "word string, found long, near_word string, near_n long")
    rank = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near_word").alias("word")))
    return counted.groupBy("word").agg(F.sum("found").alias("n_near"), rank.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.rank")).alias("n"), "best.word").alias("near"))


def roots(forms: DataFrame, ratio: int, most: int) -> DataFrame:
    """(word, root): where the chain from each word of ``forms`` (word, form) ends.

    Each form is ``ratio`` times as frequent as its word and none more frequent than ``most``, so
    chains are short; each round doubles the steps taken.
    """
    step = forms.select("word", F.col("form").alias("root"))
    taken, length = 1, 1
    while ratio**length <= most:
        length += 1
    while taken < length:
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        step = saved(step.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "word-roots")
        taken *= 2
    return step


def variants(documents: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word of ``documents``: word, form, root, n, n_near and form_n.

    ``form`` is the most frequent word one edit away, if it occurs at least ``ratio`` times as
    often as the word, else null; ``root`` is where the forms lead, the word itself if it has none.
    Texts without words, and null texts, add nothing.
    """
    words = saved(vocabulary(documents, least_length, least_count), "vocabulary")
    near = words.join(near_words(words), "word", "left")
    listed = saved(near.withColumn("form", F.when(F.col("near.n") >= ratio * F.col("n"), F.col("near"))).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("form.word").alias("form"), F.col("form.n").alias("form_n")), "near-words")
    most = listed.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    ends = roots(listed.where("form is not null"), ratio, most)
    return listed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
