"""Exact top-k search by inner product with a three-phase uniform threshold.

A vector is split into a few lists of components, and a score is the sum of its partial
scores.  Phase one takes the best entries of each list and adds up their full scores; the
k-th best of these is a safe cutoff for the query.  Phase two collects every entry with a
partial score of at least an equal share of the cutoff in some list: no other entry can
reach it.  Phase three resolves the scores of the collected entries and keeps the best.

Queries and candidates are dealt to the cells of a grid, a tile of queries and a part of the
candidates each, and every phase is one job over all cells.  Cutoffs travel as a column of the
queries, so nothing that grows with the tables passes through the driver or a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.llm.frames import saved, tasks

#: Candidates compared with a tile of queries at a time.
BLOCK = 512
#: Candidates that a tile of queries meets in one cell, at most about.
PART = 1 << 18
#: Floats and doubles hold whole numbers exactly up to here.
EXACT_FLOAT, EXACT = 2.0**24, 2.0**53


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, v): each component x as floor(scale * x); vectors that are null or hold null or non-finite components are left out."""
    x = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select("vec_id", x.alias("v"))


def _matrix(v: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros, longer ones cut, which leaves their products with width-long ones."""
    flat, offsets = v.flatten().to_numpy(zero_copy_only=False), v.offsets.to_numpy() - v.offsets[0].as_py()
    lengths = np.diff(offsets)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(v), width))
    for i, n in enumerate(np.minimum(lengths, width)):
        out[i, :n] = flat[offsets[i] : offsets[i] + n]
    return out


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each query the k entries with the highest scores, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], vec[keep], score[keep]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, lists: int = 2, tile: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best candidates of each query by inner product of whole vectors.

    Both tables have vec_id and v, whole numbers as doubles.  A query's own id is no candidate;
    ties go to the smaller vec_id; queries with fewer than k candidates get all.  Repeated query
    ids count once.  A task holds about ``tile`` queries and reads its candidates in blocks;
    every candidate is shuffled once for each tile and phase.
    """
    rows = saved(candidates.select("vec_id", "v"), "candidates")
    asked = saved(queries.dropDuplicates(["vec_id"]).select("vec_id", "v"), "queries")
    tiles, at_once = max(1, -(-asked.count() // tile)), tasks(rows)
    parts = max(-(-at_once // tiles), -(-rows.count() // PART))

    def cells(limited: DataFrame) -> DataFrame:
        """Rows of every cell, its queries first."""
        every_part, every_tile = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, tiles))
        left = limited.select(F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).alias("tile"), every_part.alias("part"), F.lit(False).alias("candidate"),
                              "vec_id", "v", "cutoff")
        right = rows.select(every_tile.alias("tile"), F.pmod(F.monotonically_increasing_id(), F.lit(parts)).alias("part"), F.lit(True).alias("candidate"),
                            "vec_id", "v", F.lit(None).cast("double").alias("cutoff"))
        cell = (F.col("tile") * parts + F.col("part")).cast("int").alias("cell")
        return left.unionByName(right).select(cell, "candidate", "vec_id", "v", "cutoff").repartitionById(at_once, "cell").sortWithinPartitions(
            "cell", "candidate")

    unlimited = F.lit(float("-inf"))
    heads = cells(asked.withColumn("cutoff", unlimited)).mapInArrow(_list_heads(k, lists), "query_id long, scores array<double>")
    highest = F.sort_array(F.flatten(F.collect_list("scores")), asc=False)  # k scores of each part
    cutoffs = heads.groupBy(F.col("query_id").alias("vec_id")).agg(F.get(highest, F.lit(k - 1)).alias("cutoff"))
    limited = asked.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", unlimited))
    found = cells(limited).mapInArrow(_sufficient(k, lists), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _cells(batches: Iterator[pa.RecordBatch], lists: int) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator]]:
    """Of each cell with queries: their ids, their cutoffs, and (ids, partial scores by list, which are the query itself) of its blocks."""

    def runs() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            kind = batch["cell"].to_numpy() * 2 + batch["candidate"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(kind, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(kind)], strict=True):
                yield kind[start] // 2, bool(kind[start] % 2), batch.slice(start, end - start)

    def blocks(q: np.ndarray, ids: np.ndarray, candidates: Iterator) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        width = q.shape[1]
        cuts = [slice(a[0], a[-1] + 1) for a in np.array_split(np.arange(width), min(lists, width))]
        high, short = np.abs(q).max(initial=0), q.astype(np.float32)
        for _, _, run in candidates:
            for at in range(0, run.num_rows, BLOCK):
                block = run.slice(at, BLOCK)
                x, own = _matrix(block["v"], width), block["vec_id"].to_numpy()
                most = high * np.abs(x).max(initial=0) * width
                if most < EXACT_FLOAT:
                    x = x.astype(np.float32)
                    parts = [short[:, c] @ x[:, c].T for c in cuts]
                else:
                    parts = [q[:, c] @ x[:, c].T if most < EXACT else _long_products(q[:, c], x[:, c]) for c in cuts]
                yield own, parts, ids[:, None] == own[None, :]

    for _, cell in groupby(runs(), key=lambda run: run[0]):
        asked, rest = [], iter(())
        for kind, of_kind in groupby(cell, key=lambda run: run[1]):
            if kind:
                rest = of_kind
                break
            asked = [run for _, _, run in of_kind]
        if asked:
            held = pa.Table.from_batches(asked).combine_chunks()
            v = held["v"].chunk(0)
            width = max(1, int(np.diff(v.offsets.to_numpy()).max()))
            yield held["vec_id"].to_numpy(), held["cutoff"].to_numpy(), blocks(_matrix(v, width), held["vec_id"].to_numpy(), rest)


def _list_heads(k: int, lists: int):
    """Phase one: of each query and cell, the k highest full scores among the best entries of each list."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, blocks in _cells(batches, lists):
            top = np.full((len(ids), k), -np.inf)
            for _, parts, same in blocks:
                full = sum(parts)
                full[same] = -np.inf
                seen = np.full(full.shape, -np.inf, full.dtype)
                for p in parts:
                    best = np.argpartition(-p, min(k, p.shape[1]) - 1, axis=1)[:, :k]
                    np.put_along_axis(seen, best, np.take_along_axis(full, best, 1), 1)
                both = np.concatenate([top, seen], axis=1)
                top = -np.partition(-both, k - 1, axis=1)[:, :k]
            scores = pa.ListArray.from_arrays(np.arange(0, top.size + 1, k, np.int32), top.ravel().astype(float))
            yield pa.RecordBatch.from_arrays([pa.array(ids), scores], ["query_id", "scores"])

    return heads


def _sufficient(k: int, lists: int):
    """Phases two and three: entries that reach a share of the cutoff in some list, then their exact scores, the k best of each cell."""

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, cutoff, blocks in _cells(batches, lists):
            best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
            for own, parts, same in blocks:
                share = (cutoff / len(parts))[:, None]
                q, c = np.nonzero(np.logical_or.reduce([p >= share for p in parts]) & ~same)
                full = sum(p[q, c] for p in parts).astype(float)
                high = full >= cutoff[q]
                best = _best(*[np.concatenate(x) for x in zip(best, (q[high], own[c[high]], full[high]), strict=True)], k)
            yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2].astype(np.int64))], ["query_id", "vec_id", "score"])

    return sufficient


def _long_products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Products too large for exact doubles, by whole numbers of any size; the sum is rounded once, and kept in the range of a long."""
    exact = np.vectorize(int, otypes=[object])(q) @ np.vectorize(int, otypes=[object])(x).T
    return np.clip(exact.astype(float), -(2.0**62), 2.0**62)
