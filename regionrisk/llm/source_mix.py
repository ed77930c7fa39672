"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight that moves in a straight line from the start of training to
its end.  The integral of that weight is the source's share of all words; a source may
be repeated only so often, and what it cannot fill goes to the others by weight.  Every
copy of a document then stands at some point of its source's cumulative demand, and
inverting the integral gives the moment of training at which that demand is reached.
Sorting by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.llm.frames import free_name, named, row_key, saved

#: Start and end weight of the sources in order of their names, repeating: means of 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def source_targets(sizes: DataFrame, schedule=SCHEDULE, max_repeats: int = 3) -> DataFrame:
    """One row per source of ``sizes`` (source, size) with its words and its target.

    Sources are taken in order of code points, null last, and get the pairs of
    ``schedule`` in turn.  Targets share all words by mean weight, but none exceeds
    ``max_repeats`` times its source's words; the excess is shared again by weight.
    """
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("start"), F.lit(float(b)).alias("end")) for a, b in schedule])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", (F.row_number().over(by_name) - 1).alias("source_no"))
    weighted = totals.withColumn("w", F.get(pairs, F.col("source_no") % len(schedule))).select(
        "source", "source_no", "source_size", F.col("w.start").alias("start_weight"), F.col("w.end").alias("end_weight"),
        ((F.col("w.start") + F.col("w.end")) / 2).alias("weight"), (max_repeats * F.col("source_size")).alias("most"))
    # Sources fill up in order of most / weight.  The words per unit of weight rise with each that is
    # full and would fall again after the first that is not, so the highest level is the one to use.
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighted.withColumn("level", level)
    unit = F.max("level").over(every)
    return levels.withColumn("unit", unit).select(
        "source", "source_no", "source_size", "start_weight", "end_weight",
        F.least(F.col("most").cast("double"), F.coalesce(F.col("unit"), F.lit(0.0)) * F.col("weight")).alias("target"))


def moment(start: Column, end: Column, share: Column) -> Column:
    """The time in 0..1 by which a weight moving from ``start`` to ``end`` has used ``share`` of its integral."""
    return share * (start + end) / (start + F.sqrt(start * start + (end * end - start * start) * share))


def _fitting(placed: DataFrame, rounds: int = 4) -> DataFrame:
    """(source_no, key): a few documents of each source whose choice is reversed to bring it to its budget.

    Where the first documents fall short others are added, and where they exceed the budget some are left
    out.  Each round takes the largest document that still fits.  At the end the smallest one is taken as
    well, if that comes nearer to the budget.
    """
    taken = F.coalesce(F.sum(F.when(F.col("first"), F.col("size"))), F.lit(0))
    left = placed.groupBy("source_no").agg(F.abs(F.first("budget") - taken).alias("left"))
    # Written, so that its size is known: joining a few rows must not gather a whole source in one task.
    chosen = saved(left.select("source_no", "left", F.array().cast(f"array<{placed.schema['key'].dataType.simpleString()}>").alias("chosen")), "mix-gaps")
    for number in range(rounds + 1):
        most, sign = (F.col("left"), 1) if number < rounds else (2 * F.col("left") - 0.01, -1)
        fits = placed.where((F.col("first") == F.col("most_of_it")) & (F.col("size") > 0)).join(chosen, "source_no").where(
            (F.col("size") <= most) & ~F.array_contains("chosen", F.col("key")))
        best = fits.groupBy("source_no").agg(F.max(F.struct((sign * F.col("size")).alias("rank"), "place", "key")).alias("best"))
        chosen = saved(chosen.join(best, "source_no", "left").select(
            "source_no", (F.col("left") - F.coalesce(F.abs("best.rank"), F.lit(0))).alias("left"),
            F.when(F.col("best").isNull(), F.col("chosen")).otherwise(F.array_append("chosen", F.col("best.key"))).alias("chosen")), "mix-filling")
    return chosen.select("source_no", F.explode("chosen").alias("key"))


def mix(documents: DataFrame, schedule=SCHEDULE, max_repeats: int = 3, slices: int = 256) -> DataFrame:
    """One row per document: doc_id, text_hash, size, source_size, target, copies and positions.

    ``size`` is the number of words of the text (null: 0) and ``positions`` has the moment
    of training, in 0..1, of each copy.  A source whose target is r times its words is
    taken floor(r) times as a whole; the rest comes from the documents that are first in
    the order of a hash, and a few others are added or left out to come near the target.
    Documents without words are not taken.  Reruns give the same rows.

    Running sums of a source are made in ``slices`` ranges of the hash, so no task has to
    take a whole source.
    """
    rows = saved(documents.select(
        row_key().alias("key"), "source",
        F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit("mix")).alias("place")), "mix-sizes")
    targets = source_targets(rows, schedule, max_repeats)
    numbered = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop("source").withColumn(
        "slice", F.floor((F.col("place") / 2.0**64 + 0.5) * slices).cast("int"))
    slice_sizes = numbered.groupBy("source_no", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slice_sizes.select("source_no", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    inside = Window.partitionBy("source_no", "slice").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("slice_start") + F.sum("size").over(inside) - F.col("size") / 2
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    whole = F.floor(ratio)
    # Shares are doubles, so a target that is a whole number of words may come out a little short.
    budget = (ratio - whole) * F.col("source_size") + 0.001
    # Small documents to correct with are plentiful on the larger side: among those taken, if most are.
    reached = F.when(F.col("most_of_it"), F.col("middle") - F.col("size") / 2 < F.col("budget")).otherwise(
        F.col("middle") + F.col("size") / 2 <= F.col("budget"))
    placed = saved(numbered.join(starts, ["source_no", "slice"]).withColumn("middle", middle).withColumn("budget", budget).withColumn(
        "most_of_it", ratio - whole > 0.5).withColumn("first", reached), "mix-places")
    fill = _fitting(placed).withColumn("reversed", F.lit(True))
    placed = placed.join(fill, ["source_no", "key"], "left")
    extra = (F.col("first") != F.col("reversed").isNotNull()).cast("int")
    copies = F.when(F.col("size") > 0, F.least(whole + extra, F.lit(max_repeats))).otherwise(0).cast("int")
    share = lambda copy: F.least((copy * F.col("source_size") + F.col("middle")) / F.col("target"), F.lit(1.0))
    return placed.withColumn("copies", copies).select(
        "key.doc_id", "key.text_hash", "size", "source_size", "target", "copies",
        F.when(F.col("copies") > 0, F.transform(
            F.sequence(F.lit(0), F.col("copies") - 1),
            lambda copy: moment(F.col("start_weight"), F.col("end_weight"), share(copy)),
        )).otherwise(F.array().cast("array<double>")).alias("positions"))


def in_training_order(documents: DataFrame, mixed: DataFrame, moment_as: str | None = None) -> DataFrame:
    """The documents as often as ``mixed`` takes them, sorted by position, with the columns they had.

    Rows that repeat a document whole share its copies.  A written table does not keep its
    order when read; ``moment_as`` names a column to add, or replace, with the position.
    """
    key, copies = free_name(documents, "_key"), free_name(documents, "_positions")
    taken = mixed.where("copies > 0").select(
        F.struct("doc_id", "text_hash").alias(key), F.col("positions").alias(copies)).dropDuplicates([key])
    position = free_name(documents, "_position")
    columns = [named(c) for c in documents.columns if moment_as is None or c.lower() != moment_as.lower()]
    added = [] if moment_as is None else [F.col(position).alias(moment_as)]
    return (documents.withColumn(key, row_key()).join(taken, key)
            .withColumn(position, F.explode(copies)).orderBy(position, key)
            .select(*columns, *added))
