"""Remove passages of lines that occur earlier in the corpus.

Each run of three consecutive lines is a window; a text of fewer lines is one window as a whole.  Windows are hashed and counted over all
documents; every occurrence but the first is removed, and overlapping windows merge into
one removed passage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.frames import free_name, named, row_key

WINDOW = 3


def _windows(documents: DataFrame) -> DataFrame:
    """(hash, check, place): one row per window with a line that is not blank; place is (document, line number)."""
    lines = documents.select(row_key().alias("key"), F.split("text", "\n").alias("lines"))
    line = lambda i: F.get("lines", i)  # null past the end, which hashes skip: a short text equals none of three lines
    hashed = F.transform(F.sequence(F.lit(0), F.greatest(F.size("lines") - WINDOW, F.lit(0))), lambda i: F.when(
        F.btrim(F.concat_ws("", *[line(i + k) for k in range(WINDOW)]), F.lit(" \t\n\x0b\f\r")) != "",
        F.struct(F.xxhash64(*[line(i + k) for k in range(WINDOW)]).alias("hash"),
                 F.hash(*[line(i + k) for k in range(WINDOW)]).alias("check"))))
    return (lines.where("lines is not null").select("key", F.posexplode(hashed).alias("at", "window"))
            .where("window is not null").select("window.hash", "window.check", F.struct("key", "at").alias("place")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with each repeated window removed from ``text`` but for its first occurrence.

    First is the smallest doc_id (null first), then the earliest line.  Lines compare exactly.
    A text of one or two lines goes if an earlier text consists of the same lines.  Null texts
    stay as they are; a text may become empty, its row stays.  Rows that repeat a document whole count as one occurrence.
    The column ``removed_lines`` (underscores added if taken) counts the lines removed.
    """
    windows = _windows(documents)
    first = windows.groupBy("hash", "check").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    starts, key, lines = (free_name(documents, n) for n in ("_starts", "_key", "_lines"))
    later = (windows.join(first, ["hash", "check"]).where("place > first")
             .groupBy(F.col("place.key").alias(key)).agg(F.sort_array(F.collect_set("place.at")).alias(starts)))
    # Between one window and the next lie the lines to keep; windows that overlap leave none.
    after = lambda i: F.coalesce(F.get(F.col(starts), i - 1) + WINDOW, F.lit(0))
    gaps = F.transform(F.col(starts), lambda s, i: F.slice(F.col(lines), after(i) + 1, F.greatest(s - after(i), F.lit(0))))
    tail = F.element_at(F.col(starts), -1) + WINDOW
    kept = F.concat(F.flatten(gaps), F.slice(F.col(lines), tail + 1, F.greatest(F.size(lines) - tail, F.lit(0))))
    out = documents.withColumn(key, row_key()).join(later, key, "left").withColumn(
        lines, F.when(F.col(starts).isNotNull(), F.split("text", "\n"))).withColumn(starts + "k", F.when(F.col(starts).isNotNull(), kept))
    return out.select(
        *[F.coalesce(F.array_join(F.col(starts + "k"), "\n"), F.col("text")).alias("text") if c == "text" else named(c)
          for c in documents.columns],
        F.coalesce(F.size(lines) - F.size(starts + "k"), F.lit(0)).alias(free_name(documents, "removed_lines")))
