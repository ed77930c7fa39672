"""Helpers shared by the corpus operators: free column names, row keys, whole groups and stages written to shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.session import fresh_state_dir


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def named(column: str) -> Column:
    """The column of exactly that name, dots and backticks included."""
    return F.col("`" + column.replace("`", "``") + "`")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A join key of a document row: its id and a hash of its text.

    A struct compares equal field by field with nulls equal, so rows without an id
    join too, and rows that share an id but not the text stay apart.
    """
    return F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"))


def whole_groups(batches: Iterator[pa.RecordBatch], group: str, least: int = 1) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``group``, as tables of at least ``least`` rows that split no group."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch[group].to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(at != at[-1]).max(initial=-1)) + 1  # where the last group begins, which may go on
        if cut and size + cut >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def meetings(rows: DataFrame, group: str, by: str, most: int, size: Column | None = None) -> DataFrame:
    """``rows`` with the columns meeting, part and whole, so that any two rows of one ``group`` meet.

    Groups of one row are left out.  A group whose rows, or sizes, add up to more than ``most``
    is cut into parts by a hash of the column ``by``; each part meets alone (``whole`` is true)
    and with each other part, where only pairs of different parts are new.
    """
    size = F.lit(1) if size is None else size
    sizes = rows.groupBy(group).agg(F.count("*").alias("_rows"), F.sum(size).alias("_size")).where("_rows > 1").select(
        group, F.ceil(F.col("_size") / most).cast("int").alias("_parts"))
    parted = rows.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(by), F.col("_parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other")
    return parted.select(*rows.columns, "part", other).select(
        *rows.columns, "part", (F.col("part") == F.col("_other")).alias("whole"),
        F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other")).alias("meeting"))


def tile_pairs(group: np.ndarray, tile: int, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tiles of rows to compare, for rows in which each group lies together.

    Yields up to ``at_once`` pairs of tiles: the row numbers of the left and right tiles (pairs,
    tile), and which rows to compare (pairs, tile, tile).  Every two rows of a group come up once.
    """
    rows = np.arange(-(-len(group) // tile) * tile).reshape(-1, tile)
    real, rows = rows < len(group), np.minimum(rows, len(group) - 1)
    left, step = np.arange(len(rows)), 0
    while len(left):
        for part in range(0, len(left), at_once):
            x, y = left[part : part + at_once], left[part : part + at_once] + step
            same = (group[rows[x]][:, :, None] == group[rows[y]][:, None, :]) & real[y][:, None, :]
            yield rows[x], rows[y], same & (rows[x][:, :, None] < rows[y][:, None, :])
        step += 1
        left = left[left + step < len(rows)]
        left = left[group[rows[left, -1]] == group[rows[left + step, 0]]]


def tasks(df: DataFrame) -> int:
    """How many tasks long work on few bytes is dealt to; without a number, small partitions would be put together."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage with files that outlive any executor.  The folder is new
    for each call and is removed when the application that made it ends.
    """
    spark = df.sparkSession
    path = fresh_state_dir(spark, purpose)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
