"""Write-once state tables on any Hadoop-compatible file system.

State that must survive restarts is written in attempts: every attempt of a
unit of work (an ingest run, a stream micro-batch) writes its rows under
``<table>/batch=<n>/attempt=<id>`` and finally a marker under
``_commits/batch=<n>/attempt=<id>``.  Readers keep, per batch, the committed
attempt with the smallest id.  Nothing is ever overwritten or deleted: an
attempt that stopped half-way is simply never committed, and a batch replayed
after a failure commits an identical attempt that readers may ignore.

So that a long history is not read as ever more small files, ``merge_batches`` now and then
writes the rows of all committed batches together under ``_merged/upto=<n>/attempt=<id>``, with a
marker as its last step.  Readers take the newest finished merge and the batches after it.
Files can be laid out by a column, such as the week; a filter on it then skips the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file-system API (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def new_attempt() -> str:
    return uuid.uuid4().hex


def _write(df: DataFrame, path: str, by: str | None) -> None:
    if by:
        df.repartition(by).write.mode("errorifexists").partitionBy(by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def write_attempt(df: DataFrame, root: str, table: str, batch: int, attempt: str, by: str | None = None) -> None:
    """Write one attempt's rows of ``table`` for ``batch`` (a new folder, never overwritten), in a folder for each value of ``by``."""
    _write(df, f"{root}/{table}/batch={batch}/attempt={attempt}", by)


def write_attempts(df: DataFrame, root: str, table: str, batches: list[int], attempt: str) -> None:
    """Write the rows of many batches, told apart by the column ``batch``, in one job: one attempt of each of ``batches``."""
    spark = df.sparkSession
    df.withColumn("attempt", F.lit(attempt)).repartition("batch").write.mode("append").partitionBy("batch", "attempt").parquet(f"{root}/{table}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for batch in batches:  # one without rows has a folder too, so that a missing one is always an error
        fs.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}/batch={batch}/attempt={attempt}"))


def _mark(spark: SparkSession, path: str) -> None:
    """Leave an empty marker file in ``path``, without a Spark job."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(marker):
        raise FileExistsError(f"{path} is marked already")


def commit_attempt(spark: SparkSession, root: str, batch: int, attempt: str) -> None:
    """Mark an attempt as complete; written after all of its tables."""
    _mark(spark, f"{root}/_commits/batch={batch}/attempt={attempt}")


def _marked(spark: SparkSession, folder: str, key: str) -> dict[int, str]:
    """The smallest finished attempt of every number under ``folder``, from the names of the markers."""
    found: dict[int, str] = {}
    for path in glob_paths(spark, f"{folder}/{key}=*/attempt=*/_SUCCESS"):
        number, _, attempt = path.rsplit(f"/{key}=", 1)[1].removesuffix("/_SUCCESS").partition("/attempt=")
        found[int(number)] = min(attempt, found.get(int(number), attempt))
    return found


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Sorted numbers of the committed batches (one small listing of markers)."""
    return sorted(_marked(spark, f"{root}/_commits", "batch"))


def _last_merge(spark: SparkSession, root: str) -> tuple[int, str]:
    """The newest finished merge: the last batch it holds and its folder; batch -1 if there is none."""
    merges = _marked(spark, f"{root}/_merges", "upto")
    last = max(merges, default=-1)
    return last, f"{root}/_merged/upto={last}/attempt={merges.get(last)}"


def read_committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Rows of ``table`` from committed attempts only, with their ``batch`` number."""
    names = [c.split(" ")[0] for c in schema.split(", ")]
    last, merged = _last_merge(spark, root)
    later = [f"{root}/{table}/batch={b}/attempt={a}" for b, a in sorted(_marked(spark, f"{root}/_commits", "batch").items()) if b > last]
    parts = []
    if last >= 0:
        parts.append(spark.read.schema(f"{schema}, of_batch BIGINT").parquet(f"{merged}/{table}").select(*names, F.col("of_batch").alias("batch")))
    if later:
        parts.append(spark.read.schema(f"{schema}, batch BIGINT, attempt STRING").option("basePath", f"{root}/{table}").parquet(*later)
                     .select(*names, "batch"))
    if not parts:
        return spark.createDataFrame([], f"{schema}, batch BIGINT")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def merge_batches(spark: SparkSession, root: str, schemas: dict[str, str], every: int = 16, by: str | None = None) -> bool:
    """Write the rows of all committed batches together once ``every`` batches lie after the last merge.

    ``schemas`` has each table of the state.  Readers go on with the earlier files until the merge is
    marked as finished, so a stop on the way loses nothing.
    """
    batches = committed_batches(spark, root)
    if len([b for b in batches if b > _last_merge(spark, root)[0]]) < every:
        return False
    attempt = new_attempt()
    for table, schema in schemas.items():
        rows = read_committed(spark, root, table, schema).withColumnRenamed("batch", "of_batch")
        _write(rows if by else rows.coalesce(32), f"{root}/_merged/upto={batches[-1]}/attempt={attempt}/{table}", by)
    _mark(spark, f"{root}/_merges/upto={batches[-1]}/attempt={attempt}")
    return True
