"""Session helpers: shared state folders and a local session for development."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep resumable state write below this folder, so it
    must be visible to every executor (a distributed file system on a cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no shared storage to name; use a private folder.
        root = tempfile.mkdtemp(prefix="regionrisk-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_state_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def temporary_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it from there; the folder goes when the application ends."""
    spark = df.sparkSession
    path = fresh_state_dir(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, for stages that are read more than once."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def local_session(app: str = "regionrisk", cores: int = 8, checkpoint_dir: str | None = None,
                  max_partition_bytes: str = "8m") -> SparkSession:
    """A local session with the settings the library is tuned for.

    UTC session time, adaptive execution with skew-join handling, and a
    checkpoint folder (only set here when the caller provides one).
    """
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    )
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
