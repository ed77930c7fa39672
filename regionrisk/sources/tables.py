"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, paths, schema: str | None = None) -> DataFrame:
    """Headered CSV read as text, with the usual NA tokens as null.

    Cells stay strings (``schema`` may name string columns to skip inference);
    typed reading is the job of the cell parsers.  Columns of several files are
    aligned by position, under the names of one header: read files with different
    headers one by one and combine them with ``union_sources``.
    """
    from pyspark.sql import functions as F

    from regionrisk.functions.cells import NA_TOKENS

    reader = spark.read.option("header", "true").option("inferSchema", "false")
    df = reader.schema(schema).csv(paths) if schema else reader.csv(paths)
    return df.select(*[F.when(F.col(c).isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                       for c in df.columns])


def read_preferred(spark: SparkSession, candidates: list[str], allow_empty_schema: str | None = None) -> DataFrame:
    """Read the first available, non-empty dataset among ``candidates`` (Parquet, else CSV).

    Each candidate is a path; one ending in '.csv' is read as CSV, anything else
    as Parquet.  With none available the call fails, or returns an empty frame of
    ``allow_empty_schema`` when given (as a dashboard with no data does).
    """
    from regionrisk.sources.store import path_exists

    for path in candidates:
        if not path_exists(spark, path):
            continue
        df = read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
        if not df.isEmpty():
            return df
    if allow_empty_schema is not None:
        return spark.createDataFrame([], allow_empty_schema)
    raise FileNotFoundError(f"none of the datasets exists or has rows: {candidates}")


def batch_size(files: int, size: int | None = None) -> dict[str, int]:
    """Options of a file stream whose micro-batches hold so many ``files``, or files of ``size`` bytes in all if given."""
    return {"maxFilesPerTrigger": files} if size is None else {"maxBytesPerTrigger": size}
