"""Report sinks: Parquet with DATE weeks, JSON Lines that keep nulls, headered CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("week", F.col("week").cast("date")) if "week" in df.columns else df


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet with ``week`` stored as DATE.  Fails if ``path`` exists unless another ``mode`` is given."""
    _dated(df).write.mode(mode).parquet(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One UTF-8 JSON object per row: every column present, ISO dates, NaN and missing as null."""
    out = _dated(df)
    out = out.select(*[
        F.nanvl(F.col(c), F.lit(None).cast(t)).alias(c) if t in ("double", "float") else F.col(c)
        for c, t in out.dtypes
    ])
    (out.write.mode(mode).option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd")
     .option("encoding", "UTF-8").json(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV (no index column); ``mode='append'`` for logs."""
    _dated(df).write.mode(mode).option("header", "true").csv(path)
