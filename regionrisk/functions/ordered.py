"""Running sums in a global order without a single-partition window.

A plain ``Window.orderBy`` over a whole table moves every row into one task.
Here rows are range-partitioned on the order key; each range is summed
separately, the handful of per-range totals give each range an offset, and the
running sum inside a range is a window partitioned by range.  Work stays spread
over the cluster and the only broadcast is one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.session import materialised


def running_sums(df: DataFrame, order_cols: list[str], sum_cols: list[str], descending: bool = False,
                 n_ranges: int | None = None) -> DataFrame:
    """Add ``cum_<col>``: the inclusive running sum of each ``sum_cols`` in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely (aggregate ties first) so the
    running sums are deterministic.
    """
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    ranged = df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id())
    # Range boundaries are sampled anew by each pass, so both passes must read the same rows.
    ranged = materialised(ranged)
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    within = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_range")
    return out.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in sum_cols],
    )
