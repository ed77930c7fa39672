"""regionrisk: weekly regional risk analytics on Spark.

The package turns regional conflict workbooks and media-count logs into a
region-by-week panel, enriches it with country-level media signals, trains and
scores next-week severity models with MLlib, and serves report, map and
dashboard tables.  Every public function takes and returns Spark DataFrames;
nothing collects data rows to the driver.
"""

__version__ = "0.1.0"
