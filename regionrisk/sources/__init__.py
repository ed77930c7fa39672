"""Table sources and sinks: Parquet tables, workbook listings, report writers."""
