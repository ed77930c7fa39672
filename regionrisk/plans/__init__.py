"""Jobs over a data folder: each query as a function of (spark, data_dir), and the weekly refresh."""
