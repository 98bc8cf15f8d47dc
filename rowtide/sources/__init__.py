"""I/O helpers for input datasets, Parquet directories, scratch storage and the Spark catalog."""
