"""Row lineage, change data capture, incremental tables and governed reads on Spark and Parquet."""

__version__ = "0.1.0"
