"""List the Parquet files physically present in storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Return ``file_name``, ``file_size`` and ``row_count`` for every data file under ``directories``.

    Sizes come from the file listing and counts from the Parquet footers; no column data is read.
    Marker and checksum files are excluded, and empty files are listed with a row count of 0.
    """
    path_col = F.col("_metadata.file_path").alias("file_name")

    def scan(reader):
        return reader.option("recursiveFileLookup", True).load(list(directories))

    sizes_df = scan(spark.read.format("binaryFile")).select(
        path_col, F.col("length").alias("file_size")
    )
    counts_df = (
        scan(spark.read.format("parquet").schema("any_column int"))
        .groupBy(path_col)
        .count()
    )
    return sizes_df.join(counts_df, "file_name", "left").select(
        "file_name", "file_size", F.coalesce("count", F.lit(0)).alias("row_count")
    )
