"""Storage reports and maintenance plans built from a listing of files with their tables, sizes and row counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.names import file_type
from rowtide.functions.values import floor_div
from rowtide.operators.numbering import with_running_offset

MIB = 1 << 20


def with_file_type(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("file_type", file_type(F.col("file_name")))


def _when_file_type(expected_type: str, column: str) -> Column:
    return F.when(F.col("file_type") == expected_type, F.col(column))


def summarize_storage_by_type(files_df: DataFrame) -> DataFrame:
    """Return file counts and sizes per table and file type, with the data file to deletion vector size ratio."""
    stats_by_type = (
        with_file_type(files_df)
        .groupBy("object_id", "file_type")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
            (F.sum("file_size") / F.nullif(F.count("file_size"), F.lit(0))).alias(
                "mean_bytes"
            ),
        )
    )
    mean_data_bytes = F.max(_when_file_type("DATA_FILE", "mean_bytes")).over(
        Window.partitionBy("object_id")
    )
    size_ratio = F.try_divide(
        mean_data_bytes, _when_file_type("DELETION_VECTOR", "mean_bytes")
    )
    return stats_by_type.withColumn("data_to_vector_ratio", size_ratio)


def summarize_storage_by_table(files_df: DataFrame) -> DataFrame:
    """Return the file count, total bytes, written rows and deleted rows per table."""
    return (
        with_file_type(files_df)
        .groupBy("object_id")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
            F.sum(_when_file_type("DATA_FILE", "row_count")).alias("data_rows"),
            F.sum(_when_file_type("DELETION_VECTOR", "row_count")).alias(
                "deleted_rows"
            ),
        )
    )


def plan_compaction_groups(
    files_df: DataFrame,
    small_file_bytes: int = 32 * MIB,
    max_group_bytes: int = 128 * MIB,
) -> DataFrame:
    """Assign data files under ``small_file_bytes`` to compaction groups, for tables with more than one.

    Files are binned by their cumulative starting offset, with a bin width of
    ``max_group_bytes - small_file_bytes``. As a result, no group exceeds ``max_group_bytes``, and
    only a table's last group can be smaller than ``max_group_bytes - 2 * small_file_bytes``.
    """
    file_size = F.col("file_size")
    small_files_df = with_file_type(files_df).filter(
        (F.col("file_type") == "DATA_FILE")
        & F.col("object_id").isNotNull()
        & (file_size >= 0)
        & (file_size < small_file_bytes)
    )
    offsets_df = with_running_offset(
        small_files_df.select("file_id", "object_id", "file_size"),
        "object_id",
        "file_id",
        "file_size",
    )
    group_no = floor_div(F.col("offset"), max_group_bytes - small_file_bytes).alias(
        "group_no"
    )
    return offsets_df.filter(F.col("group_rows") > 1).select(
        "file_id", "object_id", "file_size", group_no
    )
