"""Reports on catalog tables, their files and their lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import files
from rowtide.operators.graph import resolve_roots
from rowtide.operators.skew import join_lookup
from rowtide.sources.inputs import FILES, OBJECTS, ORDERS
from rowtide.sources.listing import list_files
from rowtide.sources.parquet import write_parquet
from rowtide.sources.scratch import scratch_location
from rowtide.tables.table import Table

# The minimum table format version that supports row lineage.
LINEAGE_FORMAT_VERSION = 3


def export_by_year(
    spark: SparkSession, orders: str, folder: str, listing: str
) -> Table:
    """Write the orders to a new ``folder``, partitioned by year, and save the file listing as a table."""
    orders_df = ORDERS.read(spark, orders).withColumn(
        "order_year", F.year("order_date")
    )
    # Rebalance to get well-sized files for each year and to split skewed partitions.
    rebalanced_df = orders_df.hint("rebalance", "order_year")
    write_parquet(rebalanced_df, folder, partition_by=["order_year"])
    year = F.regexp_extract("file_name", r"/order_year=([^/]*)/[^/]*\z", 1).try_cast(
        "int"
    )
    return Table.save(
        list_files(spark, [folder]).withColumn("order_year", year), listing
    )


def written_files_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders and report rows, files and bytes per year from the storage listing."""
    listing = export_by_year(
        spark, ORDERS.path(data_dir), scratch_location(spark), scratch_location(spark)
    )
    return (
        listing.read()
        .filter(F.col("row_count") > 0)
        .groupBy("order_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count(F.lit(1)).alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
        )
    )


def table_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file with its table, type, size and row count, sorted by type and name."""
    names_df = OBJECTS.load(spark, data_dir).select("object_id", "object_name")
    files_df = join_lookup(
        files.with_file_type(FILES.load(spark, data_dir)), names_df, "object_id", "left"
    )
    return files_df.select(
        "file_id",
        "object_id",
        "object_name",
        "file_name",
        "file_type",
        "file_size",
        "row_count",
    ).orderBy("file_type", "file_name", "file_id")


def storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data files and deletion vectors per table: counts, sizes and mean size ratio."""
    return files.summarize_storage_by_type(FILES.load(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table with its file, byte and row counts and the change capture mode it supports."""
    tables_df = OBJECTS.load(spark, data_dir).filter(
        F.col("object_kind").isin("TABLE", "DYNAMIC_TABLE")
    )
    storage_df = files.summarize_storage_by_table(FILES.load(spark, data_dir))
    metric_columns = storage_df.drop("object_id").columns
    has_row_lineage = (F.col("format_version") == LINEAGE_FORMAT_VERSION) & F.col(
        "next_row_id"
    ).isNotNull()
    return tables_df.join(storage_df, "object_id", "left").select(
        "object_id",
        "object_name",
        "format_version",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_columns),
        F.when(has_row_lineage, "DEFAULT")
        .otherwise("INSERT_ONLY")
        .alias("stream_mode"),
    )


def small_file_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table's small data files to compaction groups, one per target-sized output file."""
    return files.plan_compaction_groups(FILES.load(spark, data_dir))


def table_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each object's root table, lineage depth and cumulative target lag."""
    nodes_df = OBJECTS.load(spark, data_dir).select(
        "object_id", "source_id", "target_lag_minutes"
    )
    roots_df = resolve_roots(nodes_df.toDF("node", "parent", "weight"))
    return roots_df.toDF("object_id", "status", "root_id", "depth", "total_lag_minutes")
