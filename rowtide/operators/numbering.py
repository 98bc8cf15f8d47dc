"""Consecutive row ids and running totals, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.operators.inspection import get_projection_source
from rowtide.operators.skew import join_lookup
from rowtide.sources.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
POSITION_MASK = (1 << 33) - 1
SLICES_PER_GROUP = 4096


def position_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(POSITION_MASK)


def cumulative_commit_window(
    column: str = "commit_seq", *, newest_first: bool = False
) -> WindowSpec:
    """Return a cumulative window for a table already aggregated to one row per commit.

    Such a table grows with commit history rather than data volume, so it needs no partitioning.
    """
    order = F.desc(column) if newest_first else F.asc(column)
    return Window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _compute_block_offsets(sizes_df: DataFrame) -> DataFrame:
    """Compute the start offset of each ``_block`` (partition or file): the total ``count`` of earlier blocks."""
    start_offset = F.sum("count").over(Window.orderBy("_block")) - F.col("count")
    return sizes_df.coalesce(1).select("_block", start_offset.alias("_start"))


def _with_partition_positions(df: DataFrame, repeatable: bool) -> DataFrame:
    indexed_df = df.withColumns(
        {"_block": F.spark_partition_id(), "_place": position_in_partition()}
    )
    indexed_df = indexed_df if repeatable else materialize(indexed_df)
    # Safe to broadcast: the offsets have one row per partition, regardless of input size.
    return indexed_df.join(
        F.broadcast(_compute_block_offsets(indexed_df.groupBy("_block").count())),
        "_block",
    )


def _with_file_positions(df: DataFrame) -> DataFrame | None:
    """Add row indexes and file offsets. Return None if the format has no row index or a file is read twice."""
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.withColumns(
            {"_block": metadata["file_path"], "_place": metadata["row_index"]}
        )
    except AnalysisException:
        return None
    sizes_df = indexed_df.groupBy("_block").agg(
        F.count(F.lit(1)).alias("count"), F.max("_place").alias("_last")
    )
    sizes_df, metrics = materialize_with_metrics(
        sizes_df, repeated=F.count_if(F.col("count") != F.col("_last") + 1)
    )
    return (
        None
        if metrics["repeated"]
        else join_lookup(
            indexed_df,
            _compute_block_offsets(sizes_df),
            "_block",
            count=metrics["rows"],
        )
    )


def add_row_numbers(
    df: DataFrame, first: int = 0, order_by: Sequence[str] = (), name: str = "row_id"
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, ascending by ``order_by`` if given.

    A row's number is its index within its block plus the sizes of all earlier blocks, which are
    counted in a pass that reads no data columns. Blocks are files for Parquet input and partitions
    for generated rows, so neither is shuffled or materialized. Input with nondeterministic order,
    such as sorted or joined rows, is materialized with its indexes. Either way, the numbers are
    stable across retries.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    source_type = None if order_by else get_projection_source(df)
    if source_type == "values":
        return df.coalesce(1).withColumn(name, position_in_partition() + F.lit(first))
    indexed_df = _with_file_positions(df) if source_type == "files" else None
    if indexed_df is None:
        indexed_df = _with_partition_positions(df, repeatable=source_type == "range")
    row_number = F.col("_start") + F.col("_place") + F.lit(first)
    return indexed_df.withColumn(name, row_number).drop("_block", "_place", "_start")


def assign_row_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign the next available ids to rows with a null ``row_id``, ordered by ``order_by``.

    Existing ids are preserved, and only rows without one are shuffled. ``assigned`` flags the new ids.
    """
    max_id = df.agg(F.max("row_id")).first()[0]
    is_null_id = F.col("row_id").isNull()
    assigned_df = add_row_numbers(
        df.filter(is_null_id), 0 if max_id is None else max_id + 1, order_by
    )
    existing_df = df.filter(~is_null_id).withColumn("assigned", F.lit(False))
    return existing_df.unionByName(assigned_df.withColumn("assigned", F.lit(True)))


def with_running_offset(
    df: DataFrame, group_col: str, key_col: str, size_col: str
) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over the preceding rows in the group,
    and ``group_rows``, the group's row count.

    The order is arbitrary but deterministic if ``key_col`` is unique. Each group is split into hash
    buckets that are summed separately, so a very large group does not cause skew.
    """
    bucketed_df = df.withColumn(
        "_slice", F.pmod(F.xxhash64(key_col), F.lit(SLICES_PER_GROUP))
    )
    group_window = Window.partitionBy(group_col)
    bucket_offsets_df = (
        bucketed_df.groupBy(group_col, "_slice")
        .agg(F.sum(size_col).alias("_total"), F.count(F.lit(1)).alias("_rows"))
        .select(
            group_col,
            "_slice",
            (
                F.sum("_total").over(group_window.orderBy("_slice")) - F.col("_total")
            ).alias("_start"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy(group_col, "_slice").orderBy(key_col)
    ) - F.col(size_col)
    joined_df = bucketed_df.withColumn("_within", local_offset).join(
        bucket_offsets_df, [group_col, "_slice"]
    )
    return joined_df.withColumn("offset", F.col("_start") + F.col("_within")).drop(
        "_slice", "_start", "_within"
    )
