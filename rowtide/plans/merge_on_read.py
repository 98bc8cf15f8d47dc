"""Read, modify and maintain the merge-on-read orders table written by another engine."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import marks, numbering
from rowtide.operators.marks import POSITION_COLUMNS
from rowtide.plans.orders import (
    ORDER_ROW_COLUMNS,
    TABLE_PROPERTIES,
    build_price_increase,
)
from rowtide.sources.inputs import (
    DELETE_MARKS,
    FILES,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    STORED_ROWS,
)
from rowtide.sources.scratch import scratch_location
from rowtide.tables.lineage import COPY_ON_WRITE, REMOVED, LineageTable
from rowtide.tables.snapshot import ROWS, Step
from rowtide.tables.table import Table

log = logging.getLogger(__name__)


def load_rows_and_delete_marks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return STORED_ROWS.load(spark, data_dir), DELETE_MARKS.load(spark, data_dir)


def _get_locations(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return (
        STORED_ROWS.path(data_dir),
        DELETE_MARKS.path(data_dir),
        scratch_location(spark),
    )


def open_merge_on_read_table(
    spark: SparkSession, rows: str, delete_marks: str, table: str
) -> LineageTable:
    """Open a table over the existing ``rows`` and ``delete_marks`` files, which are never modified.
    New files are written to ``table``."""
    target = LineageTable.create(
        spark, table, ORDER_SCHEMA, properties=TABLE_PROPERTIES
    )
    target.adopt(rows, delete_marks, step=Step("adopt"))
    return target


def raise_region_prices(
    spark: SparkSession, rows: str, delete_marks: str, table: str, region: str = "JP"
) -> LineageTable:
    """Raise a region's prices by 10%, marking the old row versions deleted and appending new ones."""
    target = open_merge_on_read_table(spark, rows, delete_marks, table)
    target.update(
        *build_price_increase(F.col("region") == region),
        step=Step(f"price rise in {region}"),
    )
    return target


def raise_month_prices(
    spark: SparkSession,
    rows: str,
    delete_marks: str,
    table: str,
    month: date = date(2025, 3, 1),
) -> LineageTable:
    """Raise the prices of one month's orders by 10%, rewriting the affected files (copy-on-write)."""
    target = open_merge_on_read_table(spark, rows, delete_marks, table)
    in_month = F.col("order_date").between(
        month.replace(day=1), F.last_day(F.lit(month))
    )
    target.update(
        *build_price_increase(in_month),
        mode=COPY_ON_WRITE,
        step=Step(f"price rise in {month:%Y-%m}"),
    )
    return target


def delete_old_orders(
    spark: SparkSession,
    rows: str,
    delete_marks: str,
    table: str,
    before: date = date(2024, 7, 1),
) -> LineageTable:
    """Delete orders dated earlier than ``before`` by writing positional delete marks."""
    target = open_merge_on_read_table(spark, rows, delete_marks, table)
    target.delete(F.col("order_date") < before)
    return target


def compact(
    spark: SparkSession, rows: str, delete_marks: str, table: str
) -> LineageTable:
    """Apply the delete marks and rewrite the live rows into fewer files, keeping the old files."""
    target = open_merge_on_read_table(spark, rows, delete_marks, table)
    snapshot = target.compact(fewer_files=True)
    log.info("%d live rows, next row id %d", snapshot.count(ROWS), snapshot.next_row_id)
    return target


def expire(
    spark: SparkSession,
    rows: str,
    delete_marks: str,
    table: str,
    retain_from: int = 120,
) -> DataFrame:
    """Expire row versions that are not visible at or after commit ``retain_from``, and return
    per-file expiration statistics."""
    return open_merge_on_read_table(spark, rows, delete_marks, table).expire(
        retain_from
    )


def repair_row_ids(spark: SparkSession, rows: str, table: str) -> Table:
    """Backfill missing row ids in write order and save all stored rows to ``table``."""
    rows_with_ids = numbering.assign_row_ids(
        STORED_ROWS.read(spark, rows), ["commit_seq", *POSITION_COLUMNS]
    )
    repaired_table = Table.save(rows_with_ids, table)
    log.info("next row id %d", repaired_table.snapshot().next_row_id)
    return repaired_table


def write_deletion_vectors(
    spark: SparkSession, rows: str, delete_marks: str, output: str
) -> Table:
    """Write each data file's delete marks as a deletion vector: sorted rows, one per position range."""
    deleted_ranges = marks.compute_deleted_ranges(
        STORED_ROWS.read(spark, rows), DELETE_MARKS.read(spark, delete_marks)
    )
    return Table.save(deleted_ranges.orderBy("file_id", "first_pos"), output)


def live_rows_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row versions that have no delete mark."""
    return marks.live_rows(*load_rows_and_delete_marks(spark, data_dir))


def snapshot_as_of_commit(
    spark: SparkSession, data_dir: str, commit: int = 100
) -> DataFrame:
    """Return the live rows as of ``commit``."""
    return marks.live_rows(*load_rows_and_delete_marks(spark, data_dir), commit)


def lineage_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per commit, whether row lineage is complete enough for full change data capture."""
    return marks.audit_lineage_per_commit(*load_rows_and_delete_marks(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's position and row id after backfilling missing ids."""
    table = repair_row_ids(spark, STORED_ROWS.path(data_dir), scratch_location(spark))
    return table.read().select(*POSITION_COLUMNS, "row_id", "assigned")


def merge_on_read_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row versions appended by a regional price increase, with their prior positions."""
    table = raise_region_prices(spark, *_get_locations(spark, data_dir))
    prior_position_cols = (
        F.col(f"prior_{name}").alias(name) for name in POSITION_COLUMNS
    )
    return table.last_written(ROWS).select(
        *prior_position_cols, "commit_seq", *ORDER_ROW_COLUMNS
    )


def merge_on_read_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete marks written by deleting the oldest orders, with their row ids."""
    table = delete_old_orders(spark, *_get_locations(spark, data_dir))
    return table.last_written(REMOVED).select(*POSITION_COLUMNS, "commit_seq", "row_id")


def copy_on_write_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows after a copy-on-write update, with original positions and updated/rewritten flags."""
    table = raise_month_prices(spark, *_get_locations(spark, data_dir))
    return table.read().select(
        *(F.coalesce(f"prior_{name}", name).alias(name) for name in POSITION_COLUMNS),
        *ORDER_ROW_COLUMNS,
        (table.last_action() == "UPDATED").alias("updated"),
        F.col("prior_file_id").isNotNull().alias("rewritten"),
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows after compaction, each with the name of its new data file."""
    table = compact(spark, *_get_locations(spark, data_dir))
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    return table.read().select(
        "row_id", "commit_seq", *ORDER_COLUMNS, file_name.alias("new_file")
    )


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expired and retained row counts and the action taken for each data file."""
    return expire(spark, *_get_locations(spark, data_dir))


def consolidate_delete_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous ranges of deleted positions in each file's deletion vector."""
    return write_deletion_vectors(spark, *_get_locations(spark, data_dir)).read()


def file_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live rows, dead rows and orphaned delete marks per file, and check its listed row count."""
    file_listing = FILES.load(spark, data_dir).select(
        "file_id", "row_count", F.lit(True).alias("listed")
    )
    stored_row_count = F.col("live_rows") + F.col("dead_rows")
    status = (
        F.when(stored_row_count == 0, "NO_DATA")
        .when(F.col("listed").isNull(), "UNLISTED")
        .when(F.col("row_count") == stored_row_count, "OK")
        .otherwise("MISCOUNTED")
    )
    file_stats = marks.compute_file_row_stats(
        *load_rows_and_delete_marks(spark, data_dir)
    ).join(file_listing, "file_id", "left")
    return file_stats.withColumns(
        {
            "dead_share": F.try_divide("dead_rows", stored_row_count),
            "listing_status": status,
        }
    ).drop("row_count", "listed")


def write_amplification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per commit, the extra rows copy-on-write would have rewritten compared to merge-on-read."""
    return marks.compute_write_amplification(
        *load_rows_and_delete_marks(spark, data_dir)
    )
