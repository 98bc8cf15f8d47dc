"""Change data capture (CDC) for orders between two commits, from a change feed or from data files."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import row_label
from rowtide.operators import feed, marks
from rowtide.operators.marks import POSITION_COLUMNS
from rowtide.operators.pairs import to_changelog_rows, to_stream_rows
from rowtide.operators.quality import audit_lineage
from rowtide.plans.merge_on_read import load_rows_and_delete_marks
from rowtide.plans.orders import CHANGE_ROW_COLUMNS
from rowtide.sources.inputs import (
    CHANGES,
    COMMITS,
    DELETE_MARKS,
    ORDER_COLUMNS,
    ORDERS,
    STORED_ROWS,
)
from rowtide.sources.scratch import materialize, scratch_location
from rowtide.tables.change_stream import ChangeStream
from rowtide.tables.table import Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


def read_stream(
    spark: SparkSession,
    orders: str,
    changes: str,
    streams: str,
    name: str = "orders_stream",
) -> DataFrame:
    """Return the named stream's pending net changes, sorted by order id, without advancing its offset.

    A new stream is registered in the ``streams`` folder at commit 0. On a table without valid
    row ids, the stream is insert-only.
    """
    orders_df = ORDERS.read(spark, orders)
    changes_df = CHANGES.read(spark, changes)
    stream = ChangeStream(spark, streams, name)
    if not stream.exists():
        stream.register(mode=audit_lineage(orders_df).stream_mode)
    log.info("stream %s is in mode %s at commit %d", name, stream.mode, stream.offset)
    for row in orders_df.take(PREVIEW_ROWS):
        log.info("preview: %s", row)
    if stream.mode == "DEFAULT":
        pending_df = to_stream_rows(
            feed.build_changed_state_pairs(
                orders_df, changes_df, ORDER_COLUMNS, stream.offset
            )
        )
    else:
        inserts_df = feed.deduplicate_changes(
            changes_df.filter(feed.is_insert()), ORDER_COLUMNS
        )
        pending_df = marks.get_appended_rows(inserts_df, stream.offset)
    output_columns = (
        "row_id",
        "change_action",
        "is_update",
        "order_id",
        "product_name",
        "amount",
        "region",
    )
    # Use row_id as the last sort key so that a skewed order_id can be split across partitions.
    sorted_df = pending_df.select(*output_columns).orderBy(
        F.asc_nulls_last("order_id"), F.desc("change_action"), "row_id"
    )
    return sorted_df.withColumn("row_label", row_label(F.col("row_id")))


def create_changelog_view(
    spark: SparkSession, changes: str, view: str = "customer_orders_changes"
) -> DataFrame:
    """Register the feed as a temp view of inserts, deletes and the before and after images of updates."""
    changelog_df = to_changelog_rows(
        feed.changed_pairs(CHANGES.read(spark, changes), ORDER_COLUMNS)
    )
    changelog_df.createOrReplaceTempView(view)
    return changelog_df


def write_feed(spark: SparkSession, rows: str, delete_marks: str, output: str) -> Table:
    """Write the raw change feed derived from a merge-on-read table's data files and delete marks.

    The output is sorted by commit so that reads of a commit range can skip unrelated files.
    """
    changes_df = marks.build_change_feed_from_files(
        STORED_ROWS.read(spark, rows), DELETE_MARKS.read(spark, delete_marks)
    )
    return Table.save(changes_df.orderBy("commit_seq", *POSITION_COLUMNS), output)


def cdc_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all net inserts, updates and deletes since the initial load, with their row ids."""
    return read_stream(
        spark, ORDERS.path(data_dir), CHANGES.path(data_dir), scratch_location(spark)
    )


def changelog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every commit's changes, labelled by change type and excluding carry-overs."""
    return create_changelog_view(spark, CHANGES.path(data_dir))


def collapse_changes(
    spark: SparkSession, data_dir: str, after: int = 50, until: int = 150
) -> DataFrame:
    """Compute the net changes over a commit range without reading the base table."""
    changes_df = feed.filter_commit_range(CHANGES.load(spark, data_dir), after, until)
    return to_stream_rows(feed.net_pairs(changes_df, ORDER_COLUMNS)).select(
        *CHANGE_ROW_COLUMNS
    )


def snapshot_as_of_time(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2026, 2, 3, 12, tzinfo=UTC),
) -> DataFrame:
    """Return the orders as of the last commit at or before ``instant``, including late-arriving changes."""
    commit = feed.last_commit(
        COMMITS.load(spark, data_dir).filter(F.col("committed_at") <= instant)
    )
    snapshot_df = feed.state_at(
        ORDERS.load(spark, data_dir),
        CHANGES.load(spark, data_dir),
        ORDER_COLUMNS,
        commit,
    )
    return snapshot_df.withColumn("as_of_commit", F.lit(commit).cast("long"))


def snapshot_diff_by_lineage(
    spark: SparkSession, data_dir: str, before: int = 60, after: int = 160
) -> DataFrame:
    """Return the net changes between two commits of the merge-on-read table, matching rows by row id."""
    skipped_metrics = Observation()
    pairs_df = marks.diff_snapshots_by_row_id(
        *load_rows_and_delete_marks(spark, data_dir),
        ORDER_COLUMNS,
        before,
        after,
        skipped_metrics
    )
    changes_df = materialize(to_stream_rows(pairs_df))
    log.log(
        logging.WARNING if any(skipped_metrics.get.values()) else logging.INFO,
        "left out: %s",
        skipped_metrics.get,
    )
    return changes_df


def diff_without_lineage(
    spark: SparkSession, data_dir: str, before: int = 60, after: int = 160
) -> DataFrame:
    """Return the rows added and removed between two commits, comparing column values only."""
    return marks.diff_snapshots_by_value(
        *load_rows_and_delete_marks(spark, data_dir), ORDER_COLUMNS, before, after
    )


def insert_only_changes(
    spark: SparkSession, data_dir: str, offset: int = 100
) -> DataFrame:
    """Return every row version written after ``offset`` as an insert, for CDC without row lineage."""
    appended_df = marks.get_appended_rows(STORED_ROWS.load(spark, data_dir), offset)
    return appended_df.select(
        *POSITION_COLUMNS, "commit_seq", "change_action", "is_update", *ORDER_COLUMNS
    )


def changelog_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw change feed of the merge-on-read table."""
    rows_path = STORED_ROWS.path(data_dir)
    delete_marks_path = DELETE_MARKS.path(data_dir)
    return write_feed(
        spark, rows_path, delete_marks_path, scratch_location(spark)
    ).read()
