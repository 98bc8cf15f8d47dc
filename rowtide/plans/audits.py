"""Reports on the orders' change feed: history, activity, integrity and freshness."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import (
    MONEY_TOTAL_TYPE,
    micros_between,
    seconds_between,
    sum_or_zero,
    year_month,
)
from rowtide.operators import feed, history
from rowtide.operators.graph import resolve_identity_groups
from rowtide.operators.numbering import cumulative_commit_window
from rowtide.operators.pairs import (
    get_column_changes,
    to_changelog_rows,
    to_stream_rows,
)
from rowtide.operators.skew import join_lookup
from rowtide.sources.inputs import CHANGES, COMMITS, OBJECTS, ORDER_COLUMNS, ORDERS
from rowtide.sources.scratch import materialize_with_metrics, scratch_location
from rowtide.tables.freshness import DEFAULT_LAG
from rowtide.tables.table import Table

# Sentinel for an unknown order id; it does not identify which order a row belongs to.
PLACEHOLDER_ORDER_ID = 0


def _load_orders_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ORDERS.load(spark, data_dir), CHANGES.load(spark, data_dir)


def write_history(spark: SparkSession, orders: str, changes: str, output: str) -> Table:
    """Write SCD Type 2 history: one row per version of each order row, with its valid commit range."""
    orders_df = ORDERS.read(spark, orders)
    changes_df = CHANGES.read(spark, changes)
    return Table.save(
        history.build_version_intervals(orders_df, changes_df, ORDER_COLUMNS), output
    )


def write_repaired_feed(
    spark: SparkSession, orders: str, changes: str, output: str
) -> Table:
    """Write a changelog without duplicates, carry-overs or inconsistencies, for consumers that do not validate it."""
    orders_df = ORDERS.read(spark, orders)
    changes_df = CHANGES.read(spark, changes)
    return Table.save(
        to_changelog_rows(
            history.build_repaired_pairs(orders_df, changes_df, ORDER_COLUMNS)
        ),
        output,
    )


def repaired_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog that, replayed on the initial orders, reproduces their exact state at every commit."""
    orders_path = ORDERS.path(data_dir)
    changes_path = CHANGES.path(data_dir)
    return write_repaired_feed(
        spark, orders_path, changes_path, scratch_location(spark)
    ).read()


def row_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every order row."""
    orders_path = ORDERS.path(data_dir)
    changes_path = CHANGES.path(data_dir)
    return write_history(
        spark, orders_path, changes_path, scratch_location(spark)
    ).read()


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old value, new value and writer for each column changed by an update."""
    pairs_df = feed.build_commit_pairs(CHANGES.load(spark, data_dir), ORDER_COLUMNS)
    writers_df = COMMITS.load(spark, data_dir).select("commit_seq", "writer_name")
    return join_lookup(
        get_column_changes(pairs_df, ORDER_COLUMNS), writers_df, "commit_seq", "left"
    )


def commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert, update, delete and carry-over counts per commit, with the resulting table row count."""
    commits_df = COMMITS.load(spark, data_dir).drop("commit_kind")
    activity_df = history.summarize_commit_activity(
        *_load_orders_and_changes(spark, data_dir), commits_df, ORDER_COLUMNS
    )
    return activity_df.join(commits_df, "commit_seq", "left").select(
        *commits_df.columns, *activity_df.drop("commit_seq").columns
    )


def change_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending commits and changes after the offset of each stream on the feed."""
    streams_df = (
        OBJECTS.load(spark, data_dir)
        .select(
            "object_id", "object_name", F.col("consumed_commit").alias("commit_seq")
        )
        .filter(F.col("commit_seq").isNotNull())
    )
    per_offset_df = history.summarize_pending_changes(
        CHANGES.load(spark, data_dir), streams_df, ORDER_COLUMNS
    )
    pending_df, metrics = materialize_with_metrics(per_offset_df)
    backlog_df = join_lookup(
        streams_df, pending_df, "commit_seq", count=metrics["rows"]
    )
    return backlog_df.withColumnRenamed("commit_seq", "consumed_commit")


def revenue_restatement(
    spark: SparkSession, data_dir: str, before: int = 100, after: int = 200
) -> DataFrame:
    """Return the regions and months whose order count or revenue differs between two commits."""
    month = year_month(F.col("order_date"))
    orders_df, changes_df = (
        df.withColumn("order_month", month)
        for df in _load_orders_and_changes(spark, data_dir)
    )
    pairs_df = feed.build_state_pairs(
        orders_df, changes_df, ["region", "order_month", "amount"], before, after
    )
    is_after = F.col("change_action") == "INSERT"
    amount = F.col("amount")
    totals_df = (
        to_stream_rows(pairs_df)
        .groupBy("region", "order_month")
        .agg(
            F.count_if(~is_after).alias("orders_before"),
            F.count_if(is_after).alias("orders_after"),
            sum_or_zero(F.when(~is_after, amount)).alias("revenue_before"),
            sum_or_zero(F.when(is_after, amount)).alias("revenue_after"),
        )
    )
    revenue_change = (F.col("revenue_after") - F.col("revenue_before")).cast(
        MONEY_TOTAL_TYPE
    )
    is_restated = (F.col("orders_before") != F.col("orders_after")) | (
        revenue_change != 0
    )
    return totals_df.filter(is_restated).withColumn("revenue_change", revenue_change)


def feed_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the feed and the table's history: missing changes or reused row ids."""
    return history.find_feed_issues(
        *_load_orders_and_changes(spark, data_dir), ORDER_COLUMNS
    )


def lineage_break_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits whose writer assigned new row ids to unchanged rows."""
    lineage_breaks_df = history.find_broken_lineage(
        CHANGES.load(spark, data_dir), ORDER_COLUMNS
    )
    return lineage_breaks_df.join(
        COMMITS.load(spark, data_dir), "commit_seq", "left"
    ).select("commit_seq", "writer_name", "commit_kind", "broken_rows", "kept_ids")


def trace_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last commit, update count and last writer of each current row."""
    lineage_df = history.summarize_row_lineage(
        *_load_orders_and_changes(spark, data_dir), ORDER_COLUMNS, "order_id"
    )
    writers_df = COMMITS.load(spark, data_dir).select(
        F.col("commit_seq").alias("last_commit"),
        F.col("writer_name").alias("last_writer"),
    )
    return join_lookup(lineage_df, writers_df, "last_commit", "left")


def refresh_lag_report(
    spark: SparkSession, data_dir: str, target_lag: timedelta = DEFAULT_LAG
) -> DataFrame:
    """Report the lag until a consumer could apply each commit, compared with ``target_lag``.

    Commits are applied atomically and in order, so one late-arriving change delays every later commit.
    """
    arrivals_df = feed.deduplicate_changes(
        CHANGES.load(spark, data_dir), ["arrived_at"]
    )
    commits_df = COMMITS.load(spark, data_dir).select("commit_seq", "committed_at")
    committed_at = F.col("committed_at")
    is_late = micros_between(
        committed_at, F.col("arrived_at")
    ) > target_lag // timedelta(microseconds=1)
    per_commit_df = (
        join_lookup(arrivals_df, commits_df, "commit_seq", "left")
        .groupBy("commit_seq", "committed_at")
        .agg(
            F.count(F.lit(1)).alias("change_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max("arrived_at").alias("complete_at"),
        )
        .withColumn("ready_at", F.max("complete_at").over(cumulative_commit_window()))
    )
    lag_seconds = seconds_between(committed_at, F.col("ready_at"))
    return (
        per_commit_df.filter(committed_at.isNotNull())
        .withColumns(
            {
                "lag_seconds": lag_seconds,
                "missed_target": lag_seconds > target_lag.total_seconds(),
            }
        )
        .drop("committed_at")
    )


def order_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the row ids that belong to the same order, across key changes, re-inserts and lost ids."""
    order_key = F.nullif("order_id", F.lit(PLACEHOLDER_ORDER_ID)).alias("order_id")
    orders_df, changes_df = (
        df.select("row_id", order_key)
        for df in _load_orders_and_changes(spark, data_dir)
    )
    return resolve_identity_groups(orders_df.union(changes_df), "row_id", "order_id")
