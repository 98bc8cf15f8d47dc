"""Change data capture on any table by location: query its changes or consume them through a stream."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import row_label
from rowtide.operators.marks import POSITION_COLUMNS
from rowtide.operators.pairs import to_changelog_rows, to_stream_rows
from rowtide.plans.merge_on_read import open_merge_on_read_table
from rowtide.plans.orders import CHANGE_ROW_COLUMNS, NOMINAL_RUN_TIME, open_orders
from rowtide.plans.statements import run_daily_changes
from rowtide.plans.targets import TARGET_COLUMNS, open_target
from rowtide.session import run_in_parallel
from rowtide.sources.inputs import ARRIVALS, DELETE_MARKS, ORDERS, STORED_ROWS, TARGET
from rowtide.sources.literals import create_local_df
from rowtide.sources.scratch import scratch_location
from rowtide.tables.lineage import REMOVED, HistoryUnavailable, LineageTable
from rowtide.tables.snapshot import OWNER, ROW_LINEAGE, ROWS
from rowtide.tables.table_stream import CAPTURED, TableStream, get_visible_pairs

log = logging.getLogger(__name__)

STREAMS_SCHEMA = (
    "name string, mode string, offset bigint, stale boolean, "
    "pending_commits bigint, rows_written bigint, rows_superseded bigint"
)


def _with_row_label(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumn("row_label", row_label(F.col("row_id")))


def table_changes(
    spark: SparkSession,
    table: str,
    after: int,
    role: str = "",
    every_commit: bool = False,
) -> DataFrame:
    """Return the net changes after a commit that are visible to ``role``, or per-commit changes if ``every_commit``.

    A table with missing or duplicate row ids can only report each written row as an insert.
    """
    pairs_df = get_visible_pairs(
        LineageTable.open(spark, table), after, role=role, every_commit=every_commit
    )
    return _with_row_label(
        to_changelog_rows(pairs_df) if every_commit else to_stream_rows(pairs_df)
    )


def create_stream(
    spark: SparkSession,
    table: str,
    name: str,
    or_replace: bool = False,
    at: int | None = None,
) -> None:
    """Create a named stream that tracks a table's changes after commit ``at`` (by default, the latest)."""
    stream = TableStream.create(
        LineageTable.open(spark, table), name, or_replace=or_replace, at=at
    )
    log.info("stream %s is in mode %s at commit %d", name, stream.mode, stream.offset)


def drop_stream(spark: SparkSession, table: str, name: str) -> None:
    """Drop a stream so that it no longer blocks snapshot expiration. No-op if the stream does not exist."""
    TableStream(LineageTable.open(spark, table), name).drop()


def show_streams(spark: SparkSession, table: str) -> DataFrame:
    """List a table's streams and their backlogs, using row counts recorded at write time.

    A stream is stale and must be recreated if the table was replaced or its history expired past the offset.
    Its mode is INSERT_ONLY if the last check found missing or duplicate row ids.
    """
    source_table = LineageTable.open(spark, table)
    latest_commit = source_table.snapshot().commit_seq

    def describe_stream(stream: TableStream) -> tuple:
        offset = stream.offset
        try:
            parts = source_table.changelog_parts(offset, latest_commit)
        except HistoryUnavailable:
            return (
                stream.name,
                stream.mode,
                offset,
                stream.is_stale(),
                latest_commit - offset,
                None,
                None,
            )
        rows_written, rows_superseded = (
            sum(p.rows for p in parts if p.kind == kind) for kind in (ROWS, REMOVED)
        )
        return (
            stream.name,
            stream.mode,
            offset,
            False,
            latest_commit - offset,
            rows_written,
            rows_superseded,
        )

    return create_local_df(
        spark, map(describe_stream, TableStream.all_on(source_table)), STREAMS_SCHEMA
    )


def stream_changes(
    spark: SparkSession, table: str, name: str, role: str = "", key: Sequence[str] = ()
) -> DataFrame:
    """Return a stream's pending net changes that are visible to ``role``, without advancing its offset.

    With a fallback ``key``, updates and deletes are reported even if row ids are missing or duplicated.
    """
    return _with_row_label(
        TableStream(LineageTable.open(spark, table), name).read(role, key)
    )


def access_changes(spark: SparkSession, table: str, name: str, role: str) -> DataFrame:
    """Return the rows that a stream's next run will retract, emit or re-mask due to policy or grant changes."""
    return _with_row_label(
        TableStream(LineageTable.open(spark, table), name).access_changes(role)
    )


def consume_stream(
    spark: SparkSession,
    table: str,
    name: str,
    target: str,
    role: str | None = None,
    run_time: datetime | None = None,
) -> None:
    """Merge a stream's pending changes into a table with a declared key, then advance the stream's offset."""
    stream = TableStream(LineageTable.open(spark, table), name)
    offset = stream.merge_into(LineageTable.open(spark, target), role, run_time)
    log.info("stream %s is at commit %d", name, offset)


def capture_changes(
    spark: SparkSession,
    table: str,
    name: str,
    key: Sequence[str],
    copy: str,
    commit: int | None = None,
    role: str | None = None,
) -> LineageTable:
    """Run one CDC batch that captures updates and deletes even if writers drop or reuse row ids.

    Changes that cannot be paired by row id are paired by ``key``. Changes up to ``commit`` (by default,
    the latest) are stored in and applied to the replica table at ``copy``.
    """
    stream = TableStream(LineageTable.open(spark, table), name)
    schema = (
        stream.table.no_rows(stream.table.snapshot().fields)
        .drop(*LineageTable.system_columns)
        .schema
    )
    properties = {OWNER: f"stream {stream.location}", ROW_LINEAGE: "false"}
    replica = LineageTable.create(spark, copy, schema, properties=properties)
    offset = stream.capture(replica, key, commit, role)
    log.info("stream %s is in mode %s at commit %d", name, stream.mode, offset)
    return replica


def captured_changes(spark: SparkSession, copy: str) -> DataFrame:
    """Return the changes from all ``capture_changes`` runs into the replica table at ``copy``."""
    return LineageTable.open(spark, copy).read_beside(CAPTURED)


def lineage_loss_capture(
    spark: SparkSession, data_dir: str, commits: Sequence[int] = (1, 20, 100)
) -> DataFrame:
    """Return the changes captured from an external engine's table whose writers do not preserve row ids.
    Capture runs at each of ``commits`` and then at the latest commit."""
    work_dir = scratch_location(spark)
    table = open_merge_on_read_table(
        spark,
        STORED_ROWS.path(data_dir),
        DELETE_MARKS.path(data_dir),
        f"{work_dir}/orders",
    )
    TableStream.create(table, "capture", at=-1)
    for commit in [*commits, None]:
        capture_changes(
            spark, table.location, "capture", ["order_id"], f"{work_dir}/copy", commit
        )
    return captured_changes(spark, f"{work_dir}/copy").select(
        "run_no", "stream_mode", *POSITION_COLUMNS, *CHANGE_ROW_COLUMNS
    )


def target_after_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed target table after merging in a stream that tracked the daily DML statements."""
    orders_path = ORDERS.path(data_dir)
    work_dir = scratch_location(spark)
    source, target = run_in_parallel(
        spark,
        lambda: open_orders(spark, orders_path, f"{work_dir}/orders"),
        lambda: open_target(spark, TARGET.path(data_dir), f"{work_dir}/target"),
    )
    stream = TableStream.create(source, "to_target")
    run_daily_changes(spark, orders_path, ARRIVALS.path(data_dir), source.location)
    stream.merge_into(target, run_time=NOMINAL_RUN_TIME)
    return target.read().select(*TARGET_COLUMNS)
