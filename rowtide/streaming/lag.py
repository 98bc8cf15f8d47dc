"""Incrementally refresh a derived table from a change feed and monitor its target lag."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from rowtide.operators.feed import to_row_versions
from rowtide.operators.pairs import count_change_types
from rowtide.session import run_in_parallel
from rowtide.streaming.overdue import OverdueCallback, log_overdue, watching_overdue
from rowtide.streaming.runner import Pace, run_stream
from rowtide.tables.backlog import ARRIVAL, FEED
from rowtide.tables.base import BaseTable
from rowtide.tables.freshness import (
    INCREMENTAL,
    RefreshRecord,
    ensure_target_lag,
    iter_refresh_records,
    build_refresh_notes,
)
from rowtide.tables.replica import Replica
from rowtide.tables.snapshot import Snapshot, Step

log = logging.getLogger(__name__)

LagCallback = Callable[[BaseTable, RefreshRecord], object]


def log_missed_target(table: BaseTable, refresh: RefreshRecord) -> None:
    log.warning(
        "%s missed its target lag of %d s: %d s",
        table.location,
        refresh.target_seconds,
        refresh.lag_seconds,
    )


class LagMonitor(StreamingQueryListener):
    """Context manager that calls ``report`` once for each refresh of ``tables`` that misses its target lag.

    Checks run on Spark's listener thread whenever a stream makes progress, so a slow or failing
    callback never blocks a refresh. A final check runs on exit.
    """

    def __init__(
        self, tables: Sequence[BaseTable], report: LagCallback = log_missed_target
    ):
        self._streams = tables[0].spark.streams
        self._report = report
        self._lock = Lock()
        self._seen = {table: table.snapshot().version for table in tables}

    def __enter__(self) -> Self:
        self._streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._streams.removeListener(self)
        self._look()

    def _look(self, _event: object = None) -> None:
        with self._lock:
            for table, last_seen_version in self._seen.items():
                for refresh in reversed(
                    [*iter_refresh_records(table, last_seen_version)]
                ):
                    self._seen[table] = refresh.version
                    if refresh.missed_target:
                        self._tell(table, refresh)

    def _tell(self, table: BaseTable, refresh: RefreshRecord) -> None:
        try:
            self._report(table, refresh)
        except Exception:
            log.exception(
                "%s missed its target lag, and that could not be reported: %s",
                table.location,
                refresh,
            )

    onQueryStarted = onQueryProgress = onQueryTerminated = _look


def _refreshed(table: Replica, changes: DataFrame, current: Snapshot) -> Snapshot:
    columns = [name for name in current.columns if name != "row_id"]
    timestamps_df = changes.agg(
        F.unix_micros(F.min("_released_at")), F.unix_micros(F.max("arrived_at"))
    )
    stage_batch = partial(table.stage_batch, to_row_versions(changes, columns), current)
    batch, (released_micros, arrival_micros) = run_in_parallel(
        table.spark, stage_batch, timestamps_df.first
    )
    if not batch.rows:
        return current
    change_counts = (
        table.effect(current, batch, columns).agg(*count_change_types()).first()
    )
    last_refresh = next(iter_refresh_records(table), None)
    previous_count = (
        table.live(current).count() if last_refresh is None else last_refresh.table_rows
    )
    row_counts = (
        change_counts.inserts,
        change_counts.deletes,
        change_counts.updates,
        previous_count + change_counts.inserts - change_counts.deletes,
    )
    offsets = {FEED: batch.stats["last_commit"], ARRIVAL: arrival_micros}
    notes = build_refresh_notes(
        INCREMENTAL,
        offsets,
        datetime.fromtimestamp(released_micros / 1e6, UTC),
        row_counts,
    )
    return replace(current.next_commit().adding(batch), notes=notes)


def refresh_with_target_lag(
    table: Replica,
    changes: DataFrame,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    *,
    target_lag: timedelta | None = None,
    continuous: bool = False,
    report: LagCallback = log_missed_target,
    alarm: OverdueCallback = log_overdue,
    afterwards: Callable[[], object] = lambda: None,
) -> None:
    """Refresh ``table``, a row-wise ``transform`` of a source table, from the source's change feed.

    ``changes`` is a file stream over the feed. Each micro-batch is one refresh. Its commit records the
    number of rows actually inserted, deleted and updated, and the lag: the time since the batch's oldest
    file was written. ``target_lag`` replaces the table's setting, which defaults to 20 minutes. A
    ``continuous`` job triggers at half the target lag, leaving the other half for processing. ``report``
    is called when a refresh finishes late, and ``alarm`` when one is still running past the target lag.
    """
    trigger_interval = ensure_target_lag(table, target_lag) / 2
    start_times = {}

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        start_times[table] = datetime.now(UTC)
        table.commit(partial(_refreshed, table, batch_df), step)
        table.tidy()
        afterwards()
        start_times.clear()

    timestamped_df = changes.withColumn(
        "_released_at", F.col("_metadata.file_modification_time")
    )
    with LagMonitor([table], report), watching_overdue([table], alarm, start_times.get):
        run_stream(
            transform(timestamped_df),
            checkpoint,
            process_batch,
            Pace(trigger_interval if continuous else None),
        )
