"""Detect tables that exceed their target lag while a refresh is still outstanding.

A refresh records its lag only when it commits. One that hangs or never starts records nothing,
so these checks use the wall-clock age of the pending changes instead.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.literals import create_local_df
from rowtide.tables.base import BaseTable
from rowtide.tables.freshness import seconds_between, get_target_lag, waiting_since

log = logging.getLogger(__name__)

STALENESS_SCHEMA = "location string, target_seconds bigint, waiting_since timestamp, lag_seconds bigint, overdue boolean"
# Number of polls within the smallest target lag, and the minimum interval between polls.
LOOKS_PER_TARGET = 20
SHORTEST_PAUSE = timedelta(seconds=1)

OverdueCallback = Callable[[BaseTable, datetime], object]
PendingSinceFn = Callable[[BaseTable], datetime | None]


def log_overdue(table: BaseTable, since: datetime) -> None:
    log.warning(
        "%s is beyond its target lag, with changes waiting since %s",
        table.location,
        since,
    )


def _compute_staleness(
    table: BaseTable, waiting: PendingSinceFn = waiting_since
) -> tuple[int, datetime | None, int, bool]:
    target_seconds = int(get_target_lag(table.snapshot()).total_seconds())
    pending_since = waiting(table)
    lag_seconds = (
        0
        if pending_since is None
        else seconds_between(pending_since, datetime.now(UTC))
    )
    return target_seconds, pending_since, lag_seconds, lag_seconds > target_seconds


def show_staleness(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Return how long each derived table has had pending changes and whether that exceeds its target lag.

    Only commit records are read, so a monitor can call this even when the refresh job is down.
    """
    opened_tables = (BaseTable(spark, location) for location in tables)
    return create_local_df(
        spark,
        ((table.location, *_compute_staleness(table)) for table in opened_tables),
        STALENESS_SCHEMA,
    )


@contextmanager
def watching_overdue(
    tables: Sequence[BaseTable],
    alarm: OverdueCallback = log_overdue,
    waiting: PendingSinceFn = waiting_since,
) -> Iterator[None]:
    """While the context is active, call ``alarm`` once each time a pending change exceeds a table's target lag.

    The watchdog polls on its own thread and runs no Spark jobs, so it keeps working if the cluster
    hangs. If ``alarm`` raises, the error is logged and the call is retried on the next poll.
    """
    min_target_lag = min(get_target_lag(table.snapshot()) for table in tables)
    poll_interval = max(min_target_lag / LOOKS_PER_TARGET, SHORTEST_PAUSE)
    stop_event = Event()
    last_alerted = {}

    def check_table(table: BaseTable) -> None:
        _, pending_since, _, is_overdue = _compute_staleness(table, waiting)
        if is_overdue and last_alerted.get(table) != pending_since:
            alarm(table, pending_since)
            last_alerted[table] = pending_since

    def poll_tables() -> None:
        while not stop_event.wait(poll_interval.total_seconds()):
            for table in tables:
                try:
                    check_table(table)
                except Exception:
                    log.exception(
                        "could not tell or report whether %s is overdue", table.location
                    )

    watchdog = Thread(target=poll_tables, name="overdue watch", daemon=True)
    watchdog.start()
    try:
        yield
    finally:
        stop_event.set()
        watchdog.join(poll_interval.total_seconds())
