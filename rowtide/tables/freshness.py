"""Target lag and refresh history for derived tables.

Each refresh stores its metadata in its own commit record. The history therefore lasts as long as
the table, and a redelivered batch, which commits nothing, does not create a duplicate entry.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame

from rowtide.sources.literals import create_local_df
from rowtide.tables.base import BaseTable
from rowtide.tables.lineage import MARKS, REMOVED
from rowtide.tables.snapshot import ROWS, Snapshot

TARGET_LAG = "target-lag-seconds"
DEFAULT_LAG = timedelta(minutes=20)
INITIAL = "INITIAL"
INCREMENTAL = "INCREMENTAL"
FULL = "FULL"
NO_CHANGES = "NO_CHANGES"

HISTORY_SCHEMA = (
    "version bigint, mode string, reached map<string, bigint>, inserted_rows bigint, deleted_rows bigint, "
    "updated_rows bigint, table_rows bigint, waiting_since timestamp, refreshed_at timestamp, "
    "target_seconds bigint, lag_seconds bigint, missed_target boolean"
)


@dataclass(frozen=True)
class RefreshRecord:
    """Metadata for one refresh: the source offsets it ``reached``, its row counts, and its lag, which is
    the age of its oldest change at commit time, rounded up to whole seconds."""

    version: int
    mode: str
    reached: Mapping[str, int]
    inserted_rows: int | None
    deleted_rows: int | None
    updated_rows: int | None
    table_rows: int
    waiting_since: datetime
    refreshed_at: datetime
    target_seconds: int
    lag_seconds: int
    missed_target: bool


def lag_property(target_lag: timedelta) -> dict[str, str]:
    return {TARGET_LAG: str(int(target_lag.total_seconds()))}


def get_target_lag(snapshot: Snapshot) -> timedelta:
    return timedelta(
        seconds=int({**lag_property(DEFAULT_LAG), **snapshot.properties}[TARGET_LAG])
    )


def ensure_target_lag(table: BaseTable, target_lag: timedelta | None) -> timedelta:
    """Set the table's target lag if one is given, and return the effective value. Only metadata changes."""
    snapshot = table.snapshot()
    properties = lag_property(
        get_target_lag(snapshot) if target_lag is None else target_lag
    )
    return get_target_lag(
        snapshot
        if properties.items() <= snapshot.properties.items()
        else table.alter(properties=properties)
    )


def first_commit_after(source: BaseTable, commit: int | None) -> datetime:
    """Return the timestamp of the oldest change to ``source`` after ``commit``.

    If the source is itself derived, the upstream change's timestamp is used, so lag accumulates along
    a chain. For an initial build (``commit`` is None), return the current time.
    """
    later_snapshots = (
        ()
        if commit is None
        else takewhile(lambda snapshot: snapshot.commit_seq > commit, source.history())
    )
    timestamps = (
        snapshot.notes.get("waiting_since", snapshot.written_at)
        for snapshot in later_snapshots
    )
    return min(map(datetime.fromisoformat, timestamps), default=datetime.now(UTC))


def waiting_since(table: BaseTable) -> datetime | None:
    """Return the timestamp of the oldest change, anywhere upstream, not yet applied to a derived table.

    Return None if no change is pending or the table has never been built from other tables.
    """
    snapshots = table.history() if TARGET_LAG in table.snapshot().properties else ()
    last_refresh = next(
        (snapshot.notes for snapshot in snapshots if "refresh" in snapshot.notes), {}
    )
    timestamps = []
    for name, location in last_refresh.get("sources", {}).items():
        source = BaseTable(table.spark, location)
        offset = last_refresh["reached"][name]
        has_new_commits = source.snapshot().commit_seq > offset
        timestamps.append(
            first_commit_after(source, offset)
            if has_new_commits
            else waiting_since(source)
        )
    return min(filter(None, timestamps), default=None)


def seconds_between(start: datetime, end: datetime) -> int:
    """Return the elapsed time rounded up to whole seconds, with a minimum of 1."""
    return max(1, math.ceil((end - start).total_seconds()))


def build_refresh_notes(
    mode: str,
    reached: Mapping[str, int],
    pending_since: datetime,
    counts: tuple[int, int, int, int] | None = None,
    **sources: BaseTable,
) -> dict[str, Any]:
    """Build the ``notes`` metadata for a refresh commit.

    ``counts`` holds the inserted, deleted, updated and resulting total row counts. Tables with a
    changelog can omit it, in which case a replaced row counts as one delete and one insert.
    ``sources`` holds the source tables, keyed by the same names as their offsets in ``reached``.
    """
    source_metadata = {
        "reached": dict(reached),
        "sources": {name: source.location for name, source in sources.items()},
    }
    return {
        "refresh": mode,
        **source_metadata,
        "waiting_since": pending_since.isoformat(),
        "counts": counts,
    }


def _get_row_counts(
    snapshot: Snapshot,
) -> tuple[int | None, int | None, int | None, int]:
    total_rows = snapshot.count(ROWS) - snapshot.count(MARKS)
    if snapshot.changelog is None:
        return None, None, None, total_rows
    return (
        *(
            sum(part.rows for part in snapshot.changelog if part.kind == kind)
            for kind in (ROWS, REMOVED)
        ),
        0,
        total_rows,
    )


def iter_refresh_records(
    table: BaseTable, after_version: int = -1
) -> Iterator[RefreshRecord]:
    """Yield the refreshes committed after ``after_version``, newest first."""
    for snapshot in takewhile(lambda s: s.version > after_version, table.history()):
        if "refresh" in (notes := snapshot.notes):
            pending_since, refreshed_at = map(
                datetime.fromisoformat, (notes["waiting_since"], snapshot.written_at)
            )
            target_seconds = int(get_target_lag(snapshot).total_seconds())
            lag_seconds = seconds_between(pending_since, refreshed_at)
            summary = (
                snapshot.version,
                notes["refresh"],
                notes["reached"],
                *(notes["counts"] or _get_row_counts(snapshot)),
            )
            yield RefreshRecord(
                *summary,
                pending_since,
                refreshed_at,
                target_seconds,
                lag_seconds,
                lag_seconds > target_seconds,
            )


def get_refresh_history(table: BaseTable) -> DataFrame:
    """Return the records from ``iter_refresh_records`` as a DataFrame, oldest first."""
    return create_local_df(
        table.spark,
        reversed([*map(astuple, iter_refresh_records(table))]),
        HISTORY_SCHEMA,
    )
