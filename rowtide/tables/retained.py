"""A base table, its change feed and the feed's streams, stored together so that old history can be expired."""

from dataclasses import replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators import feed
from rowtide.tables.base import BaseTable
from rowtide.tables.lineage import HistoryUnavailable
from rowtide.tables.snapshot import OWNER, ROWS, Snapshot, Step

CHANGES = "changes"
STREAMS = "streams"
DROPPED_STREAMS = "dropped-streams"


class RetainedFeed(BaseTable):
    """Stores the table state at the retention ``horizon`` and the changes from all later commits.

    Each stream is a row with a ``consumed_commit`` offset. The base table, changes and streams are
    committed atomically, so the old base table is released only once the new one is complete.
    """

    @classmethod
    def copy_of(
        cls, base: DataFrame, changes: DataFrame, streams: DataFrame, location: str
    ) -> Self:
        """Open the feed at ``location``. On first use, copy the inputs there and set the horizon to 0."""
        table = cls.create(
            base.sparkSession,
            location,
            base.schema,
            properties={OWNER: "retained feed"},
        )

        def load(current: Snapshot) -> Snapshot:
            parts = table.stage_all(
                partial(table.stage, ROWS, base, current.fields),
                partial(table.stage, CHANGES, changes, highest_row_id=F.max("row_id")),
                beside={STREAMS: streams, DROPPED_STREAMS: streams.limit(0)},
            )
            return replace(current.next_commit().adding(*parts), retained_from=0)

        table.commit(load, Step("load"))
        return table

    @property
    def horizon(self) -> int:
        return self.snapshot().retained_from

    def _readable(self, commit: int) -> Snapshot:
        if commit < (snapshot := self.snapshot()).retained_from:
            raise HistoryUnavailable(
                f"{self.location} has no history from before {snapshot.retained_from}"
            )
        return snapshot

    def changes(self, after: int) -> DataFrame:
        """Return the unconsumed changes for a stream at offset ``after``."""
        return feed.filter_commit_range(
            self.read_beside(CHANGES, self._readable(after)), after
        )

    def state_at(self, commit: int) -> DataFrame:
        snapshot = self._readable(commit)
        base = self.scan(snapshot.parts_of(ROWS))
        columns = [name for name in snapshot.columns if name != "row_id"]
        return feed.state_at(base, self.read_beside(CHANGES, snapshot), columns, commit)

    def drop_streams(self, min_commit: int) -> DataFrame:
        """Drop the streams whose offset is below ``min_commit`` and return all streams dropped so far."""

        def drop_stale_streams(current: Snapshot) -> Snapshot:
            streams = self.read_beside(STREAMS, current)
            is_stale = F.col("consumed_commit") < min_commit
            if streams.filter(is_stale).isEmpty():
                return current
            streams_by_kind = {
                STREAMS: streams.filter(~is_stale),
                DROPPED_STREAMS: streams.filter(is_stale),
            }
            active_part, dropped_part = self.stage_all(beside=streams_by_kind)
            return current.replacing(active_part).adding(dropped_part)

        return self.read_beside(DROPPED_STREAMS, self.commit(drop_stale_streams))

    def expire(self, otherwise: int) -> Snapshot:
        """Advance the horizon to the lowest stream offset, or to ``otherwise`` if there are no streams.

        Later changes are deduplicated but not modified, and the next row id stays above every id
        seen so far.
        """

        def advance_horizon(current: Snapshot) -> Snapshot:
            min_offset = (
                self.read_beside(STREAMS, current)
                .agg(F.min("consumed_commit"))
                .first()[0]
            )
            horizon = otherwise if min_offset is None else min_offset
            if horizon <= current.retained_from:
                return current
            stage_base = partial(
                self.stage,
                ROWS,
                self.state_at(horizon).select(current.columns),
                current.fields,
            )
            parts = self.stage_all(
                stage_base, beside={CHANGES: self.changes(horizon).distinct()}
            )
            return replace(
                current.next_commit().replacing(*parts), retained_from=horizon
            )

        return self.commit(advance_horizon)
