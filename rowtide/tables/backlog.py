"""Find the changes a batch job has not yet consumed from a feed with late-arriving data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.feed import CHANGE_KEY, filter_commit_range
from rowtide.operators.skew import join_lookup
from rowtide.session import run_in_parallel
from rowtide.tables.snapshot import Step

# Consumer progress keys: last consumed commit, arrival-time watermark, and number of changes seen.
FEED = "feed"
ARRIVAL = "feed arrival"
SEEN = "feed changes"


@dataclass(frozen=True)
class Backlog:
    """Changes to process. ``fresh`` holds those after the consumer's last commit. ``revised`` holds
    all earlier changes for rows that have since received a late change, or None if there are none.

    Committing with ``step`` saves the new offset atomically with the output.
    """

    fresh: DataFrame
    revised: DataFrame | None
    step: Step

    def changes(self) -> DataFrame:
        """Union ``fresh`` and ``revised``. Each row's latest change in the result is its latest in the feed so far."""
        return self.fresh if self.revised is None else self.fresh.union(self.revised)


def backlog(
    feed: DataFrame, progress: Mapping[str, int], commit: int | None = None
) -> Backlog:
    """Return the changes not covered by ``progress``, up to ``commit`` or the end of the feed.

    Late changes are detected by ``arrived_at``. If the row count shows that a change has landed at or
    before the consumer's watermark, all consumed changes are reprocessed so that none is lost.
    That count comes from the Parquet footers, and all other reads skip data already consumed.
    """
    offset = progress.get(FEED, 0)
    seen_count = progress.get(SEEN, 0)
    within_watermark = (
        F.col("arrived_at") <= F.timestamp_micros(F.lit(progress[ARRIVAL]))
        if seen_count
        else F.lit(False)
    )
    is_consumed = F.col("commit_seq") <= offset
    max_arrival = F.max(F.unix_micros("arrived_at"))
    watermark_aggs = F.max("commit_seq"), F.greatest(
        max_arrival, F.lit(progress.get(ARRIVAL))
    )
    stats_df = feed.filter(~within_watermark | ~is_consumed).agg(
        *watermark_aggs, F.count_if(~within_watermark), F.count_if(is_consumed)
    )
    (last_commit, last_arrival, new_count, late_count), *feed_counts = run_in_parallel(
        feed.sparkSession, stats_df.first, *([feed.count] if seen_count else [])
    )
    total_count = max([new_count, *feed_counts])
    end_offset = max(offset, (last_commit or 0) if commit is None else commit)
    consumed_df = feed.filter(is_consumed)
    revised_df = None
    if offset and total_count - new_count > seen_count:
        revised_df = consumed_df
    elif late_count:
        late_keys_df, seen_keys_df = (
            consumed_df.filter(condition).select(*CHANGE_KEY)
            for condition in (~within_watermark, within_watermark)
        )
        late_row_ids_df = (
            late_keys_df.subtract(seen_keys_df).select("row_id").distinct()
        )
        revised_df = join_lookup(
            consumed_df, late_row_ids_df, "row_id", "left_semi", count=late_count
        )
    step = Step(
        FEED,
        end_offset,
        {ARRIVAL: last_arrival, SEEN: total_count} if total_count else {},
    )
    return Backlog(filter_commit_range(feed, offset, end_offset), revised_df, step)
