"""Tests that a table exceeding its target lag is detected without waiting for its refresh to finish."""

from datetime import timedelta
from threading import Event

from rowtide.sources.literals import create_local_df
from rowtide.streaming.commits import refresh_on_commit
from rowtide.streaming.lag import refresh_with_target_lag
from rowtide.streaming.overdue import show_staleness
from rowtide.tables.derived import DerivedTable
from rowtide.tables.freshness import iter_refresh_records, waiting_since
from rowtide.tables.lineage import LineageTable
from rowtide.tables.replica import Replica
from tests.test_keyed_sync import FEED, write_state_diff


def built(
    source: LineageTable, location: str, target_lag: timedelta | None = None
) -> DerivedTable:
    derived = DerivedTable(source, location, lambda df: df.limit(9), target_lag)
    derived.refresh()
    return derived


def test_downstream_lag_is_measured_from_source_commit_time(spark, home):
    source = LineageTable.create(spark, home, "k int")
    upstream = built(source, f"{home}-first")
    downstream = built(upstream.table, f"{home}-second", timedelta(0))

    def get_lag_states() -> list[tuple]:
        staleness_df = show_staleness(
            spark, [home, upstream.table.location, downstream.table.location]
        )
        return [(row.lag_seconds > 0, row.overdue) for row in staleness_df.collect()]

    assert get_lag_states() == [(False, False)] * 3
    committed_at = source.append(create_local_df(spark, [(1,)], "k int")).written_at
    assert get_lag_states() == [(False, False), (True, False), (True, True)]
    upstream.refresh()
    assert (
        waiting_since(upstream.table) is None
        and waiting_since(downstream.table).isoformat() == committed_at
    )
    downstream.refresh()
    assert get_lag_states() == [(False, False)] * 3
    assert (
        next(iter_refresh_records(downstream.table)).waiting_since.isoformat()
        == committed_at
    )


def test_stalled_refresh_retries_alert_until_delivered(spark, home, monkeypatch):
    source = LineageTable.create(spark, home, "k int")
    calls = []
    alert_delivered = Event()
    derived = built(source, f"{home}-derived", timedelta(0))
    committed_at = source.append(create_local_df(spark, [(1,)], "k int")).written_at
    original_refresh = derived.refresh

    def send_alert(table, since) -> None:
        calls.append((table.location, since.isoformat()))
        if len(calls) == 1:
            raise ConnectionError("the pager is down")
        alert_delivered.set()

    monkeypatch.setattr(
        derived, "refresh", lambda: alert_delivered.wait(60) and original_refresh()
    )
    refresh_on_commit([derived], f"{home}-position", alarm=send_alert)
    assert (
        calls == [(derived.table.location, committed_at)] * 2
        and derived.read().count() == 1
    )


def test_stalled_change_feed_batch_triggers_alert(spark, tmp_path, home):
    table = Replica.seeded(
        spark,
        home,
        create_local_df(spark, [(1, 1, 10)], "row_id long, k int, v int"),
        ["row_id"],
        "t",
    )
    write_state_diff(tmp_path / "feed", 1, {1: (1, 10)}, {1: (1, 11)})
    feed_stream = FEED.stream(spark, str(tmp_path / "feed"))
    alert_delivered = Event()
    hooks = {
        "alarm": lambda *_: alert_delivered.set(),
        "afterwards": lambda: alert_delivered.wait(60),
    }
    refresh_with_target_lag(
        table, feed_stream, str(tmp_path / "position"), target_lag=timedelta(0), **hooks
    )
    assert alert_delivered.is_set()
