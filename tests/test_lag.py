"""Tests for refresh lag tracking and reporting of missed lag targets."""

import os
import time
from datetime import timedelta
from threading import Event

from pyspark.sql import functions as F

from rowtide.plans import admin
from rowtide.sources.literals import create_local_df
from rowtide.streaming import replicas, replicas_sql
from rowtide.streaming.commits import refresh_on_commit
from rowtide.streaming.lag import refresh_with_target_lag
from rowtide.tables.derived import DerivedTable
from rowtide.tables.lineage import LineageTable
from rowtide.tables.replica import Replica
from tests.support import assert_matches_sql, to_multiset
from tests.test_keyed_sync import FEED, write_state_diff


def test_daily_refresh_counts_match_full_snapshot_diff(spark, awkward_dir, empty_dir):
    for data_dir in (empty_dir, awkward_dir):
        daily_df = replicas.stream_lag_watch(spark, data_dir)
        assert_matches_sql(
            daily_df.drop("lag_seconds", "missed_target"),
            data_dir,
            replicas_sql.DAILY_REFRESH_COUNTS,
        )
        assert all(
            day.lag_seconds > 0 and day.missed_target == (day.target_seconds == 0)
            for day in daily_df.collect()
        )


def test_missed_target_is_reported_while_running_and_replayed_batch_is_not_recorded_twice(
    spark, tmp_path, home
):
    feed_dir = tmp_path / "feed"
    checkpoint_dir = tmp_path / "position"
    reports = []
    report_received = Event()
    states = [{1: (1, 10)}, {1: (1, 11), 2: (2, 20)}, {2: (2, 20)}]
    table = Replica.seeded(
        spark,
        home,
        create_local_df(spark, [(1, 1, 10)], "row_id long, k int, v int"),
        ["row_id"],
        "t",
    )
    for commit in (1, 2):
        write_state_diff(feed_dir, commit, *states[commit - 1 : commit + 1])
    os.utime(feed_dir / "1.parquet", (time.time() - 3600,) * 2)

    def report_and_fail(_, refresh) -> None:
        reports.append((refresh.lag_seconds // 3600, len(spark.streams.active) > 0))
        report_received.set()
        raise ConnectionError("the pager is down")

    def run_stream() -> list:
        stream_df = FEED.stream(spark, str(feed_dir), files_per_batch=1)
        refresh_with_target_lag(
            table,
            stream_df,
            str(checkpoint_dir),
            report=report_and_fail,
            afterwards=wait_for_report,
        )
        return admin.refresh_history(spark, home).collect()

    def wait_for_report() -> None:
        assert table.snapshot().commit_seq < 2 or report_received.wait(60)

    history = run_stream()
    metric_columns = (
        "inserted_rows",
        "deleted_rows",
        "updated_rows",
        "table_rows",
        "target_seconds",
        "missed_target",
    )
    expected = [(1, 0, 1, 2, 1200, True), (0, 1, 0, 1, 1200, False)]
    assert [tuple(row[name] for name in metric_columns) for row in history] == expected
    for name in ("1", ".1.crc"):
        (checkpoint_dir / "commits" / name).unlink()
    assert run_stream() == history and reports == [(1, True)]


def test_new_target_lag_applies_to_next_refresh_without_rebuild(spark, home):
    source = LineageTable.create(spark, f"{home}-source", "k int")
    missed_refreshes = []
    source.append(create_local_df(spark, [(1,), (2,)], "k int"))
    DerivedTable(source, home, lambda df: df).refresh()
    admin.set_target_lag(spark, home, timedelta(0))
    source.delete(F.col("k") == 1)
    reopened = DerivedTable(source, home, lambda df: df)
    refresh_on_commit(
        [reopened],
        f"{home}-position",
        report=lambda _, refresh: missed_refreshes.append(refresh),
    )
    history = to_multiset(
        admin.refresh_history(spark, home),
        "mode",
        "deleted_rows",
        "table_rows",
        "target_seconds",
    )
    assert history == to_multiset(
        [("INITIAL", None, 2, 1200), ("INCREMENTAL", 1, 1, 0)]
    )
    assert [refresh.reached for refresh in missed_refreshes] == [{"source": 1}]
