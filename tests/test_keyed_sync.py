"""Tests for syncing a keyed target table from a change feed across multiple runs."""

import random
from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from rowtide import cli
from rowtide.operators import bloom, skew
from rowtide.operators.evolution import (
    RUN_TIME_EXPR,
    add_column,
    drop_column,
    rename_column,
)
from rowtide.operators.skew import join_lookup
from rowtide.sources.inputs import SCHEMA_CHANGES, Dataset
from rowtide.sources.literals import create_local_df
from rowtide.sources.parquet import write_parquet
from rowtide.tables.backlog import backlog
from rowtide.tables.keyed_sync import KeyedSync
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import QUARANTINE, ROW_LINEAGE, ROWS
from tests.lakehouses import write
from tests.support import to_multiset, get_physical_plan, planned_scans

FEED = Dataset(
    "feed",
    "row_id bigint, commit_seq bigint, change_type string, arrived_at timestamp, k int, v int",
)
START = datetime(2026, 2, 2, tzinfo=UTC)


def write_state_diff(feed_dir, commit: int, before: dict, after: dict) -> None:
    """Write the diff between two table states, each a ``{row_id: (k, v)}`` dict, as change records."""
    sides = (("DELETE", before, after), ("INSERT", after, before))
    arrived_at = START + timedelta(hours=commit)
    changes = [
        (n, commit, change_type, arrived_at, *state[n])
        for change_type, state, other in sides
        for n in state
        if other.get(n) != state[n]
    ]
    write(FEED, changes + changes[:1], f"{feed_dir}/{commit}.parquet")


def create_upper_case_target(spark, home, state: dict) -> LineageTable:
    target = LineageTable.create(
        spark, home, "K int, V int, STAMP timestamp", defaults={"STAMP": RUN_TIME_EXPR}
    )
    target.append(
        create_local_df(spark, holders(state), "k int, v int"), run_time=START
    )
    return target


def holders(state: dict) -> list[tuple]:
    return list(
        {k: (k, v) for _, (k, v) in sorted(state.items()) if k is not None}.values()
    )


@pytest.mark.parametrize("knows_the_start", [True, False])
def test_target_matches_source_after_reverts_deletes_and_key_changes(
    unforgiving, tmp_path, knows_the_start
):
    rng = random.Random(1)
    feed_dir = tmp_path / "feed"
    states = [{n: (n, 0) for n in range(12)}]
    for _ in range(7):
        row_ids = rng.sample(range(16), 11)
        keys = (
            rng.choices([None, *range(9)], k=11)
            if knows_the_start
            else rng.sample(range(14), 11)
        )
        random_state = {
            n: (k, rng.randrange(2)) for n, k in zip(row_ids, keys, strict=True)
        }
        states.append(
            rng.choice([random_state, random_state, states[max(-2, -len(states))]])
        )
    target = create_upper_case_target(unforgiving, str(tmp_path / "target"), states[0])
    initial_df = create_local_df(
        unforgiving,
        [(n, *row) for n, row in states[0].items()],
        "row_id bigint, k int, v int",
    )
    for commit, state in enumerate(states[1:], 1):
        write_state_diff(feed_dir, commit, states[commit - 1], state)
        if commit in (1, 2, 5, 7):
            sync = KeyedSync(
                FEED.read(unforgiving, str(feed_dir)),
                target,
                ["K"],
                initial_df if knows_the_start else None,
            )
            sync.run(commit)
            assert to_multiset(target.read(), "K", "V") == to_multiset(holders(state))
    assert target.snapshot().columns == ["K", "V", "STAMP"]
    assert bool(target.read_beside(QUARANTINE).count()) == knows_the_start


def test_failed_run_does_not_advance_offset_and_next_run_recovers(
    spark, tmp_path, home
):
    feed_dir = tmp_path / "feed"
    states = [
        {1: (1, 10), 2: (2, 20)},
        {1: (1, 11), 2: (2, 21), 5: (5, 7)},
        {1: (1, 10), 2: (2, 21)},
    ]
    target = create_upper_case_target(spark, home, states[0] | {9: (9, 90)})
    write_state_diff(feed_dir, 1, *states[:2])
    sync = KeyedSync(FEED.read(spark, str(feed_dir)), target, ["k"])
    with mock.patch.object(
        target, "replace_keys", side_effect=OSError("full")
    ), pytest.raises(OSError):
        sync.run()
    assert sync.stream.offset == 0

    write_state_diff(feed_dir, 2, *states[1:])
    argv = [
        "sync_by_key",
        "--changes",
        str(feed_dir),
        "--target",
        home,
        "--key",
        "k",
        "--run-time",
        "2026-03-01",
    ]
    cli.main(argv)
    synced_snapshot = target.snapshot()
    cli.main(argv)
    assert (sync.stream.offset, target.snapshot()) == (2, synced_snapshot)
    assert to_multiset(
        target.read().selectExpr("K", "V", "month(STAMP)")
    ) == to_multiset([(1, 10, 3), (2, 21, 3), (9, 90, 2)])
    pending = backlog(
        FEED.read(spark, str(feed_dir)), sync.index.snapshot().progress, 9
    )
    assert pending.revised is None and "GreaterThan(commit_seq,2)" in get_physical_plan(
        pending.changes()
    )


def test_rejects_key_column_missing_from_feed(spark, home):
    with pytest.raises(ValueError, match="key columns"):
        KeyedSync(
            create_local_df(spark, [], FEED.schema),
            create_upper_case_target(spark, home, {}),
            ["stamp"],
        )


def write_changes_with_columns(
    feed_dir, hour: int, columns: str, *changes: tuple
) -> None:
    """Write ``(row_id, commit_seq, change_type, *values)`` changes, with ``columns`` as the schema of the values."""
    dataset = Dataset("feed", FEED.schema.replace("k int, v int", columns))
    arrived_at = START + timedelta(hours=hour)
    write(
        dataset,
        [(*change[:3], arrived_at, *change[3:]) for change in changes],
        f"{feed_dir}/{hour}.parquet",
    )


def test_target_schema_evolves_despite_failure_and_late_change(spark, tmp_path, home):
    feed_dir, target = tmp_path / "feed", create_upper_case_target(
        spark, home, {1: (1, 10), 2: (2, 20), 3: (3, 30)}
    )
    initial_df = create_local_df(
        spark, [(1, 1, 10), (2, 2, 20), (3, 3, 30)], "row_id bigint, k int, v int"
    )
    schema_history = {
        1: [
            rename_column("k", "key"),
            rename_column("v", "net"),
            add_column("v", "int"),
        ],
        3: [drop_column("net")],
        4: [drop_column("key")],
    }

    def make_sync() -> KeyedSync:
        return KeyedSync(
            spark.read.option("mergeSchema", True).parquet(str(feed_dir)),
            target,
            ["k"],
            initial_df,
            schema_history,
        )

    write_changes_with_columns(feed_dir, 1, "k int, v int", (1, 1, "INSERT", 1, 11))
    write_changes_with_columns(
        feed_dir, 2, "key int, net int, v int", (2, 2, "INSERT", 4, 21, 7)
    )
    failing_sync = make_sync()
    with mock.patch.object(
        failing_sync.index, "alter", side_effect=OSError("full")
    ), pytest.raises(OSError):
        failing_sync.run()
    assert make_sync().run(1) == 1 and target.snapshot().columns == [
        "KEY",
        "NET",
        "STAMP",
        "V",
    ]
    assert make_sync().run() == 2
    write_changes_with_columns(
        feed_dir, 3, "k int, v int", (3, 1, "INSERT", 3, 31), (2, 1, "INSERT", 2, 99)
    )
    make_sync().run()
    assert to_multiset(target.read(), "KEY", "NET", "V") == to_multiset(
        [(1, 11, None), (3, 31, None), (4, 21, 7)]
    )

    feed_dir = tmp_path / "feed without its old files"
    write_changes_with_columns(feed_dir, 4, "key int, v int", (1, 4, "DELETE", 1, None))
    make_sync().run()
    synced_snapshot = target.snapshot()
    assert synced_snapshot.columns == ["KEY", "STAMP", "V"] and to_multiset(
        target.read(), "KEY", "V"
    ) == to_multiset([(3, None), (4, 7)])
    with pytest.raises(ValueError, match="drops the key"):
        make_sync().run(5)
    assert (make_sync().stream.offset, target.snapshot()) == (4, synced_snapshot)


def test_cli_applies_schema_log_and_handles_undeclared_columns(spark, tmp_path, home):
    feed_dir = tmp_path / "feed"
    log_path = f"{tmp_path}/log.parquet"
    target = create_upper_case_target(spark, home, {1: (1, 10)})
    write(
        SCHEMA_CHANGES,
        [(1, 1, "RENAME", "v", "net"), (2, 1, "ADD", "tier", None)],
        log_path,
    )
    argv = [
        "sync_by_key",
        "--changes",
        str(feed_dir),
        "--target",
        home,
        "--key",
        "k",
        "--schema-changes",
        log_path,
    ]
    write_changes_with_columns(
        feed_dir, 1, "k int, v int", (2, 1, "INSERT", 2, 20), (8, 1, "INSERT", None, 80)
    )
    cli.main(argv)
    target.alter(add_column("NOTE", "string"))
    wider_schema = "k int, net int, tier int, note string, unwanted int"
    write_changes_with_columns(
        feed_dir,
        2,
        wider_schema,
        (3, 2, "INSERT", 3, 30, 5, "new", 0),
        (9, 2, "INSERT", None, 90, 1, None, 0),
    )
    cli.main(argv)
    assert target.snapshot().columns == ["K", "NET", "STAMP", "NOTE", "TIER"]
    expected = [(1, 10, None, None), (2, 20, None, None), (3, 30, "new", 5)]
    assert to_multiset(target.read(), "K", "NET", "NOTE", "TIER") == to_multiset(
        expected
    )
    assert to_multiset(target.read_beside(QUARANTINE), "v", "net") == to_multiset(
        [(80, None), (None, 90)]
    )


def test_run_with_many_keys_scans_index_once_and_broadcasts_only_bloom_filter(
    unforgiving, home, tmp_path
):
    first_state = {n: (n % 40, n) for n in range(60)}
    second_state = {**first_state, 0: (0, -1), 41: (77, 41)}
    third_state = {n: row for n, row in second_state.items() if n not in (40, 42)}
    write_state_diff(tmp_path / "feed", 1, first_state, second_state)
    write_state_diff(tmp_path / "feed", 2, second_state, third_state)
    initial_df = create_local_df(
        unforgiving,
        [(n, *row) for n, row in first_state.items()],
        "row_id bigint, k int, v int",
    )
    target = create_upper_case_target(unforgiving, home, first_state)
    sync = KeyedSync(
        FEED.read(unforgiving, str(tmp_path / "feed")), target, ["k"], initial_df
    )
    plans = []

    def spy_replace_keys(keys, rows, **kwargs):
        plans.append(
            (get_physical_plan(keys), get_physical_plan(rows), kwargs["count"])
        )
        return LineageTable.replace_keys(target, keys, rows, **kwargs)

    with mock.patch.object(target, "replace_keys", spy_replace_keys):
        sync.run(1), sync.run(2)
    assert to_multiset(target.read(), "K", "V") == to_multiset(holders(third_state))
    assert [count for *_, count in plans] == [3, 2]
    keys_plan, rows_plan, _ = plans[-1]
    plan_above_scan = rows_plan.split(sync.index.snapshot().parts_of(ROWS)[0].path)[0]
    assert "Exchange" not in keys_plan and plan_above_scan.rindex(
        "LeftAnti"
    ) < plan_above_scan.index("_bloom_words")


def test_large_key_set_is_not_broadcast_despite_small_compressed_size(spark, home):
    write_parquet(spark.range(2_000_000, numPartitions=1).toDF("row_id"), home)
    keys_df = spark.read.parquet(home)
    assert "BroadcastHashJoin" not in get_physical_plan(
        join_lookup(spark.range(10**5).toDF("row_id"), keys_df, "row_id")
    )


def test_bloom_filters_use_under_one_byte_per_key_when_quarter_of_rows_change(
    unforgiving, home, tmp_path, monkeypatch
):
    before = {n: (n, n) for n in range(4000)}
    after = {n: (k, -1 if n % 4 == 0 else v) for n, (k, v) in before.items()}
    write_state_diff(tmp_path / "feed", 1, before, after)
    initial_df = unforgiving.range(4000).selectExpr(
        "id AS row_id", "int(id) AS k", "int(id) AS v"
    )
    target = LineageTable.create(unforgiving, home, "K int, V int")
    filter_sizes = []
    target.append(initial_df.drop("row_id"))

    def spy_key_filter(*args):
        bloom_filter = bloom.key_filter(*args)
        filter_sizes.append(
            8 * bloom_filter.pages.agg(F.sum(F.size("_bloom_words"))).first()[0]
        )
        return bloom_filter

    monkeypatch.setattr(skew, "key_filter", spy_key_filter)
    KeyedSync(
        FEED.read(unforgiving, str(tmp_path / "feed")), target, ["k"], initial_df
    ).run()
    assert to_multiset(target.read(), "K", "V") == to_multiset(after.values())
    assert len(filter_sizes) == 3 and max(filter_sizes) < 1000


def test_run_scans_target_once_and_salts_hot_key(
    unforgiving, home, tmp_path, monkeypatch
):
    before = {1: (1, 0), 2: (2, 0), 3: (None, 0)}
    after = {1: (1, 5), 3: (None, 6)}
    write_state_diff(tmp_path / "feed", 1, before, after)
    target = LineageTable.create(
        unforgiving, home, "K int, V int", properties={ROW_LINEAGE: "false"}
    )
    unaffected_rows = [(None, 7), (None, 7), (9, 9), (9, 9)]
    hot_key_df = unforgiving.range(20_000).selectExpr("1 AS k", "0 AS v")
    target.append(
        hot_key_df.union(
            create_local_df(unforgiving, [(2, 0), *unaffected_rows], "k int, v int")
        )
    )
    (initial_part,) = target.snapshot().parts_of(ROWS)
    monkeypatch.setattr(skew, "MIN_SKEWED_BYTES", 1)
    with planned_scans(unforgiving) as scans, mock.patch.object(
        skew, "row_spread", wraps=skew.row_spread
    ) as row_spread_spy:
        KeyedSync(FEED.read(unforgiving, str(tmp_path / "feed")), target, ["k"]).run()
    assert (
        to_multiset(target.read(), "K", "V") == to_multiset([(1, 5), *unaffected_rows])
        and row_spread_spy.called
    )
    assert sum(initial_part.path in scan for scan in scans) == 1
