"""Tests for tables with row ids, checked against a Python reference model of the same DML statements."""

import random
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rowtide.operators import feed
from rowtide.operators.dml import assign
from rowtide.operators.merge import (
    Merge,
    MergeConflictError,
    merge_into,
    source,
    when_matched_delete,
    when_matched_update,
    when_not_matched_insert,
)
from rowtide.operators.rows import union_all
from rowtide.session import run_in_parallel
from rowtide.sources.literals import create_local_df
from rowtide.tables.lineage import (
    COPY_ON_WRITE,
    DELETE_MODE,
    MARKS,
    MERGE_MODE,
    MERGE_ON_READ,
    UPDATE_MODE,
    HistoryUnavailable,
    LineageTable,
)
from rowtide.tables.snapshot import ROWS
from tests.support import to_multiset, read_file_contents

SCHEMA = "k bigint, v bigint"
ROW_COLUMNS = ("row_id", "k", "v")


def create(spark, location, mode=MERGE_ON_READ) -> LineageTable:
    modes = dict.fromkeys((UPDATE_MODE, DELETE_MODE, MERGE_MODE), mode)
    return LineageTable.create(spark, location, SCHEMA, properties=modes)


def make_range_df(spark, count: int, files: int):
    return spark.range(count, numPartitions=files).select(
        F.col("id").alias("row_id"), F.col("id").alias("k"), F.col("id").alias("v")
    )


def run_random_history(table: LineageTable, seed: int) -> list[dict]:
    """Apply randomized DML to the table and a dict model, and return the model's state after each commit."""
    spark, rng = table.spark, random.Random(seed)
    model = {
        n: (rng.choice([None, *range(8)]), rng.choice([None, *range(9)]))
        for n in range(30)
    }
    table.append(
        create_local_df(
            spark, [(n, *row) for n, row in model.items()], f"row_id bigint, {SCHEMA}"
        )
    )
    states, next_id = [dict(model)], len(model)
    for statement in [
        "update",
        "delete",
        "merge",
        "compact",
        "update",
        "insert",
        "update",
    ]:
        bound = rng.randrange(2, 7)
        if statement == "compact":
            table.compact()
            continue
        if statement == "update":
            table.update(F.col("v") > bound, {"k": F.col("v"), "v": F.col("k")})
            model = {
                n: (v, k) if v is not None and v > bound else (k, v)
                for n, (k, v) in model.items()
            }
        elif statement == "delete":
            table.delete((F.col("k") == bound) | (F.col("row_id") == next_id - 1))
            model = {
                n: row
                for n, row in model.items()
                if row[0] != bound and n != next_id - 1
            }
        elif statement == "insert":
            table.append(
                create_local_df(spark, [(9, 2), (9, 1)], SCHEMA), order_by=["v"]
            )
            model |= {next_id: (9, 1), next_id + 1: (9, 2)}
            next_id += 2
        else:
            source_rows = {1: None, 2: 20, 30: 3, 20: 2}
            clauses = [
                when_matched_delete(source("v").isNull()),
                when_matched_update({"v": F.col("v") + source("v")}),
                when_not_matched_insert({"v": source("v")}),
            ]
            table.merge(
                create_local_df(spark, source_rows.items(), SCHEMA), ["k"], clauses
            )
            unmatched_keys = sorted(set(source_rows) - {k for k, _ in model.values()})
            model = {
                n: (k, v + 20 if k == 2 and v is not None else v)
                for n, (k, v) in model.items()
            }
            model = {n: row for n, row in model.items() if row[0] != 1}
            model |= {
                next_id + n: (k, source_rows[k]) for n, k in enumerate(unmatched_keys)
            }
            next_id += len(unmatched_keys)
        states.append(dict(model))
    return states


def states_to_multiset(states: list[dict], first: int = 0):
    return to_multiset(
        (c, n, *row)
        for c, state in enumerate(states)
        for n, row in state.items()
        if c >= first
    )


def read_all_commits(read_commit, commits):
    return to_multiset(
        union_all(
            read_commit(c).select(F.lit(c).alias("c"), *ROW_COLUMNS) for c in commits
        )
    )


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory) -> dict:
    def build_history(mode: str, location: str):
        table = create(spark, location, mode)
        return table, run_random_history(table, seed=3)

    modes = (MERGE_ON_READ, COPY_ON_WRITE)
    results = run_in_parallel(
        spark,
        *(partial(build_history, m, str(tmp_path_factory.mktemp(m))) for m in modes),
    )
    return dict(zip(modes, results, strict=True))


@pytest.mark.parametrize("mode", [MERGE_ON_READ, COPY_ON_WRITE])
class TestRandomHistory:
    def test_time_travel_matches_model_at_every_commit(self, histories, mode):
        table, states = histories[mode]
        assert read_all_commits(table.read, range(len(states))) == states_to_multiset(
            states
        )

    def test_changelog_replay_reconstructs_every_commit(self, histories, mode):
        table, states = histories[mode]
        initial_df = table.read(as_of=0)
        changes_df = table.changes(after=0)
        replay_to_commit = partial(feed.state_at, initial_df, changes_df, ["k", "v"])
        assert read_all_commits(
            replay_to_commit, range(len(states))
        ) == states_to_multiset(states)

    def test_expiry_preserves_retained_commits(self, histories, mode):
        table, states = histories[mode]
        table.expire(horizon=4)
        assert read_all_commits(
            table.read, range(4, len(states))
        ) == states_to_multiset(states, first=4)
        with pytest.raises(HistoryUnavailable):
            table.read(as_of=3)


def test_selective_update_writes_only_updated_rows_and_deletion_vector(spark, home):
    table = create(spark, home)
    table.append(make_range_df(spark, 100_000, files=4))
    files_before = read_file_contents(f"{home}/{ROWS}")
    snapshot = table.update(F.col("k").between(5000, 5999), {"v": F.lit(-1)})
    assert files_before.items() <= read_file_contents(f"{home}/{ROWS}").items()
    assert (snapshot.count(ROWS), snapshot.count(MARKS), table.read().count()) == (
        101_000,
        1000,
        100_000,
    )
    (deletion_vector,) = table.files().filter(F.col("kind") == MARKS).collect()
    assert deletion_vector.file_size < 1500


def test_copy_on_write_rewrites_only_affected_files_and_drops_their_delete_marks(
    spark, home
):
    table = create(spark, home)
    table.append(make_range_df(spark, 40, files=4))
    table.delete(F.col("k").isin(0, 39))
    snapshot = table.update(F.col("k") == 1, {"v": F.lit(-1)}, mode=COPY_ON_WRITE)
    rewritten_df = table.read().filter(F.col("prior_file_id").isNotNull())
    assert to_multiset(rewritten_df, "row_id") == to_multiset(
        (n,) for n in range(1, 10)
    )
    assert (snapshot.count(MARKS), table.read().count()) == (1, 38)


def test_compaction_preserves_row_ids_and_emits_no_changes(spark, home):
    table = create(spark, home)
    table.append(make_range_df(spark, 40, files=4))
    after_delete = table.delete(F.col("k") >= 30)
    after_compaction = table.compact()
    assert (after_compaction.next_row_id, after_compaction.commit_seq) == (
        40,
        after_delete.commit_seq,
    )
    assert to_multiset(table.files(), "kind", "row_count") == to_multiset([(ROWS, 30)])
    assert table.changes(after=after_delete.commit_seq).isEmpty()


def test_expired_files_are_safe_to_delete(spark, home):
    table = create(spark, home)
    table.append(make_range_df(spark, 40, files=4))
    table.delete(F.col("k") < 12)
    table.update(F.col("k") == 25, {"v": F.lit(-1)}, mode=COPY_ON_WRITE)
    table.delete(F.col("k") == 15)
    table.expire(horizon=1)
    assert table.droppable_files().isEmpty()
    expected = read_all_commits(table.read, [2, 3]), to_multiset(table.changes(after=2))
    table.expire(horizon=2)
    expired_files = table.droppable_files().collect()
    for file in expired_files:
        Path(urlparse(file.file_name).path).unlink()
    assert len(expired_files) == 3
    assert (
        read_all_commits(table.read, [2, 3]),
        to_multiset(table.changes(after=2)),
    ) == expected
    with pytest.raises(HistoryUnavailable):
        table.changes(after=1)


def test_update_rejects_row_id_assignment(spark, home):
    with pytest.raises(ValueError, match="row_id"):
        create(spark, home).update(F.lit(True), {"row_id": F.lit(0)})


def test_changelog_is_unavailable_across_overwrite(spark, home):
    table = create(spark, home)
    table.append(make_range_df(spark, 3, files=1))
    table.overwrite(create_local_df(spark, [(7, 7)], SCHEMA))
    assert (to_multiset(table.read(), *ROW_COLUMNS), table.read(as_of=0).count()) == (
        to_multiset([(3, 7, 7)]),
        3,
    )
    with pytest.raises(HistoryUnavailable):
        table.changes(after=0)


def test_concurrent_writers_preserve_all_writes_and_assign_unique_row_ids(spark, home):
    create(spark, home).append(make_range_df(spark, 2, files=1))

    def run_writer(writer_id: int) -> None:
        table = LineageTable(spark, home)
        table.update(F.col("k") < 2, {"v": F.col("v") + 10**writer_id})
        table.append(create_local_df(spark, [(writer_id + 10, 0)] * 2, SCHEMA))

    run_in_parallel(spark, *(partial(run_writer, writer_id) for writer_id in (1, 2, 3)))
    result_df = LineageTable(spark, home).read()
    assert to_multiset(result_df, "row_id") == to_multiset((n,) for n in range(8))
    assert to_multiset(result_df, "k", "v") == to_multiset(
        [(0, 1110), (1, 1111), *[(k, 0) for k in (11, 12, 13)] * 2]
    )


def test_retry_after_commit_conflict_sees_concurrent_changes_without_rescan(
    spark, home, monkeypatch
):
    table = create(spark, home)
    table.append(make_range_df(spark, 6, files=2))
    original_publish, scans = table._publish, []

    def publish_after_concurrent_commits(*args):
        monkeypatch.setattr(table, "_publish", original_publish)
        monkeypatch.setattr(table, "live", scans.append)
        concurrent_writer = LineageTable(spark, home)
        concurrent_writer.update(F.col("k").isin(0, 5), {"k": 5 - F.col("k")})
        concurrent_writer.delete(F.col("k") == 1)
        return original_publish(*args)

    monkeypatch.setattr(table, "_publish", publish_after_concurrent_commits)
    table.update(F.col("k") < 3, {"v": F.lit(-1)})
    assert scans == []
    assert to_multiset(LineageTable(spark, home).read(), *ROW_COLUMNS) == to_multiset(
        [(0, 5, 0), (2, 2, -1), (3, 3, 3), (4, 4, 4), (5, 0, -1)]
    )


def test_assign_uses_pre_update_values_and_skips_null_conditions(spark):
    df = create_local_df(spark, [(1, 2), (None, 3), (5, 4)], SCHEMA)
    swapped_df = assign(df, {"k": F.col("v"), "v": F.col("k")}, where=F.col("k") < 3)
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (None, 3), (5, 4)])


class TestMerge:
    clauses = staticmethod(
        lambda: [
            when_matched_delete(source("v") < 0),
            when_matched_update(
                {"v": source("v")}, source("v") != 0, only_if=F.col("v") != 99
            ),
            when_not_matched_insert({"v": source("v")}, source("v") > 0),
        ]
    )

    def test_first_matching_clause_applies_and_noop_rows_do_not_conflict(self, spark):
        target_df = create_local_df(
            spark, [(1, 1), (2, 2), (2, 3), (2, 99), (3, 3), (None, 4)], SCHEMA
        )
        source_df = create_local_df(
            spark, [(1, -1), (2, 7), (2, 0), (4, 8), (4, -8), (None, 9)], SCHEMA
        )
        assert to_multiset(
            merge_into(target_df, source_df, ["k"], self.clauses())
        ) == to_multiset([(2, 7), (2, 7), (2, 99), (3, 3), (None, 4), (4, 8)])

    @pytest.mark.parametrize("rows", [[(5, -1), (5, 7)], [(5, 7), (5, -1)]])
    def test_rows_that_conflict_only_when_matched_do_not_suppress_insert(
        self, spark, rows
    ):
        target_df = create_local_df(spark, [], SCHEMA)
        source_df = create_local_df(spark, rows, SCHEMA)
        assert to_multiset(
            merge_into(target_df, source_df, ["k"], self.clauses())
        ) == to_multiset([(5, 7)])

    def test_conflicting_source_rows_raise_or_are_rejected(self, spark):
        target_df = create_local_df(spark, [(1, 1)], SCHEMA)
        source_df = create_local_df(
            spark, [(1, -1), (1, 5), (1, 0), (2, 1), (2, 1), (None, 9)], SCHEMA
        )
        with pytest.raises(MergeConflictError, match="2 keys"):
            merge_into(target_df, source_df, ["k"], self.clauses())
        merge = Merge(
            target_df, source_df, ["k"], self.clauses(), tolerate_conflicts=True
        )
        assert to_multiset(merge.result()) == to_multiset([(1, 1)])
        assert to_multiset(merge.rejected()) == to_multiset(
            [
                (1, -1, "CONFLICT"),
                (1, 5, "CONFLICT"),
                *[(2, 1, "CONFLICT")] * 2,
                (None, 9, "NULL_KEY"),
            ]
        )
