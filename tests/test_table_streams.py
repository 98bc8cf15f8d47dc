"""Tests for named table streams: reads, consumption, replacement, staleness, and table restores."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rowtide.operators.evolution import (
    RUN_TIME_EXPR,
    add_column,
    drop_column,
    rename_column,
)
from rowtide.plans import admin, table_streams
from rowtide.sources.literals import create_local_df
from rowtide.tables.lineage import HistoryUnavailable, LineageTable
from rowtide.tables.snapshot import QUARANTINE
from rowtide.tables.table_stream import TableStream
from tests.support import to_multiset

SCHEMA = "k int, v string"
MONDAY, TUESDAY = (datetime(2026, 2, day, tzinfo=UTC) for day in (2, 3))


def insert(table: LineageTable, *rows: tuple) -> None:
    table.append(create_local_df(table.spark, rows, SCHEMA), order_by=["k"])


@pytest.fixture
def source(spark, home) -> LineageTable:
    return LineageTable.create(spark, home, SCHEMA)


@pytest.fixture
def target(spark, home) -> LineageTable:
    schema = f"{SCHEMA}, stamp timestamp, origin string"
    defaults = {"stamp": RUN_TIME_EXPR, "origin": "'feed'"}
    return LineageTable.create(
        spark, f"{home}-copy", schema, defaults=defaults, properties={"key": "k"}
    )


def test_stream_starts_at_latest_commit_and_advances_only_when_consumed(source, target):
    insert(source, (1, "before"))
    stream = TableStream.create(source, "copy")
    insert(source, (2, "a"), (3, "b"), (4, "c"), (None, "keyless"))
    assert stream.read().count() == stream.read().count() == 4
    assert stream.merge_into(target, run_time=MONDAY) == 1
    assert stream.read().isEmpty()

    source.update(F.col("k") == 2, {"v": F.lit(None)})
    source.delete(F.col("k") == 3)
    stream.merge_into(target, run_time=TUESDAY)
    stream.merge_into(target)
    target_df = target.read().select("k", "v", F.dayofmonth("stamp"), "origin")
    assert to_multiset(target_df) == to_multiset(
        [(2, None, 3, "feed"), (4, "c", 2, "feed")]
    )
    assert to_multiset(target.read_beside(QUARANTINE), "v", "reason") == to_multiset(
        [("keyless", "NULL_KEY")]
    )


def test_retry_after_post_merge_failure_is_idempotent(source, target, monkeypatch):
    stream = TableStream.create(source, "copy")
    insert(source, (None, "keyless"), (1, "a"))
    original_merge = target.merge

    def merge_and_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise OSError("lost before the offset was saved")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(target, "merge", merge_and_fail)
        stream.merge_into(target)
    assert stream.offset == -1
    assert stream.merge_into(target) == 0
    assert (target.read().count(), target.read_beside(QUARANTINE).count()) == (1, 1)


def test_same_named_streams_on_different_tables_merge_into_one_target(
    spark, home, source, target
):
    for key, table in enumerate(
        [source, LineageTable.create(spark, f"{home}-other", SCHEMA)]
    ):
        stream = TableStream.create(table, "copy")
        insert(table, (key, "a"))
        stream.merge_into(target)
    assert to_multiset(target.read(), "k") == to_multiset([(0,), (1,)])


def test_consuming_governed_table_requires_role(spark, home, source, target):
    admin.bind_policy(spark, home, "hide", "v", "{role} = 'boss'", mask_with="'***'")
    table_streams.create_stream(spark, home, "copy")
    insert(source, (1, "a"))
    with pytest.raises(PermissionError):
        table_streams.consume_stream(spark, home, "copy", target.location)
    assert to_multiset(
        table_streams.stream_changes(spark, home, "copy", "boss"), "v"
    ) == to_multiset([("a",)])
    table_streams.consume_stream(spark, home, "copy", target.location, role="clerk")
    assert to_multiset(target.read(), "k", "v") == to_multiset([(1, "***")])


def test_expiry_retains_unconsumed_commits_and_overwrite_makes_stream_stale(
    spark, home, source
):
    insert(source, (1, "a"), (2, "b"))
    stream = TableStream.create(source, "slow")
    source.update(F.col("k") == 1, {"v": F.lit("c")})
    source.delete(F.col("k") == 2)
    admin.expire_versions(spark, home, retain_from=2)
    assert to_multiset(table_streams.show_streams(spark, home)) == to_multiset(
        [("slow", "DEFAULT", 0, False, 2, 1, 2)]
    )
    assert stream.read().count() == 3

    source.overwrite(create_local_df(spark, [(5, "e")], SCHEMA))
    assert to_multiset(
        table_streams.show_streams(spark, home), "stale", "pending_commits"
    ) == to_multiset([(True, 3)])
    with pytest.raises(HistoryUnavailable):
        stream.read()
    assert TableStream.create(source, "slow").is_stale()
    assert TableStream.create(source, "slow", or_replace=True).read().isEmpty()


def test_rejects_invalid_name_unknown_stream_and_target_without_key(source):
    with pytest.raises(ValueError, match="name"):
        TableStream(source, "../elsewhere")
    with pytest.raises(FileNotFoundError):
        TableStream(source, "unknown").read()
    with pytest.raises(ValueError, match="key"):
        TableStream.create(source, "copy").merge_into(source)


def test_restore_reverts_net_changes_without_resetting_next_row_id(source):
    insert(source, (1, "a"), (2, None), (3, "c"))
    initial_rows = to_multiset(source.read(), "row_id", "k", "v")
    loaded_at = datetime.now(UTC)
    stream = TableStream.create(source, "watch")
    insert(source, (4, "d"))
    source.update(F.col("k") == 1, {"v": F.lit(None)})
    source.delete(F.col("k") == 2)

    restored_snapshot = source.restore(source.commit_at(loaded_at))
    assert to_multiset(source.read(), "row_id", "k", "v") == initial_rows
    assert to_multiset(source.read().filter("k = 3"), "commit_seq") == to_multiset(
        [(0,)]
    )
    assert (restored_snapshot.commit_seq, restored_snapshot.next_row_id) == (4, 4)
    assert stream.read().isEmpty()
    with pytest.raises(HistoryUnavailable):
        source.commit_at(MONDAY.replace(year=2000))


def test_schema_changes_propagate_to_target_with_next_data_change(
    spark, source, target
):
    stream = TableStream.create(source, "copy")
    insert(source, (1, "a"), (2, "b"), (3, "c"))
    stream.merge_into(target)
    source.alter(
        rename_column("v", "w"), rename_column("k", "id"), add_column("v", "int")
    )
    stream.merge_into(target)
    assert target.snapshot().columns == ["k", "v", "stamp", "origin"]
    source.update(F.col("id") == 1, {"w": F.lit("A"), "v": F.lit(7)})
    source.delete(F.col("id") == 3)
    stream.merge_into(target)
    assert to_multiset(target.read(), "id", "w", "v") == to_multiset(
        [(1, "A", 7), (2, "b", None)]
    )
    source.alter(drop_column("w"))
    source.update(F.col("id") == 2, {"v": F.lit(8)})
    stream.merge_into(target)
    assert (
        to_multiset(target.read(), "id", "v") == to_multiset([(1, 7), (2, 8)])
        and "w" not in target.snapshot().columns
    )

    source.alter(drop_column("id"))
    offset = source.delete(F.lit(True)).commit_seq - 1
    with pytest.raises(ValueError, match="keyed by"):
        stream.merge_into(target)
    assert stream.offset == offset


def test_dropping_streams_and_tables_is_idempotent_and_allows_name_reuse(
    spark, home, source
):
    stream = TableStream.create(source, "abandoned")
    insert(source, (1, "a"))
    for _ in range(2):
        table_streams.drop_stream(spark, home, "abandoned")
    assert not stream.exists() and TableStream.all_on(source) == []
    assert TableStream.create(source, "abandoned").offset == 0
    for location in (home, home, f"{home}-never"):
        admin.drop_table(spark, location)
    with pytest.raises(FileNotFoundError):
        LineageTable.open(spark, home)
    recreated_table = LineageTable.create(spark, home, "other int")
    assert (
        recreated_table.read().isEmpty()
        and not stream.exists()
        and len(recreated_table.unused_folders()) == 1
    )


def test_merge_matches_columns_case_insensitively_and_rejects_unused_columns(
    spark, home, source
):
    insert(source, (1, "a"), (3, "c"))
    admin.merge_rows(
        spark,
        home,
        "VALUES (1, 'A', 0), (2, 'B', 0), (3, '', 1) AS s(K, V, gone)",
        ["k"],
        "GONE = 1",
    )
    assert to_multiset(source.read(), "k", "v") == to_multiset([(1, "A"), (2, "B")])
    with pytest.raises(ValueError, match="vv"):
        admin.merge_rows(spark, home, "VALUES (1, 'x') AS s(k, vv)", ["k"])


def test_role_name_column_is_treated_as_regular_data(spark, home):
    table = LineageTable.create(spark, home, "k int, role_name string")
    table.append(
        create_local_df(spark, [(1, "cook"), (2, "X")], "k int, role_name string")
    )
    admin.bind_policy(spark, home, "hide", "k", "{role} = 'cook'", mask_with="-1")
    assert to_multiset(admin.read_table(spark, home, "X")) == to_multiset(
        [(-1, "cook"), (-1, "X")]
    )
    assert to_multiset(
        table_streams.table_changes(spark, home, -1, "cook"), "k", "role_name"
    ) == to_multiset([(1, "cook"), (2, "X")])


def test_classified_column_stays_masked_after_rename_and_reused_name_inherits_no_rules(
    spark, home, source
):
    # The email addresses are synthetic.
    insert(source, (1, "a@example.org"), (2, "b@example.org"), (3, None))
    admin.classify_table(spark, home)
    source.alter(rename_column("v", "contact"), add_column("v", "string"))
    assert to_multiset(admin.read_table(spark, home), "contact", "v") == {
        ("***", None): 3
    }
    assert to_multiset(
        admin.read_table(spark, home, "PRIVACY_OFFICER").filter("k = 1"), "contact"
    ) == {("a@example.org",): 1}
    rules_df = admin.classify_table(spark, home).select(
        "rule_kind", "column_name", "tag_value"
    )
    assert to_multiset(rules_df) == to_multiset(
        [("MASK", "contact", None), ("TAG", "contact", "v")]
    )
