"""Tests for streams whose source has missing or duplicate row ids, key updates, or differently cased columns."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from rowtide.operators.evolution import add_column, rename_column
from rowtide.operators.pairing import pair_by
from rowtide.plans import admin, merge_on_read, table_streams
from rowtide.sources.inputs import DELETE_MARKS, ORDER_COLUMNS, STORED_ROWS
from rowtide.sources.literals import create_local_df
from rowtide.sources.parquet import write_parquet
from rowtide.tables.lineage import COPY_ON_WRITE, LineageTable
from rowtide.tables.table_stream import CAPTURED, TableStream
from tests.support import to_multiset, planned_scans


@pytest.fixture
def source(spark, home) -> LineageTable:
    table = LineageTable.create(spark, home, "k int, amount int")
    table.append(
        create_local_df(spark, [(1, 10), (2, 20), (4, 40)], "k int, amount int")
    )
    return table


@pytest.fixture
def target(spark, source) -> LineageTable:
    table = LineageTable.create(
        spark, f"{source.location}-copy", "K int, AMOUNT int", properties={"key": "k"}
    )
    table.append(source.read().select("k", "amount"))
    return table


def append_with_duplicate_id(source: LineageTable, *rows: tuple) -> None:
    source.append(
        create_local_df(
            source.spark,
            [(0, *row) for row in rows],
            "row_id bigint, k int, amount int",
        )
    )


def test_merge_matches_columns_case_insensitively_and_applies_key_updates(
    spark, source, target
):
    stream = TableStream.create(source, "copy")
    admin.update_rows(spark, source.location, "k = 1", ["AMOUNT = 99"])
    source.delete(F.col("k") == 4)
    source.update(F.col("k") == 2, {"K": F.lit(4)})
    source.alter(add_column("note", "string"))
    stream.merge_into(target)
    assert target.snapshot().columns == ["K", "AMOUNT", "note"]
    assert to_multiset(target.read(), "K", "AMOUNT") == to_multiset([(1, 99), (4, 20)])
    source.alter(rename_column("amount", "price"))
    source.update(F.col("k") == 1, {"price": F.lit(5)})
    stream.merge_into(target)
    assert to_multiset(target.read(), "K", "price") == to_multiset([(1, 5), (4, 20)])


def test_duplicate_row_id_reports_insert_only_mode_without_losing_updates_or_deletes(
    spark, source, target
):
    stream = TableStream.create(source, "copy")
    append_with_duplicate_id(source, (3, 30))
    source.update(F.col("k") == 1, {"amount": F.lit(11)}, mode=COPY_ON_WRITE)
    source.compact()
    source.delete(F.col("k") == 2)
    assert to_multiset(
        table_streams.show_streams(spark, source.location), "mode", "stale"
    ) == {("INSERT_ONLY", False): 1}
    pending_df = table_streams.stream_changes(spark, source.location, "copy", key=["k"])
    assert to_multiset(pending_df, "amount", "is_update") == to_multiset(
        [(10, True), (11, True), (20, False), (30, False)]
    )
    stream.merge_into(target)
    assert to_multiset(target.read(), "K", "AMOUNT") == to_multiset(
        [(1, 11), (3, 30), (4, 40)]
    )


def test_capture_retry_is_idempotent_after_offset_commit_failure(spark, source):
    stream = TableStream.create(source, "capture", at=-1)
    target_path = f"{source.location}-captured"

    def run_capture() -> LineageTable:
        return table_streams.capture_changes(
            spark, source.location, "capture", ["K"], target_path
        )

    run_capture()
    source.delete(F.col("k") < 4)
    append_with_duplicate_id(source, (1, 10), (2, 21), (3, 30), (3, 30))
    original_save = TableStream._save

    def fail_offset_commit(self, version, state):
        if state["consuming"] is None:
            raise OSError("lost")
        original_save(self, version, state)

    with mock.patch.object(TableStream, "_save", fail_offset_commit), pytest.raises(
        OSError
    ):
        run_capture()
    assert stream.offset == 0
    assert (
        to_multiset(run_capture().read(), "k", "amount")
        == to_multiset(source.read(), "k", "amount")
        and stream.offset == 2
    )
    second_run_df = table_streams.captured_changes(spark, target_path).filter(
        "run_no > 1"
    )
    expected = [
        ("DELETE", True, 20),
        ("INSERT", True, 21),
        *[("INSERT", False, 30)] * 2,
    ]
    assert to_multiset(
        second_run_df, "change_action", "is_update", "amount"
    ) == to_multiset(expected)


def test_each_capture_syncs_imported_table_and_reports_latest_stream_mode(
    spark, small_dir, home
):
    table = merge_on_read.open_merge_on_read_table(
        spark, STORED_ROWS.path(small_dir), DELETE_MARKS.path(small_dir), home
    )
    table_streams.create_stream(spark, home, "capture", at=-1)
    modes = set()
    for commit in (1, 100, None):
        target_table = table_streams.capture_changes(
            spark, home, "capture", ["order_id"], f"{home}-copy", commit
        )
        assert to_multiset(target_table.read(), *ORDER_COLUMNS) == to_multiset(
            table.read(as_of=commit), *ORDER_COLUMNS
        )
        ids, (stream_info,) = (
            to_multiset(table.read(as_of=commit), "row_id"),
            table_streams.show_streams(spark, home).collect(),
        )
        assert (stream_info.mode == "DEFAULT") == (
            (None,) not in ids and len(ids) == ids.total()
        ) and not stream_info.stale
        modes.add(stream_info.mode)
    assert modes == {"DEFAULT", "INSERT_ONLY"}


def test_capture_with_only_inserts_skips_pairing_and_target_lookup(spark, source):
    target_table = LineageTable.create(
        spark, f"{source.location}-copy", "k int, amount int"
    )
    stream = TableStream.create(source, "copy", at=-1)
    with (
        mock.patch(
            "rowtide.operators.pairing.pair_by", side_effect=AssertionError("paired")
        ),
        mock.patch(
            "rowtide.tables.lineage.join_sparse", side_effect=AssertionError("searched")
        ),
    ):
        stream.capture(target_table, ["k"])
        source.append(create_local_df(spark, [(1, 10), (1, 10)], "k int, amount int"))
        stream.capture(target_table, ["k"])
    assert to_multiset(target_table.read(), "k", "amount") == to_multiset(
        source.read(), "k", "amount"
    )


def test_change_by_value_deletes_and_inserts_requested_number_of_copies(
    unforgiving, home
):
    table = LineageTable.create(unforgiving, home, "k int, v int")
    table.append(
        create_local_df(
            unforgiving, [(1, None)] * 3 + [(2, 2), (3, 3), (4, 4)], "k int, v int"
        )
    )
    changes = [
        (1, None, -1),
        (2, 2, -5),
        (3, 3, -1),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
        (5, 5, 1),
        (6, 6, -1),
    ]
    table.change_by_value(
        create_local_df(unforgiving, changes, "k int, v int, _copies int")
    )
    assert to_multiset(table.read(), "k", "v") == to_multiset(
        [(1, None), (4, 4), (5, 5)] * 2 + [(3, 3)]
    )


def test_capture_with_valid_row_ids_skips_carryover_rows_and_writes_changes_once(
    spark, home, monkeypatch
):
    table, target_table = (
        LineageTable.create(spark, f"{home}-{name}", "k int, amount int")
        for name in ("source", "copy")
    )
    table.append(
        create_local_df(spark, [(k, k) for k in range(100)], "k int, amount int")
    )
    stream = TableStream.create(table, "copy", at=-1)
    stream.capture(target_table, ["k"])
    table.update(
        F.lit(True), {"amount": F.when(F.col("k") == 1, -1).otherwise(F.col("amount"))}
    )
    table.replace_keys(
        spark.range(2, 4).toDF("k"),
        create_local_df(spark, [(2, -2), (200, 0)], "k int, amount int"),
    )
    scratch_writes = []

    def write_spy(df, path, **options):
        metrics = write_parquet(df, path, **options)
        scratch_writes.append((set(df.columns), metrics["rows"]))
        return metrics

    monkeypatch.setattr("rowtide.sources.scratch.write_parquet", write_spy)
    stream.capture(target_table, ["k"])
    assert to_multiset(target_table.read(), "k", "amount") == to_multiset(
        table.read(), "k", "amount"
    )
    second_run_df = target_table.read_beside(CAPTURED).filter("run_no = 2")
    updates = [
        (action, True, k, sign * k)
        for k in (1, 2)
        for action, sign in (("DELETE", 1), ("INSERT", -1))
    ]
    expected = [*updates, ("DELETE", False, 3, 3), ("INSERT", False, 200, 0)]
    assert to_multiset(
        second_run_df, "change_action", "is_update", "k", "amount"
    ) == to_multiset(expected)
    assert max(count for _, count in scratch_writes) <= len(expected)
    assert not any(
        "change_action" in columns or {"row_pos", "amount"} <= columns
        for columns, _ in scratch_writes
    )


@pytest.mark.parametrize(("session", "passes"), [("spark", 2), ("unforgiving", 3)])
def test_pair_by_passes_through_null_and_duplicate_keys_without_extra_scans(
    request, home, session, passes
):
    spark = request.getfixturevalue(session)
    passthrough = [
        ((None, 1), None),
        (None, (None, 1)),
        ((2, 2), None),
        (None, (2, 3)),
        (None, (2, 3)),
        ((2, 4), (2, 5)),
    ]
    image_type = "struct<k: int, v: int>"
    write_parquet(
        spark.createDataFrame(
            [*passthrough, ((1, 6), None), (None, (1, 7))],
            f"old {image_type}, new {image_type}",
        ),
        home,
    )
    with planned_scans(spark) as scans:
        assert to_multiset(pair_by(spark.read.parquet(home), ["k"])) == to_multiset(
            [*passthrough, ((1, 6), (1, 7))]
        )
    assert sum(home in scan for scan in scans) == passes


def test_capture_with_duplicate_row_ids_scans_preimages_once_using_shared_bitmaps(
    unforgiving, home, monkeypatch
):
    table, target_table = (
        LineageTable.create(unforgiving, f"{home}-{name}", "k int, amount int")
        for name in "ab"
    )
    table.append(
        unforgiving.range(4, numPartitions=1).selectExpr(
            "id AS row_id", "int(id) AS k", "0 AS amount"
        )
    )
    (initial_part,) = table.snapshot().parts
    stream = TableStream.create(table, "copy", at=-1)
    bitmap_counts = []
    stream.capture(target_table, ["k"])
    table.delete(F.col("k") == 1)
    table.delete(F.col("k") == 2)
    append_with_duplicate_id(table, (1, 5), (None, 6))

    def write_spy(df, path, **options):
        metrics = write_parquet(df, path, **options)
        if "_bits" in df.columns:
            bitmap_counts.append(metrics["rows"])
        return metrics

    monkeypatch.setattr("rowtide.sources.scratch.write_parquet", write_spy)
    with planned_scans(unforgiving) as scans, mock.patch.object(
        table, "read", wraps=table.read
    ) as read_spy:
        stream.capture(target_table, ["k"])
    second_run_rows = to_multiset(
        target_table.read_beside(CAPTURED).filter("run_no = 2"),
        "is_update",
        "k",
        "amount",
    )
    assert second_run_rows == to_multiset(
        [(True, 1, 0), (True, 1, 5), (False, 2, 0), (False, None, 6)]
    )
    preimage_scan_count = sum(
        initial_part.path in scan and "LessThanOrEqual(commit_seq,0)" in scan
        for scan in scans
    )
    assert (preimage_scan_count, bitmap_counts, read_spy.call_count) == (1, [1], 1)
