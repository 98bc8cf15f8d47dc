"""Tests that null or duplicate row ids never cause row loss, and that deletes write only row positions."""

import pytest
from pyspark.sql import functions as F

from rowtide.plans import merge_on_read, table_streams
from rowtide.sources.inputs import DELETE_MARKS, STORED_ROWS
from rowtide.sources.literals import create_local_df
from rowtide.tables.derived import DerivedTable
from rowtide.tables.lineage import LineageTable
from tests.support import to_multiset, read_file_contents

SCHEMA_WITH_IDS = "row_id bigint, k int"


def test_null_row_ids_are_assigned_above_max_supplied_id(spark, home):
    table = LineageTable.create(spark, home, "k int")
    table.append(
        create_local_df(
            spark, [(None, 3), (7, 0), (None, 1), (None, 2)], SCHEMA_WITH_IDS
        ),
        order_by=["k"],
    )
    assert to_multiset(
        table_streams.table_changes(spark, home, -1), "row_id", "k"
    ) == to_multiset([(7, 0), (8, 1), (9, 2), (10, 3)])
    assert table.snapshot().stream_mode == "DEFAULT"


@pytest.mark.parametrize(
    "brought",
    [[(5, 1), (5, 2)], [(0, 1), (6, 2)]],
    ids=["among themselves", "with a live row"],
)
def test_duplicate_row_ids_force_insert_only_mode_until_overwrite(spark, home, brought):
    table = LineageTable.create(spark, home, "k int")
    table.append(create_local_df(spark, [(0,)], "k int"))
    assert (
        table.append(create_local_df(spark, brought, SCHEMA_WITH_IDS)).stream_mode
        == "INSERT_ONLY"
    )
    assert to_multiset(
        table_streams.table_changes(spark, home, 0), "row_id", "k"
    ) == to_multiset(brought)
    with pytest.raises(ValueError, match="sound"):
        table.restore(0)
    assert (
        table.overwrite(create_local_df(spark, [(0, 1)], SCHEMA_WITH_IDS)).stream_mode
        == "DEFAULT"
    )


def test_imported_table_with_invalid_row_ids_reports_insert_only_and_rejects_restore(
    spark, sample_dir, home
):
    table = merge_on_read.open_merge_on_read_table(
        spark, STORED_ROWS.path(sample_dir), DELETE_MARKS.path(sample_dir), home
    )
    initial_snapshot = table.snapshot()
    initial_count = table.read().count()
    assert initial_snapshot.stream_mode == "INSERT_ONLY"
    table.delete(F.col("region") == "EU")
    assert (
        table.changes(initial_snapshot.commit_seq).count()
        == initial_count - table.read().count()
        > 0
    )
    with pytest.raises(ValueError, match="sound"):
        table.restore(initial_snapshot.commit_seq)


def test_derived_table_with_duplicate_row_ids_reports_all_inserts(
    spark, home, tmp_path
):
    source = LineageTable.create(spark, home, "k int")
    explode_expr = F.explode(F.lit([1, 2, 3]))
    derived = DerivedTable(
        source, str(tmp_path / "repeated"), lambda df: df.withColumn("n", explode_expr)
    )
    derived.refresh()
    source.append(create_local_df(spark, [(4,)], "k int"))
    derived.refresh()
    changes_df = table_streams.table_changes(spark, derived.table.location, 0)
    assert to_multiset(changes_df, "row_id", "n") == to_multiset(
        [(0, 1), (0, 2), (0, 3)]
    )


def test_delete_writes_only_positions_and_preimages_survive_compaction(spark, home):
    table = LineageTable.create(spark, home, "k int, v string")
    table.append(
        create_local_df(spark, [(1, "a"), (2, "b"), (3, "c")], "k int, v string"),
        order_by=["k"],
    )
    files_before = read_file_contents(home)
    table.delete(F.col("k") == 1)
    new_files = [
        path
        for path in read_file_contents(home).keys() - files_before.keys()
        if path.endswith(".parquet")
    ]
    assert [spark.read.parquet(path).columns for path in new_files] == [
        ["file_id", "row_pos", "commit_seq"]
    ]
    table.compact()
    table.delete(F.col("k") == 3)
    assert to_multiset(table.changes(after=0)) == to_multiset(
        [(0, 1, "DELETE", 1, "a"), (2, 2, "DELETE", 3, "c")]
    )
