"""Tests for published Parquet datasets that external engines read directly by path."""

from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import functions as F

from rowtide.operators.evolution import add_column, drop_column, rename_column
from rowtide.plans.lifecycle import publish_table
from rowtide.sources.inputs import CHANGES, ORDERS
from rowtide.sources.literals import create_local_df
from rowtide.sources.storage import Folder
from rowtide.streaming import replicas
from rowtide.tables import publication as publishing
from rowtide.tables.lineage import LineageTable
from rowtide.tables.publication import Publication
from tests.support import to_multiset, read_file_contents

INITIAL_ROWS = [("jan", 1, None), ("f/b é", 2, 2), ("mar", 3, 3), (None, 4, 4)]
UPDATED_ROWS = [("jan", None, 1), ("f/b é", 2, 2), (None, 4, 4), ("007", 5, 5)]


def read_with_duckdb(path: str, columns: str = "month, a, b"):
    return to_multiset(
        duckdb.sql(
            f"SELECT {columns} FROM read_parquet('{path}/**/*.parquet')"
        ).fetchall()
    )


@pytest.fixture
def rows(spark):
    return lambda values: create_local_df(spark, values, "month string, a int, b int")


def test_publish_writes_only_changed_partitions_and_retains_replaced_files(
    spark, rows, home, tmp_path
):
    publication = Publication.of(rows([]), home, "MONTH")
    publication.publish(rows(INITIAL_ROWS), "published")
    files_before = read_file_contents(home)
    publication.publish(rows(UPDATED_ROWS), "published")
    assert (
        read_with_duckdb(home)
        == to_multiset(spark.table("published"), "month", "a", "b")
        == to_multiset(UPDATED_ROWS)
    )
    assert publication_no_by_partition(publication) == {
        "jan": 2,
        "f/b é": 1,
        None: 1,
        "007": 2,
    }
    unchanged_partitions = {
        Path(file).parent.name
        for file in files_before.keys() & read_file_contents(home).keys()
    }
    assert unchanged_partitions == {"month=f%2Fb é", "month=__HIVE_DEFAULT_PARTITION__"}
    assert set(files_before.values()) <= set(read_file_contents(str(tmp_path)).values())
    assert [
        publication.files(number).agg(F.sum("row_count")).first()[0]
        for number in (1, 2, None)
    ] == [4, 4, 4]

    all_files = read_file_contents(str(tmp_path))
    publication.publish(rows(UPDATED_ROWS[::-1]), "published")
    publication.publish(rows(INITIAL_ROWS), "published", number=2)
    assert read_file_contents(str(tmp_path)) == all_files
    publication.publish(rows([]), "published")
    assert (
        read_file_contents(home) == {}
        and publication.read().isEmpty()
        and spark.table("published").isEmpty()
    )


def test_write_or_rename_failure_preserves_previous_publication(spark, rows, home):
    publication = Publication.of(rows([]), home, "month")
    original_move = Folder.move_to
    publication.publish(rows(INITIAL_ROWS), "survivor")
    files_before = read_file_contents(home)
    with pytest.raises(Exception, match="broken"):
        publication.publish(
            rows(UPDATED_ROWS).withColumn("a", F.raise_error("broken").cast("int")),
            "survivor",
        )

    def publish_with_failing_moves(failing_calls: range) -> None:
        call_counter = count()

        def flaky_move(self, destination):
            if next(call_counter) in failing_calls:
                raise OSError("lost")
            original_move(self, destination)

        with mock.patch.object(Folder, "move_to", flaky_move), pytest.raises(OSError):
            publication.publish(rows(UPDATED_ROWS), "survivor")

    for call_index in (1, 3):
        publish_with_failing_moves(range(call_index, call_index + 1))
        assert read_file_contents(home) == files_before
    assert to_multiset(spark.table("survivor"), "month", "a", "b") == to_multiset(
        INITIAL_ROWS
    )
    publish_with_failing_moves(range(2, 99))
    assert publication.unused_folders() == []
    publication.publish(rows(UPDATED_ROWS), "survivor")
    assert read_with_duckdb(home) == to_multiset(UPDATED_ROWS)


def publication_no_by_partition(publication: Publication) -> dict:
    return dict(publication.contents().select("value", "publication_no").collect())


@pytest.fixture
def table(spark, rows, tmp_path) -> LineageTable:
    table = LineageTable.create(spark, str(tmp_path / "source"), rows([]).schema)
    table.append(rows(INITIAL_ROWS))
    return table


def test_incremental_publish_hashes_only_changed_rows(table, rows, home):
    publication = Publication.of(rows([]), home, "month")
    original_shares = publishing._shares

    def sync_and_count_hashed() -> int:
        with mock.patch.object(
            publishing, "_shares", wraps=original_shares
        ) as hash_spy:
            publication.follow(table, ["month", "a", "b"], "followed")
        assert read_with_duckdb(home) == to_multiset(table.read(), "month", "a", "b")
        return sum(call.args[0].count() for call in hash_spy.call_args_list)

    assert sync_and_count_hashed() == 4
    table.update(F.col("a") == 1, {"b": F.col("b")})
    assert sync_and_count_hashed() == 2 and set(
        publication_no_by_partition(publication).values()
    ) == {1}
    table.update(F.col("a") == 3, {"month": F.lit(None)})
    table.compact()
    assert sync_and_count_hashed() == 2 and publication_no_by_partition(
        publication
    ) == {"jan": 1, "f/b é": 1, None: 2}
    snapshot = publication.snapshot()
    assert (
        sync_and_count_hashed() == 0
        and publication.publish(table.read().select("month", "a", "b"), "followed")
        == snapshot
    )

    table.overwrite(rows(UPDATED_ROWS))
    assert sync_and_count_hashed() == 4 and publication_no_by_partition(
        publication
    ) == {"jan": 3, "f/b é": 1, None: 3, "007": 3}
    publication.publish(rows(INITIAL_ROWS), "followed")
    assert sync_and_count_hashed() == 4


def test_schema_changes_apply_to_all_files_or_roll_back(spark, table, rows, home):
    publish_table(spark, table.location, "month", home, "altered")
    files_before = read_file_contents(home)
    table.alter(rename_column("a", "c"))
    with mock.patch.object(
        Publication, "_shown", side_effect=OSError("lost")
    ), pytest.raises(OSError):
        publish_table(spark, table.location, "month", home, "altered")
    assert read_file_contents(home) == files_before and to_multiset(
        Publication.of(rows([]), home, "month").read()
    ) == to_multiset(INITIAL_ROWS)
    publish_table(spark, table.location, "month", home, "altered")
    assert read_with_duckdb(home, "month, c, b") == to_multiset(INITIAL_ROWS)

    table.alter(drop_column("b"), add_column("b", "string"))
    publish_table(spark, table.location, "month", home, "altered")
    expected = to_multiset((month, a, None) for month, a, _ in INITIAL_ROWS)
    assert (
        read_with_duckdb(home, "month, c, b")
        == to_multiset(spark.table("altered"), "month", "c", "b")
        == expected
    )
    assert ("b", "string") in spark.table("altered").dtypes


def test_numeric_partition_ranges_use_numeric_ordering(rows, home):
    values = [("x", 9, 1), ("y", 10, 2), ("z", 100, 3), ("n", -5, 4)]
    publication = Publication.of(rows([]), home, "a")
    publication.publish(rows(values), "numbered")
    assert to_multiset(publication.read()) == to_multiset(values)


def test_rejects_output_directory_with_unrelated_files(rows, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Publication.of(rows([]), str(tmp_path), "month")


def test_duckdb_reads_streamed_enriched_orders(spark, small_dir, tmp_path, home):
    paths = (
        ORDERS.path(small_dir),
        CHANGES.path(small_dir),
        str(tmp_path / "kept"),
        str(tmp_path / "position"),
    )
    table = replicas.follow_enriched(spark, *paths, publish_to=home, name="live_orders")
    assert read_with_duckdb(home, "row_id, order_month") == to_multiset(
        table.read(), "row_id", "order_month"
    )
