"""Tests for the base Table: declared schemas, atomic commits and schema evolution."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rowtide.operators.evolution import (
    RUN_TIME_EXPR,
    InvalidSchemaChangeError,
    add_column,
    drop_column,
    rename_column,
)
from rowtide.session import run_in_parallel
from rowtide.sources.literals import create_local_df
from rowtide.sources.scratch import materialize
from rowtide.tables.change_stream import ChangeStream
from rowtide.tables.journal import Journal
from rowtide.tables.snapshot import OWNER, ROWS, Step
from rowtide.tables.table import Table
from tests.support import to_multiset, read_file_contents

SCHEMA = "id bigint, name string"


def rows(spark, *values):
    return create_local_df(spark, values, SCHEMA)


def test_new_table_is_empty_with_declared_schema(spark, home):
    table = Table.create(
        spark, home, "id int, price decimal(10,2)", properties={"purpose": "test"}
    )
    assert table.read().dtypes == [("id", "int"), ("price", "decimal(10,2)")]
    assert table.read().isEmpty()
    assert Table(spark, home).snapshot().properties == {"purpose": "test"}


def test_append_resolves_columns_by_name_or_position_and_applies_defaults(spark, home):
    defaults = {"name": "'unnamed'", "at": RUN_TIME_EXPR}
    table = Table.create(
        spark, home, "price decimal(10,2), name string, at timestamp", defaults=defaults
    )
    past_time = datetime(2020, 1, 1, tzinfo=UTC)
    table.append(create_local_df(spark, [(1,)], "price int"), run_time=past_time)
    table.append(create_local_df(spark, [(None, 2.5)], "name string, price double"))
    table.append(
        create_local_df(
            spark, [("3", "c", past_time)], "a string, b string, c timestamp"
        ),
        by_position=True,
    )
    assert to_multiset(
        table.read().select("price", "name", F.col("at") > past_time)
    ) == to_multiset(
        [
            (Decimal(1), "unnamed", False),
            (Decimal("2.5"), None, True),
            (Decimal(3), "c", False),
        ]
    )
    with pytest.raises(ValueError, match="no columns"):
        table.append(rows(spark, (1, "a")))


def test_idempotent_step_is_applied_once(spark, home):
    table = Table.create(spark, home, SCHEMA)
    for position, name in [(1, "first"), (1, "again"), (0, "older"), (2, "next")]:
        table.append(rows(spark, (position, name)), step=Step("job", position))
    assert to_multiset(table.read(), "name") == to_multiset([("first",), ("next",)])


def test_failed_write_leaves_table_unchanged(spark, home):
    table = Table.create(spark, home, SCHEMA)
    table.append(rows(spark, (1, "kept")))
    failing_col = F.when(F.col("id") == 7, F.raise_error("broken")).cast("string")
    failing_df = spark.range(8).withColumn("name", failing_col)
    with pytest.raises(Exception, match="broken"):
        table.overwrite(failing_df)
    with pytest.raises(Exception, match="broken"):
        table.append(
            rows(spark, (2, "lost with its quarantine")),
            beside={"quarantine": failing_df},
        )
    assert to_multiset(table.read()) == to_multiset([(1, "kept")])


def test_table_can_be_overwritten_from_itself_and_replaced(spark, home):
    table = Table.create(spark, home, SCHEMA)
    table.append(rows(spark, (1, "a")))
    files_before = read_file_contents(home)
    table.overwrite(table.read().withColumn("id", F.col("id") + 1))
    assert to_multiset(Table.create(spark, home, SCHEMA).read()) == to_multiset(
        [(2, "a")]
    )
    replaced_table = Table.create(spark, home, "other string", or_replace=True)
    assert (replaced_table.read().columns, replaced_table.read().count()) == (
        ["other"],
        0,
    )
    assert files_before.items() <= read_file_contents(home).items()


def test_unused_folders_are_listed_but_not_deleted(spark, home):
    table = Table.create(spark, home, SCHEMA)
    first_part, _ = (table.overwrite(rows(spark, (n, "a"))).parts[0] for n in range(2))
    assert (table.unused_folders(), table.unused_folders(records=2)) == (
        [first_part.path],
        [],
    )
    assert read_file_contents(first_part.path)


def test_commit_cleans_up_only_its_own_scratch_tables(spark, home):
    existing_df = materialize(spark.range(1))
    scratch_files = []

    def create_scratch_tables(snapshot):
        scratch_files.extend(
            run_in_parallel(
                spark, *[lambda: materialize(existing_df).inputFiles()[0]] * 2
            )
        )
        return snapshot

    Table.create(spark, home, SCHEMA).commit(create_scratch_tables)
    assert [Path(urlparse(file).path).exists() for file in scratch_files] == [
        False,
        False,
    ]
    assert existing_df.count() == 1


def test_create_rejects_table_owned_by_another_job_and_non_empty_directory(
    spark, home, tmp_path
):
    Table.create(spark, home, SCHEMA, properties={OWNER: "one job"})
    with pytest.raises(PermissionError, match="one job"):
        Table.create(spark, home, SCHEMA, or_replace=True)
    (tmp_path / "notes.txt").write_text("someone's")
    with pytest.raises(FileExistsError):
        Table.create(spark, str(tmp_path), SCHEMA)


def test_schema_changes_do_not_rewrite_files_or_restore_dropped_data(spark, home):
    table = Table.create(spark, home, "id bigint, a string, b string")
    table.append(
        create_local_df(spark, [(1, "old a", "old b")], "id bigint, a string, b string")
    )
    files_before = read_file_contents(f"{home}/{ROWS}")
    table.alter(drop_column("a"), rename_column("b", "a"), add_column("b", "int"))
    assert read_file_contents(f"{home}/{ROWS}") == files_before
    table.append(
        create_local_df(spark, [(2, "new a", 5)], "id bigint, a string, b int")
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "old b", None), (2, "new a", 5)]
    )
    assert to_multiset(table.read().filter(F.col("b").isNull()), "id") == to_multiset(
        [(1,)]
    )
    with pytest.raises(InvalidSchemaChangeError):
        table.alter(rename_column("a", "b"))
    with pytest.raises(ValueError, match="only in case"):
        table.alter(rename_column("a", "B"))


def test_file_listing_reports_actual_sizes_and_row_counts(spark, home):
    table = Table.create(spark, home, SCHEMA)
    table.append(spark.range(10, numPartitions=2), beside={"quarantine": rows(spark)})
    files = table.files().collect()
    row_counts = sorted((file.kind, file.row_count) for file in files)
    assert row_counts == [("quarantine", 0), (ROWS, 5), (ROWS, 5)]
    for file in files:
        assert (
            Path(file.file_name.removeprefix("file:")).stat().st_size == file.file_size
        )


def test_register_replaces_external_table_but_rejects_managed_table(spark, home):
    table = Table.create(spark, home, SCHEMA, properties={"note": "it's a \\ test"})
    for name in ("first", "second"):
        table.overwrite(rows(spark, (1, name)))
        table.register("published")
        assert to_multiset(spark.newSession().table("published")) == to_multiset(
            [(1, name)]
        )
    assert ("note", "it's a \\ test") in to_multiset(
        spark.sql("SHOW TBLPROPERTIES published")
    )
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="MANAGED"):
        table.register("managed")


def test_exactly_one_concurrent_writer_commits_each_version(spark, home):
    with ThreadPoolExecutor(8) as pool:
        for version in range(5):
            succeeded = list(
                pool.map(
                    lambda writer_id, v=version: Journal(spark, home).append(
                        v, {"by": writer_id}
                    ),
                    range(8),
                )
            )
            assert sum(succeeded) == 1
            assert Journal(spark, home).read(version) == {"by": succeeded.index(True)}
            assert Journal(spark, home).latest_version() == version


def test_conflicting_commit_retries_on_latest_snapshot(spark, home):
    table = Table.create(spark, home, SCHEMA)

    def update_with_concurrent_append(snapshot):
        Table(spark, home).append(rows(spark, (1, "winner")), step=Step("once"))
        return replace(snapshot, properties={"saw_rows": str(snapshot.count(ROWS))})

    assert table.commit(update_with_concurrent_append).properties == {"saw_rows": "1"}
    assert to_multiset(table.read()) == to_multiset([(1, "winner")])


def test_stream_advances_offset_only_on_success_and_retries_same_range(spark, home):
    attempted_ranges = []

    def deliver(after, until, step):
        attempted_ranges.append((after, until))
        if len(attempted_ranges) == 1:
            raise OSError("target unreachable")

    with pytest.raises(OSError):
        ChangeStream(spark, home, "orders").register(start=3).consume(10, deliver)
    stream = ChangeStream(spark, home, "orders").register()
    assert stream.offset == 3
    assert stream.consume(15, deliver) == stream.consume(15, deliver) == 15
    assert attempted_ranges == [(3, 10), (3, 10), (10, 15)]
    assert not ChangeStream(spark, home, "other").exists()
