"""Tests for table mirroring, summaries read by external engines, and history expiry."""

import duckdb
import pytest

from rowtide import cli
from rowtide.operators.evolution import add_column, drop_column, rename_column
from rowtide.sources.inputs import CHANGES, ORDERS, Dataset
from rowtide.sources.literals import create_local_df
from rowtide.streaming import mirrors, replicas
from rowtide.tables.lineage import HistoryUnavailable
from rowtide.tables.retained import STREAMS, RetainedFeed
from rowtide.tables.snapshot import ROWS
from tests.lakehouses import write
from tests.support import to_multiset, get_physical_plan

CHANGE_SCHEMA = "commit_seq bigint, change_type string, id int"


def read_with_duckdb(files: list[str], columns: str) -> list[tuple]:
    paths = ["/" + uri.removeprefix("file:").lstrip("/") for uri in files]
    return duckdb.sql(
        f"SELECT {columns} FROM read_parquet({paths}, hive_partitioning = false)"
    ).fetchall()


def test_mirror_applies_row_and_schema_changes_across_restarts_and_late_files(
    spark, tmp_path
):
    feed_dir = str(tmp_path / "feed")
    schema_history = {
        1: [rename_column("a", "b"), add_column("a", "int")],
        2: [drop_column("b")],
        3: [add_column("c", "int")],
    }
    initial_df = create_local_df(spark, [(1, 10), (2, 20), (3, 30)], "id int, a int")

    def append_and_sync(columns: str, *rows: tuple):
        create_local_df(spark, rows, f"{CHANGE_SCHEMA}, {columns}").write.mode(
            "append"
        ).parquet(feed_dir)
        mirror = mirrors.mirror_table(
            initial_df,
            feed_dir,
            ["id"],
            schema_history,
            str(tmp_path / "copy"),
            str(tmp_path / "position"),
        )
        return mirror.snapshot(), to_multiset(mirror.read().drop("commit_seq"))

    first_snapshot, rows = append_and_sync(
        "b int, a int", (2, "INSERT", 1, 11, 5), (2, "DELETE", 3, 30, None)
    )
    assert (first_snapshot.columns, rows) == (
        ["id", "b", "a"],
        to_multiset([(1, 11, 5), (2, 20, None)]),
    )
    _, rows = append_and_sync("a int", (1, "INSERT", 2, 21), (1, "INSERT", 3, 31))
    assert rows == to_multiset([(1, 11, 5), (2, 21, None)])
    last_snapshot, rows = append_and_sync("a int", (3, "INSERT", 4, 6))
    assert (last_snapshot.columns, rows) == (
        ["id", "a"],
        to_multiset([(1, 5), (2, None), (4, 6)]),
    )
    assert last_snapshot.parts_of(ROWS) == first_snapshot.parts_of(ROWS)


def test_mirror_handles_column_readded_with_new_type_and_late_file_with_old_type(
    spark, tmp_path
):
    feed_dir = tmp_path / "a feed"
    schema_history = {1: [drop_column("a")], 2: [add_column("a", "string")]}
    initial_df = create_local_df(spark, [(1, 10), (2, 20)], "id int, a int")
    files = {
        "1": ("int", (1, "INSERT", 3, 30)),
        "[3]": ("string", (3, "INSERT", 1, "x")),
    }
    for batch in (files, {"late": ("int", (1, "INSERT", 4, 40))}):
        for name, (data_type, change) in batch.items():
            write(
                Dataset("changes", f"{CHANGE_SCHEMA}, a {data_type}"),
                [change],
                feed_dir / f"{name}.parquet",
            )
        mirror = mirrors.mirror_table(
            initial_df,
            str(feed_dir),
            ["id"],
            schema_history,
            str(tmp_path / "copy"),
            str(tmp_path / "at"),
        )
    assert to_multiset(mirror.read(), "id", "a") == to_multiset(
        [(1, "x"), (2, None), (3, None), (4, None)]
    )


def test_linked_table_resumes_and_is_registered_in_catalog(spark, tmp_path):
    changelog = Dataset("log", "k string, at int, n int, alive boolean, v int")
    log_dir = str(tmp_path / "log")
    table = mirrors.LinkedTable(
        "settings",
        "k string, v int",
        ["k"],
        [mirrors.Feed(changelog, log_dir, "at", "n", "alive")],
    )
    first_batch = [(None, 1, 1, True, 1), ("a", 5, 2, False, 0), ("b", 1, 3, True, 3)]
    for rows in (
        first_batch,
        [(None, 2, 4, True, 4), ("a", 5, 1, True, 5), first_batch[2]],
    ):
        create_local_df(spark, rows, changelog.schema).write.mode("append").parquet(
            log_dir
        )
        linked_tables = mirrors.link_database(
            spark, [table], str(tmp_path / "linked"), "external_db"
        )
    assert to_multiset(linked_tables["settings"].read(), "k", "v") == to_multiset(
        [(None, 4), ("b", 3)]
    )
    assert to_multiset(spark.table("external_db.settings")) == to_multiset(
        [(None, 4), ("b", 3)]
    )


def test_cli_links_single_table(spark, tmp_path):
    changes = [
        (1, "INSERT", 1, 5),
        (2, "INSERT", 1, 6),
        (2, "DELETE", 1, 5),
        (1, "INSERT", 2, 7),
        (3, "DELETE", 2, 7),
    ]
    create_local_df(spark, changes, f"{CHANGE_SCHEMA}, v int").write.parquet(
        feed_dir := str(tmp_path / "feed")
    )
    table_args = [
        "--name",
        "prices",
        "--schema",
        "id int, v int",
        "--key",
        "id",
        "--changes",
        feed_dir,
    ]
    cli.main(
        [
            "link_table",
            *table_args,
            "--output",
            str(tmp_path / "linked"),
            "--database",
            "shop",
        ]
    )
    assert to_multiset(spark.table("shop.prices")) == to_multiset([(1, 6)])
    cli.main(
        [
            "settle_link",
            "--name",
            "prices",
            "--output",
            str(tmp_path / "linked"),
            "--database",
            "shop",
        ]
    )
    assert to_multiset(spark.table("shop.prices")) == to_multiset(
        [(1, 6)]
    ) and "Join" not in get_physical_plan(spark.table("shop.prices"))


def test_streamed_summary_is_readable_by_duckdb(spark, small_dir, tmp_path):
    job_paths = (
        ORDERS.path(small_dir),
        CHANGES.path(small_dir),
        str(tmp_path / "summary"),
        str(tmp_path / "position"),
    )
    summary = replicas.maintain_region_summary(spark, *job_paths, name="live_summary")
    files = spark.table("live_summary").inputFiles()
    assert to_multiset(
        read_with_duckdb(files, "region, total_orders, total_revenue")
    ) == to_multiset(summary.read())


def test_expiry_retains_history_needed_by_remaining_streams(spark, home):
    base_df = create_local_df(spark, [(0, "a"), (1, "b")], "row_id bigint, v string")
    changes = [
        (9, 1, "INSERT", "c"),
        (9, 2, "DELETE", "c"),
        (0, 2, "INSERT", "A"),
        *[(1, 4, "DELETE", "b")] * 2,
    ]
    feed_df = create_local_df(
        spark, changes, "row_id bigint, commit_seq bigint, change_type string, v string"
    )
    streams_df = create_local_df(
        spark,
        [("old", 1), ("slow", 3), ("fast", 4)],
        "name string, consumed_commit bigint",
    )
    retained = RetainedFeed.copy_of(base_df, feed_df, streams_df, home)
    initial_parts = retained.snapshot().parts_of(ROWS)
    assert (
        to_multiset(retained.drop_streams(2))
        == to_multiset(retained.drop_streams(2))
        == to_multiset([("old", 1)])
    )
    assert retained.expire(otherwise=2).next_row_id == 10 and retained.horizon == 3
    assert to_multiset(retained.read_beside(STREAMS)) == to_multiset(
        [("slow", 3), ("fast", 4)]
    )
    assert to_multiset(retained.read()) == to_multiset(
        [(0, "A"), (1, "b")]
    ) and to_multiset(retained.changes(3)) == to_multiset(changes[-1:])
    assert (
        to_multiset(retained.state_at(4)) == to_multiset([(0, "A")])
        and initial_parts[0].path in retained.unused_folders()
    )
    with pytest.raises(HistoryUnavailable):
        retained.state_at(2)
