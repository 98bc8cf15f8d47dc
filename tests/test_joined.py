"""Tests for incrementally maintained joins, checked against a full Spark join of the current source rows."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from rowtide import cli
from rowtide.operators import skew
from rowtide.operators.evolution import add_column, rename_column
from rowtide.plans import admin
from rowtide.sources.literals import create_local_df
from rowtide.streaming.commits import refresh_on_commit
from rowtide.tables import tally
from rowtide.tables.joined import Join, JoinedTable
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import ROWS
from tests.support import to_multiset, planned_scans

TOTALS = Join(["k"], ["k", "a"], count="n", sums={"total": "b"})
QUERIES = {
    "totals": (
        TOTALS,
        "l.row_id, l.k, a, count(r.k), sum(b) FROM {l} l LEFT JOIN {r} r ON l.k = r.k GROUP BY ALL",
    ),
    "left": (
        Join(["k"], ["k", "a"], ["b"]),
        "l.row_id, l.k, a, b FROM {l} l LEFT JOIN {r} r ON l.k = r.k",
    ),
    "inner": (
        Join(["k"], ["k", "a"], ["b"], how="inner"),
        "l.row_id, l.k, a, b FROM {l} l JOIN {r} r ON l.k = r.k",
    ),
}


def insert(table: LineageTable, rng: random.Random, count: int) -> None:
    rows = [
        (rng.choice([None, 0, 0, 0, *range(1, 7)]), rng.choice([None, 0, 1, -1, 2]))
        for _ in range(count)
    ]
    table.append(
        create_local_df(table.spark, rows, "k int, v int").toDF(
            *table.snapshot().columns
        )
    )


def sources(spark, home) -> tuple[LineageTable, LineageTable]:
    left, right = (
        LineageTable.create(spark, f"{home}-{name}", f"k int, {name} int")
        for name in "ab"
    )
    insert(left, random.Random(1), 25)
    insert(right, random.Random(2), 12)
    return left, right


@pytest.mark.parametrize(
    ("kind", "session"), [("totals", "spark"), ("left", "unforgiving")]
)
def test_incremental_refresh_matches_full_recompute(
    request, home, monkeypatch, kind, session
):
    monkeypatch.setattr(tally, "PARTS_BEFORE_FOLDING", 3)
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    left, right = sources(spark, home)
    joined = JoinedTable(left, right, home, QUERIES[kind][0])
    modes = []
    for tables_to_modify in ([], [right], [left], [left, right]):
        for table in tables_to_modify:
            insert(table, rng, 5)
            table.update(F.col("row_id") % 4 == rng.randrange(4), {"k": F.col("k") + 1})
            table.delete(F.col("row_id") % 5 == rng.randrange(5))
        modes.append(joined.refresh())
        for join, sql in (
            QUERIES[name]
            for name in ([kind] if kind == "totals" else ["left", "inner"])
        ):
            actual_df = JoinedTable(left, right, home, join).read().drop("last_refresh")
            assert to_multiset(actual_df) == to_multiset(
                spark.sql(f"SELECT {sql}", l=left.read(), r=right.read())
            )
    assert [*modes, joined.refresh()] == ["INITIAL", *["INCREMENTAL"] * 3, "NO_CHANGES"]
    assert admin.refresh_history(spark, home).tail(1)[0].reached == {
        "left": 6,
        "right": 6,
    }


def test_failed_refresh_commits_nothing_and_commit_stream_recovers_incrementally(
    spark, home
):
    left, right = sources(spark, home)
    joined = JoinedTable(left, right, home, TOTALS)
    joined.refresh()
    snapshot_before = joined.table.snapshot()
    right.append(create_local_df(spark, [(0, 100)], "k int, b int"))
    with mock.patch.object(
        joined.table, "_publish", side_effect=OSError("lost")
    ), pytest.raises(OSError):
        joined.refresh()
    assert joined.table.snapshot() == snapshot_before
    with mock.patch.object(
        JoinedTable, "_build", side_effect=AssertionError("built again")
    ):
        refresh_on_commit([joined], f"{home}-position")
    assert {row.k for row in joined.read().filter("last_refresh = 1").collect()} == {0}


def test_overwritten_or_altered_source_forces_full_refresh_and_governed_source_is_rejected(
    spark, home
):
    left, right = sources(spark, home)
    right.alter(rename_column("k", "owner"))
    table_args = ["--left", left.location, "--right", right.location, "--output", home]
    argv = [
        "refresh_join",
        *table_args,
        "--on",
        "K=owner",
        "--count",
        "n",
        "--sums",
        "total=b",
    ]
    cli.main(argv)
    right.overwrite(create_local_df(spark, [(0, 7)], "owner int, b int"))
    cli.main(argv)
    left.alter(add_column("note", "string"))
    cli.main(argv)
    assert [row.mode for row in admin.refresh_history(spark, home).collect()] == [
        "INITIAL",
        "FULL",
        "FULL",
    ]
    assert set(to_multiset(admin.read_table(spark, home), "n", "total", "note")) == {
        (0, None, None),
        (1, 7, None),
    }
    admin.bind_policy(spark, right.location, "none", "b", "false")
    with pytest.raises(PermissionError):
        cli.main(argv)


def recompute_join(left: LineageTable, right: LineageTable):
    return to_multiset(
        left.spark.sql(f"SELECT {QUERIES['totals'][1]}", l=left.read(), r=right.read())
    )


def test_refresh_scans_stored_rows_once_per_side_without_sampling_row_ids(
    unforgiving, home, monkeypatch
):
    left, right = (
        LineageTable.create(unforgiving, f"{home}-{name}", f"k int, {name} int")
        for name in "ab"
    )
    left.append(
        create_local_df(
            unforgiving,
            [(None, 0), (1, 1), (1, 2), (2, 3), (3, 4), (4, 5)],
            "k int, a int",
        )
    )
    right.append(
        create_local_df(
            unforgiving, [(None, 9), (1, 5), (2, 7), (4, 8)], "k int, b int"
        )
    )
    joined = JoinedTable(left, right, home, TOTALS)
    joined.refresh()
    (initial_part,) = joined.table.snapshot().parts_of(ROWS)
    left.update(F.col("a") == 2, {"k": F.lit(3)})
    right.delete(F.col("k") == 2)
    right.append(
        create_local_df(
            unforgiving, [(None, 9), (1, 5), (1, 5), (3, None)], "k int, b int"
        )
    )
    monkeypatch.setattr(skew, "MIN_SKEWED_BYTES", 1)
    with planned_scans(unforgiving) as scans:
        joined.refresh()
    expected = [
        (None, 0, 0, None, 0),
        (1, 1, 3, 15, 1),
        (3, 2, 1, None, 1),
        (2, 3, 0, None, 1),
        (3, 4, 1, None, 1),
    ]
    assert to_multiset(joined.read().drop("row_id")) == to_multiset(
        [*expected, (4, 5, 1, 8, 0)]
    )
    assert joined.table.snapshot().stream_mode == "DEFAULT"
    assert sum(initial_part.path in scan and "row_id" in scan for scan in scans) == 2


def test_refresh_handles_rows_moved_by_concurrent_compaction(spark, home):
    left, right = sources(spark, home)
    joined = JoinedTable(left, right, home, TOTALS)
    joined.refresh()
    right.append(create_local_df(spark, [(0, 100)], "k int, b int"))
    original_replace_keys = joined.table.replace_keys

    def compact_then_replace_keys(*args, **kwargs):
        joined.table.compact()
        return original_replace_keys(*args, **kwargs)

    with mock.patch.object(joined.table, "replace_keys", compact_then_replace_keys):
        assert joined.refresh() == "INCREMENTAL"
    assert to_multiset(joined.read().drop("last_refresh")) == recompute_join(
        left, right
    )


def test_duplicate_left_row_id_forces_full_refresh_and_insert_only_stream_mode(
    spark, home
):
    left, right = sources(spark, home)
    joined = JoinedTable(left, right, home, TOTALS)
    joined.refresh()
    left.append(create_local_df(spark, [(0, 0, 77)], "row_id bigint, k int, a int"))
    assert (joined.refresh(), joined.table.snapshot().stream_mode) == (
        "FULL",
        "INSERT_ONLY",
    )
    assert to_multiset(joined.read().drop("last_refresh")) == recompute_join(
        left, right
    )
