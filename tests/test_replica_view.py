"""Tests for the SQL view of a bucketed replica."""

import random

import pytest
from pyspark.sql import functions as F

from rowtide.operators import skew
from rowtide.operators.evolution import rename_column
from rowtide.sources.literals import create_local_df
from rowtide.tables.replica import BUCKETED, Replica
from rowtide.tables.replica_view import register_view
from rowtide.tables.snapshot import ROWS
from tests.support import to_multiset


@pytest.fixture
def static(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def find_file_scans(plan, shuffled: bool = False) -> list[tuple[str, bool]]:
    """Return each file scan in a physical plan and whether its output is shuffled downstream."""
    if plan.nodeName().startswith("Scan"):
        return [(plan.toString(), shuffled)]
    children = map(plan.children().apply, range(plan.children().size()))
    return [
        scan
        for child in children
        for scan in find_file_scans(child, shuffled or plan.nodeName() == "Exchange")
    ]


def test_view_returns_current_rows_without_shuffling_base_files(
    static, home, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_SKEWED_BYTES", 0)
    rng = random.Random(1)
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id") % 5000)
    initial_df = static.range(60_000).select(
        skewed_key.alias("k"), F.col("id").alias("v")
    )
    replica = Replica.seeded(
        static, home, initial_df, ["k"], "test", {BUCKETED: "true"}
    )
    row_counts = [row.row_count for row in replica.files().collect()]
    assert replica.snapshot().parts_of(ROWS)[0].stats["hot_keys"] and max(
        row_counts
    ) < 0.45 * sum(row_counts)

    def apply_and_check_view(*keys: int | None) -> None:
        versions = [
            (k, rng.randrange(99), rng.randrange(1, 10**6), rng.random() < 0.7)
            for k in keys
        ]
        changes_df = create_local_df(
            static, versions, "k bigint, v bigint, commit_seq bigint, present boolean"
        )
        replica.apply(changes_df.withColumnRenamed("k", replica.snapshot().key[0]))
        register_view(replica, "default", "mirrored")
        assert to_multiset(static.table("mirrored")) == to_multiset(
            replica.read().drop("commit_seq")
        )

    apply_and_check_view(*range(40))
    replica.settle()
    replica.alter(rename_column("k", "key"))
    static.conf.set("spark.sql.shuffle.partitions", "9")
    apply_and_check_view(None, *range(20, 60))
    apply_and_check_view(*range(30, 70), -1)
    scans = find_file_scans(
        static.table("mirrored").filter("v = 5")._jdf.queryExecution().executedPlan()
    )
    base_scans = [
        (scan, shuffled) for scan, shuffled in scans if "/pending/" not in scan
    ]
    assert len(base_scans) == 3 and not any(shuffled for _, shuffled in base_scans)
    assert sum("EqualTo(v,5)" in scan for scan, _ in base_scans) == 2
    assert (
        len(
            [
                table
                for table in static.catalog.listTables("default")
                if table.name.startswith("_")
            ]
        )
        == 2
    )
