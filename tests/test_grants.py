"""Tests for row-level access control backed by a grants table."""

import pytest
from pyspark.sql import functions as F

from rowtide import cli
from rowtide.plans import access, admin, table_streams
from rowtide.sources.literals import create_local_df
from rowtide.tables.derived import DerivedTable
from rowtide.tables.grants import Grants
from rowtide.tables.lineage import LineageTable
from tests.support import to_multiset, get_physical_plan


@pytest.fixture
def grants(spark, home) -> str:
    """Create a table at ``home`` with a row access policy on ``shop`` and return its grants table path."""
    table = LineageTable.create(spark, home, "id int, shop int")
    table.append(
        create_local_df(spark, [(1, 7), (2, 7), (3, 8), (4, None)], "id int, shop int")
    )
    admin.bind_policy(
        spark, home, "by_shop", "SHOP", "{role} = 'ADMIN'", grants=f"{home}-grants"
    )
    return f"{home}-grants"


def visible(spark, home: str, role: str) -> list[int]:
    return sorted(row.id for row in admin.read_table(spark, home, role).collect())


def test_grant_and_revoke_apply_on_next_read_without_modifying_table(
    spark, home, grants
):
    admin.rename_column(spark, home, "shop", "store")
    snapshot_before = LineageTable(spark, home).snapshot()
    assert (visible(spark, home, "CLERK"), visible(spark, home, "ADMIN")) == (
        [],
        [1, 2, 3, 4],
    )
    cli.main(
        [
            "grant_values",
            "--grants",
            grants,
            "--role",
            "CLERK",
            "--values",
            "7",
            "7",
            "8",
            "no number",
        ]
    )
    assert [
        visible(spark, home, role) for role in ("CLERK", "clerk", "x' OR 'a' = 'a")
    ] == [[1, 2, 3], [], []]
    access.revoke_values(spark, grants, "CLERK", ["7", "9", "no number"])
    assert visible(spark, home, "CLERK") == [3] and to_multiset(
        access.show_grants(spark, grants)
    ) == {("CLERK", "8"): 1}
    assert to_multiset(admin.table_rules(spark, home), "rule_name", "column_name") == {
        ("by_shop", "store"): 1
    }
    assert LineageTable(spark, home).snapshot() == snapshot_before


def test_role_broadcasts_only_its_own_grants_and_admin_skips_join(spark, home, grants):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    Grants(session, grants).grant(
        session.range(200_000).select(
            F.md5(F.col("id").cast("string")), F.col("id") % 9
        )
    )
    role = session.range(8, 9).select(F.md5(F.col("id").cast("string"))).first()[0]
    plan = get_physical_plan(admin.read_table(session, home, role))
    assert (
        "LeftSemi, BuildRight" in plan
        and "hashpartitioning" not in plan
        and visible(session, home, role) == [3]
    )
    assert "Join" not in get_physical_plan(admin.read_table(session, home, "ADMIN"))


def test_grants_apply_to_changes_multi_role_views_and_derived_tables(
    spark, home, grants
):
    table = LineageTable(spark, home)
    access.grant_values(spark, grants, "CLERK", ["7"])
    derived = DerivedTable(table, f"{home}-derived", lambda df: df, role="CLERK")
    derived.refresh()
    table.update(F.col("id") == 1, {"shop": F.lit(8)})
    changes = table_streams.table_changes(spark, home, 0, "CLERK")
    assert to_multiset(changes, "id", "change_action", "is_update") == {
        (1, "DELETE", False): 1
    }
    assert to_multiset(
        table.governance().view_per_role(table.read(), "CLERK", "GUEST"),
        "role_name",
        "id",
    ) == {("CLERK", 2): 1}
    assert (derived.refresh().mode, to_multiset(derived.read(), "id")) == (
        "INCREMENTAL",
        {(2,): 1},
    )
    access.revoke_values(spark, grants, "CLERK", ["7"])
    assert derived.refresh().mode != "NO_CHANGES" and derived.read().isEmpty()


def test_read_fails_when_grants_table_is_missing(spark, home, grants):
    admin.drop_table(spark, grants)
    with pytest.raises(FileNotFoundError):
        admin.read_table(spark, home, "CLERK")
