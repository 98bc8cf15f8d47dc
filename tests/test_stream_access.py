"""Tests that a stream consumer holds only the data visible to its role, even after policies and grants change."""

import pytest
from pyspark.sql import functions as F

from rowtide.plans import access, admin, table_streams
from rowtide.sources.literals import create_local_df
from rowtide.tables.lineage import LineageTable
from rowtide.tables.table_stream import TableStream
from tests.support import to_multiset, get_physical_plan

SCHEMA = "id int, shop int, amount int"
COLUMNS = ("id", "shop", "amount")


class ShopSalesFixture:
    """A sales table with a stream and a consumer table. The CLERK role is granted access to shop 7."""

    def __init__(self, spark, home: str, keyed: bool):
        self.spark = spark
        self.home = home
        self.grants = f"{home}-grants"
        self.keyed = keyed
        self.table = LineageTable.create(spark, home, SCHEMA)
        self.table.append(
            create_local_df(
                spark, [(1, 7, 10), (2, 7, 20), (3, 8, 30), (4, None, 40)], SCHEMA
            )
        )
        admin.bind_policy(
            spark, home, "by_shop", "shop", "{role} = 'ADMIN'", grants=self.grants
        )
        access.grant_values(spark, self.grants, "CLERK", ["7"])
        self.stream = TableStream.create(self.table, "sales", at=-1)
        self.consumer = LineageTable.create(
            spark, f"{home}-consumer", SCHEMA, properties={"key": "id"}
        )

    def run(self, role: str = "CLERK") -> list[tuple]:
        if self.keyed:
            self.stream.merge_into(self.consumer, role)
        else:
            self.stream.capture(self.consumer, ["id"], role=role)
        return sorted(to_multiset(self.consumer.read(), *COLUMNS).elements())


@pytest.fixture(params=[True, False], ids=["keyed target", "copy by value"])
def shops(request, spark, home) -> ShopSalesFixture:
    sales = ShopSalesFixture(spark, home, request.param)
    assert sales.run() == [(1, 7, 10), (2, 7, 20)]
    return sales


def test_revoked_rows_are_deleted_and_granted_rows_inserted_alongside_table_changes(
    spark, shops
):
    shops.table.update(F.col("id") == 1, {"shop": F.lit(8)})
    shops.table.update(F.col("id") == 3, {"amount": F.lit(31)})
    access.revoke_values(spark, shops.grants, "CLERK", ["7"])
    access.grant_values(spark, shops.grants, "CLERK", ["8"])
    pending_df = table_streams.access_changes(spark, shops.home, "sales", "CLERK")
    assert to_multiset(pending_df, "id", "change_action") == to_multiset(
        [(1, "DELETE"), (2, "DELETE"), (3, "INSERT")]
    )
    assert "hashpartitioning" not in get_physical_plan(pending_df)
    assert shops.run() == [(1, 8, 10), (3, 8, 31)]
    assert table_streams.access_changes(spark, shops.home, "sales", "CLERK").isEmpty()


def test_mask_and_role_changes_apply_without_new_commit(spark, shops):
    admin.bind_policy(
        spark, shops.home, "hide", "amount", "{role} = 'ADMIN'", mask_with="-1"
    )
    assert shops.run() == [(1, 7, -1), (2, 7, -1)]
    assert shops.run("ADMIN") == [(1, 7, 10), (2, 7, 20), (3, 8, 30), (4, None, 40)]


def test_unrelated_or_redundant_grants_create_no_consumer_commit(spark, shops):
    snapshot_before = shops.consumer.snapshot()
    access.grant_values(spark, shops.grants, "AUDITOR", ["8"])
    access.grant_values(spark, shops.grants, "CLERK", ["7"])
    assert (
        shops.run() == [(1, 7, 10), (2, 7, 20)]
        and shops.consumer.snapshot() == snapshot_before
    )


def test_rows_delivered_by_failed_run_are_retracted_after_revoke(
    spark, shops, monkeypatch
):
    original_save = TableStream._save

    def fail_after_delivery(stream, version, state):
        if state["coming_access"] is None:
            raise ConnectionError("the job is gone")
        original_save(stream, version, state)

    access.grant_values(spark, shops.grants, "CLERK", ["8"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStream, "_save", fail_after_delivery)
        shops.run()
    assert shops.consumer.read().count() == 3
    access.revoke_values(spark, shops.grants, "CLERK", ["8"])
    assert shops.run() == [(1, 7, 10), (2, 7, 20)]


def test_revoked_rows_are_removed_from_target_despite_duplicate_keys(unforgiving, home):
    shops = ShopSalesFixture(unforgiving, home, keyed=True)
    shops.run()
    shops.table.append(
        create_local_df(unforgiving, [(1, 7, 11), (2, 8, 21), (2, 8, 22)], SCHEMA),
        order_by=["amount"],
    )
    shops.run()
    access.revoke_values(unforgiving, shops.grants, "CLERK", ["7"])
    access.grant_values(unforgiving, shops.grants, "CLERK", ["8"])
    assert shops.run() == [(2, 8, 22), (3, 8, 30)]
