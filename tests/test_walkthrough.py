"""End-to-end tests of the library on six orders, with hand-computed expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from rowtide.functions.names import row_label
from rowtide.operators import feed
from rowtide.operators.diff import diff_snapshots_by_id, diff_snapshots_by_value
from rowtide.operators.evolution import RUN_TIME_EXPR, add_column, rename_column
from rowtide.operators.merge import build_cdc_merge_clauses
from rowtide.operators.pairs import to_changelog_rows, to_stream_rows
from rowtide.operators.quality import audit_lineage
from rowtide.plans.governance import CATEGORY, protect
from rowtide.plans.orders import TABLE_PROPERTIES, enrich
from rowtide.plans.refresh import SUMMARY_SCHEMA
from rowtide.plans.targets import KEY, VALUES
from rowtide.sources.inputs import ORDER_COLUMNS, ORDER_SCHEMA, TARGET
from rowtide.sources.literals import create_local_df
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import ROWS
from rowtide.tables.table import Table
from tests.support import to_multiset

NOW = datetime(2025, 2, 1, tzinfo=UTC)
REGIONS = ["US", "EU", "APAC", "LATAM", "EMEA", "APAC"]
SIX_ORDERS = [
    (
        n,
        100 + n,
        date(2025, 1, 14 + n),
        f"Widget {letter}",
        Decimal(100 * n + 50),
        region,
    )
    for n, (letter, region) in enumerate(zip("ABCDEF", REGIONS, strict=True), 1)
]
NET_CHANGES = to_multiset(
    [
        (1, 2, "Widget B", Decimal("250.00"), "DELETE", True),
        (1, 2, "Widget B Pro", Decimal("299.99"), "INSERT", True),
        (4, 5, "Widget E", Decimal("550.00"), "INSERT", False),
        (5, 6, "Widget F", Decimal("650.00"), "INSERT", False),
    ]
)
DISPLAY_COLUMNS = (
    "row_id",
    "order_id",
    "product_name",
    "amount",
    "change_action",
    "is_update",
)


@pytest.fixture(scope="module")
def orders(spark, tmp_path_factory) -> LineageTable:
    """Create the orders table: commit 0 loads three orders, 1 inserts three more, 2 updates one and 3 deletes one."""
    location = str(tmp_path_factory.mktemp("walkthrough"))
    table = LineageTable.create(
        spark, location, ORDER_SCHEMA, properties=TABLE_PROPERTIES
    )
    initial_snapshot = table.append(
        create_local_df(spark, SIX_ORDERS[:3], ORDER_SCHEMA), order_by=["order_id"]
    )
    assert initial_snapshot.next_row_id == 3
    table.append(
        create_local_df(spark, SIX_ORDERS[3:], ORDER_SCHEMA), order_by=["order_id"]
    )
    new_values = {
        "amount": F.lit(Decimal("299.99")),
        "product_name": F.lit("Widget B Pro"),
    }
    table.update(F.col("order_id") == 2, new_values)
    table.delete(F.col("order_id") == 4)
    table.alter(add_column("loyalty_tier", "string"))
    return table


def net_changes(table: LineageTable, after: int):
    return to_stream_rows(feed.net_pairs(table.changes(after), ORDER_COLUMNS))


def test_table_supports_full_change_capture(orders):
    audit = audit_lineage(orders.read())
    assert (audit.rows, audit.stream_mode, orders.snapshot().next_row_id) == (
        5,
        "DEFAULT",
        6,
    )


def test_changelog_and_snapshot_diff_produce_same_net_changes(orders):
    assert to_multiset(net_changes(orders, after=0), *DISPLAY_COLUMNS) == NET_CHANGES
    diff_df = diff_snapshots_by_id(orders.read(as_of=0), orders.read(), ORDER_COLUMNS)
    assert to_multiset(to_stream_rows(diff_df), *DISPLAY_COLUMNS) == NET_CHANGES


def test_delete_is_emitted_only_if_row_existed_at_start_offset(orders):
    assert to_multiset(
        net_changes(orders, after=1), "order_id", "change_action", "is_update"
    ) == to_multiset([(2, "DELETE", True), (2, "INSERT", True), (4, "DELETE", False)])
    assert to_multiset(net_changes(orders, after=-1), "change_action") == to_multiset(
        [("INSERT",)] * 5
    )
    assert net_changes(orders, after=3).isEmpty()


def test_diff_by_value_reports_update_as_delete_and_insert(orders):
    changes_df = diff_snapshots_by_value(
        orders.read(as_of=1), orders.read(as_of=2), ORDER_COLUMNS
    )
    assert to_multiset(
        changes_df, "product_name", "change_action", "is_update"
    ) == to_multiset([("Widget B", "DELETE", False), ("Widget B Pro", "INSERT", False)])


def test_changelog_records_change_type_for_every_change(orders):
    changelog_df = to_changelog_rows(
        feed.changed_pairs(orders.changes(after=0), ORDER_COLUMNS)
    )
    inserts = [(1, "INSERT", order_id) for order_id in (4, 5, 6)]
    assert to_multiset(
        changelog_df, "commit_seq", "change_type", "order_id"
    ) == to_multiset(
        [*inserts, (2, "UPDATE_BEFORE", 2), (2, "UPDATE_AFTER", 2), (3, "DELETE", 4)]
    )


def test_added_column_is_null_and_does_not_advance_commit_seq(orders):
    assert orders.snapshot().commit_seq == 3
    assert to_multiset(orders.read(), "loyalty_tier") == to_multiset([(None,)] * 5)


def test_row_label_formats_id_as_hex_and_decimal(spark):
    ids_df = create_local_df(spark, [(15,), (-1,)], "id bigint")
    assert to_multiset(ids_df.select(row_label(F.col("id")))) == to_multiset(
        [("000000000000000F:15",), ("FFFFFFFFFFFFFFFF:-1",)]
    )


@pytest.mark.parametrize(("seeded", "untouched"), [(False, []), (True, [1, 3])])
def test_merges_stream_into_target(spark, orders, home, seeded, untouched):
    target = LineageTable.create(
        spark, home, TARGET.schema, defaults={"last_updated": RUN_TIME_EXPR}
    )
    if seeded:
        seed_df = orders.read(as_of=0).select(
            "order_id", "product_name", "amount", "region"
        )
        target.append(seed_df, run_time=datetime(2025, 1, 1, tzinfo=UTC))
    clauses = build_cdc_merge_clauses(VALUES, {"last_updated": F.lit(NOW)})
    target.merge(net_changes(orders, after=0), KEY, clauses, run_time=NOW)
    result_df = target.read().select("order_id", F.col("last_updated") == NOW)
    assert to_multiset(result_df) == to_multiset(
        [(2, True), (5, True), (6, True), *((n, False) for n in untouched)]
    )


def test_enrich_adds_order_month(orders):
    assert to_multiset(enrich(orders.read()), "order_id", "order_month") == to_multiset(
        (order_id, "2025-01") for order_id in (1, 2, 3, 5, 6)
    )


def test_summary_table_is_readable_by_duckdb(spark, orders, home):
    summary = Table.create(spark, home, SUMMARY_SCHEMA)
    totals_df = orders.read().groupBy("region").agg(F.count(F.lit(1)), F.sum("amount"))
    data_dir = (
        summary.overwrite(totals_df, by_position=True)
        .parts_of(ROWS)[0]
        .path.removeprefix("file:")
    )
    assert duckdb.sql(f"FROM '{data_dir}/*.parquet' ORDER BY region").fetchall() == [
        ("APAC", 2, Decimal("1000.00")),
        ("EMEA", 1, Decimal("550.00")),
        ("EU", 1, Decimal("299.99")),
        ("US", 1, Decimal("150.00")),
    ]


def test_row_access_and_masking_policies_apply_per_role_after_column_rename(orders):
    orders.govern(protect)
    orders.alter(rename_column("amount", "total"), rename_column("region", "market"))
    try:
        governance = orders.governance()
        orders_df = orders.read()
        roles = ("ACCOUNTADMIN", "FINANCE_ADMIN", "US_ANALYST", "EU_ANALYST", "GUEST")
        visible_rows = to_multiset(
            governance.view_per_role(orders_df, *roles),
            "role_name",
            "order_id",
            "total",
        )
    finally:
        orders.alter(
            rename_column("total", "amount"), rename_column("market", "region")
        )
    unmasked_amounts = {1: "150", 2: "299.99", 3: "350", 5: "550", 6: "650"}
    assert visible_rows == to_multiset(
        [
            *(
                ("ACCOUNTADMIN", n, Decimal(amount))
                for n, amount in unmasked_amounts.items()
            ),
            ("US_ANALYST", 1, Decimal(-1)),
            ("EU_ANALYST", 2, Decimal(-1)),
        ]
    )
    assert governance.get_tag(CATEGORY) == "FINANCIAL"
    assert [rule.column_name for rule in governance.rules()] == [
        "total",
        "market",
        None,
    ]
