"""Tests for batch jobs when changes arrive late, after newer commits have been consumed."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from rowtide.plans import lifecycle, refresh, targets
from rowtide.sources.inputs import CHANGES, ORDERS, TARGET
from tests.lakehouses import write
from tests.support import to_multiset

START = datetime(2026, 2, 2, tzinfo=UTC)


def order(order_id: int, amount: int) -> tuple:
    return order_id, 7, date(2025, 1, 1), "Lamp", Decimal(amount), "US"


def make_change(
    order_id: int, commit: int, change_type: str, hour: int, amount: int
) -> tuple:
    return (
        order_id,
        commit,
        change_type,
        START + timedelta(hours=hour),
        *order(order_id, amount),
    )


# Batch 1: the DELETE half of an update, plus a newer commit. Batch 2: that update's INSERT half, a late insert,
# a late change superseded by a newer one, and a duplicate. Batch 3: a file with a backdated arrival time.
DELIVERIES = [
    [
        make_change(1, 1, "DELETE", 1, 10),
        make_change(2, 3, "DELETE", 2, 21),
        make_change(2, 3, "INSERT", 2, 22),
    ],
    [
        make_change(1, 1, "INSERT", 7, 11),
        make_change(4, 2, "INSERT", 7, 40),
        make_change(2, 2, "INSERT", 8, 21),
        make_change(1, 1, "DELETE", 8, 10),
    ],
    [make_change(3, 2, "DELETE", 0, 30)],
]
EXPECTED_AMOUNTS = [{2: 22, 3: 30}, {1: 11, 2: 22, 3: 30, 4: 40}, {1: 11, 2: 22, 4: 40}]


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str, str]:
    orders_path, feed_dir, target_path = (
        str(tmp_path / name) for name in ("orders.parquet", "feed", "target.parquet")
    )
    write(ORDERS, [(n, *order(n, 10 * n)) for n in (1, 2, 3)], orders_path)
    write(
        TARGET,
        [(n, "Lamp", Decimal(10 * n), "US", None) for n in (1, 2, 3)],
        target_path,
    )
    return orders_path, feed_dir, target_path


def replay_deliveries(feed_dir: str):
    for batch_index, changes in enumerate(DELIVERIES):
        write(CHANGES, changes, f"{feed_dir}/{batch_index}.parquet")
        yield EXPECTED_AMOUNTS[batch_index]


@pytest.mark.parametrize("job", [targets.merge_stream, targets.replace_by_key])
def test_keyed_target_applies_late_changes_and_rerun_is_noop(spark, inputs, home, job):
    _, feed_dir, initial_path = inputs
    for expected_amounts in replay_deliveries(feed_dir):
        target = job(spark, feed_dir, initial_path, home)
        assert to_multiset(target.read(), "order_id", "amount") == to_multiset(
            expected_amounts.items()
        )
    assert target.snapshot() == job(spark, feed_dir, initial_path, home).snapshot()


def test_derived_tables_apply_late_changes(spark, inputs, home):
    orders_path, feed_dir, _ = inputs
    for expected_amounts in replay_deliveries(feed_dir):
        expected_totals = to_multiset(
            [(len(expected_amounts), sum(expected_amounts.values()))]
        )
        customers = refresh.refresh_customer_totals(
            spark, orders_path, feed_dir, f"{home}/a"
        )
        enriched = refresh.refresh_enriched(spark, orders_path, feed_dir, f"{home}/b")
        yearly, _ = refresh.refresh_chain(spark, orders_path, feed_dir, f"{home}/c")[
            "yearly"
        ]
        assert to_multiset(enriched.read(), "order_id", "amount") == to_multiset(
            expected_amounts.items()
        )
        assert [
            to_multiset(df, "total_orders", "total_revenue")
            for df in (customers, yearly.read())
        ] == [expected_totals] * 2


def test_scheduled_run_delivers_new_changes_exactly_once(spark, inputs, home):
    orders_path, feed_dir, _ = inputs
    write(CHANGES, DELIVERIES[0] + DELIVERIES[1], f"{feed_dir}/0.parquet")
    for hour in (6, 6, 12, 6):
        consumer = lifecycle.consume_due_changes(
            spark, orders_path, feed_dir, home, START + timedelta(hours=hour)
        )
    delivered_df = consumer.read_beside(lifecycle.DELIVERED)
    assert to_multiset(
        delivered_df, "order_id", "change_action", "is_update", "late", "amount"
    ) == to_multiset(
        [
            (1, "DELETE", False, False, 10),
            (2, "DELETE", True, False, 20),
            (2, "INSERT", True, False, 22),
            (1, "INSERT", False, True, 11),
            (4, "INSERT", False, True, 40),
        ]
    )
