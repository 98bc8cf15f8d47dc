"""Inserts, updates, deletes and upserts on the orders table. Each is one commit with a changelog."""

import logging
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import scale_money
from rowtide.operators.dml import matches
from rowtide.operators.evolution import add_column
from rowtide.operators.feed import changed_pairs, net_pairs
from rowtide.operators.merge import source, when_matched_update, when_not_matched_insert
from rowtide.operators.pairs import to_changelog_rows, to_stream_rows
from rowtide.operators.rows import get_latest_per_key
from rowtide.plans.orders import (
    CHANGE_ROW_COLUMNS,
    ORDER_ROW_COLUMNS,
    validate_arrivals,
    open_orders,
    build_price_increase,
)
from rowtide.session import run_in_parallel
from rowtide.sources.inputs import ARRIVALS, ORDER_COLUMNS, ORDERS
from rowtide.sources.scratch import scratch_location
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import QUARANTINE, Step

log = logging.getLogger(__name__)


def insert_arrivals(table: LineageTable, arrivals: DataFrame, step: Step) -> None:
    """Insert valid arrivals, assigning row ids in ``arrival_id`` order, and quarantine invalid ones."""
    valid_df, invalid_df = validate_arrivals(arrivals)
    inserts_df = valid_df.select("arrival_id", *ORDER_COLUMNS)
    table.append(
        inserts_df, order_by=["arrival_id"], step=step, beside={QUARANTINE: invalid_df}
    )


def run_daily_changes(
    spark: SparkSession, orders: str, arrivals: str, table: str
) -> LineageTable:
    """Insert the arrivals, upgrade EU orders to Pro, delete orders with negative amounts and add the
    ``loyalty_tier`` column. A restart resumes from the first incomplete statement."""
    target = open_orders(spark, orders, table)
    insert_arrivals(target, ARRIVALS.read(spark, arrivals), Step("insert deliveries"))
    target.update(
        F.col("region") == "EU",
        {
            "amount": F.lit(Decimal("299.99")),
            "product_name": F.concat("product_name", F.lit(" Pro")),
        },
        step=Step("upgrade EU orders"),
    )
    target.delete(F.col("amount") < 0, step=Step("delete negative amounts"))
    target.alter(add_column("loyalty_tier", "string"), step=Step("add loyalty tier"))
    return target


def discount_old_orders(
    spark: SparkSession, orders: str, table: str, before: date = date(2025, 1, 1)
) -> LineageTable:
    """Discount orders older than ``before`` by 10%, setting region to REVIEW for those originally above 500.00."""
    target = open_orders(spark, orders, table)
    amount = F.col("amount")
    assignments = {
        "amount": scale_money(amount, Decimal("0.9")),
        "region": F.when(amount > 500, "REVIEW").otherwise(F.col("region")),
    }
    target.update(
        F.col("order_date") < before,
        assignments,
        step=Step(f"discount before {before}"),
    )
    return target


def delete_listed_orders(
    spark: SparkSession, orders: str, keys: str, table: str
) -> LineageTable:
    """Delete every order whose ``order_id`` occurs in the Parquet files at ``keys``."""
    target = open_orders(spark, orders, table)
    target.replace_keys(spark.read.schema("order_id bigint").parquet(keys))
    return target


def upsert_orders(
    spark: SparkSession, orders: str, arrivals: str, table: str
) -> LineageTable:
    """Upsert the latest valid arrival for each order into the table on ``order_id``.

    Matched rows keep their row ids, and new orders are assigned the next ids in key order. Rerunning
    with the same arrivals changes no values and adds no duplicates to the quarantine.
    """
    target = open_orders(spark, orders, table)
    valid_df, invalid_df = validate_arrivals(ARRIVALS.read(spark, arrivals), "order_id")
    latest_df = get_latest_per_key(
        valid_df, ["order_id"], ["received_at", "arrival_id"]
    )
    assignments = {name: source(name) for name in ORDER_COLUMNS}
    snapshot = target.merge(
        latest_df.select(*ORDER_COLUMNS),
        ["order_id"],
        [when_matched_update(assignments), when_not_matched_insert(assignments)],
        beside={QUARANTINE: target.unseen(invalid_df, ["arrival_id"], QUARANTINE)},
    )
    log.info("next row id %d", snapshot.next_row_id)
    return target


def run_two_writers(
    spark: SparkSession, orders: str, arrivals: str, table: str
) -> LineageTable:
    """Run concurrent inserts, updates and deletes on one table from a US and an international writer.

    Like separate applications, the writers share only the table location. Each loads and cleans its
    own regions, and both update the initially loaded 2024 orders: one raises the price, the other
    truncates the order date to the month. On a commit conflict, the losing writer retries.
    """
    shared_table = open_orders(spark, orders, table)
    arrivals_df = ARRIVALS.read(spark, arrivals)
    initial_snapshot = next(
        snapshot for snapshot in shared_table.history() if snapshot.commit_seq == 0
    )
    overlap_filter = (F.col("row_id") < initial_snapshot.next_row_id) & (
        F.year("order_date") == 2024
    )
    is_domestic = matches(F.col("region") == "US")

    def run_writer(
        name: str,
        region_filter: Column,
        condition: Column,
        assignments: dict[str, Column],
    ) -> None:
        writer_table = LineageTable(spark, table)
        insert_arrivals(
            writer_table, arrivals_df.filter(region_filter), Step(f"{name} inserts")
        )
        writer_table.update(condition, assignments, step=Step(f"{name} updates"))
        writer_table.delete(
            region_filter & (F.col("amount") < 0), step=Step(f"{name} deletes")
        )

    month_start_assignments = {"order_date": F.trunc("order_date", "month")}
    run_in_parallel(
        spark,
        partial(run_writer, "US", is_domestic, *build_price_increase(overlap_filter)),
        partial(
            run_writer,
            "international",
            ~is_domestic,
            overlap_filter,
            month_start_assignments,
        ),
    )
    return shared_table


def orders_change_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders after the daily DML statements, each with the commit that last wrote it."""
    table = run_daily_changes(
        spark, ORDERS.path(data_dir), ARRIVALS.path(data_dir), scratch_location(spark)
    )
    return table.read().select(
        *ORDER_ROW_COLUMNS, "loyalty_tier", F.col("commit_seq").alias("last_commit")
    )


def daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes from the daily DML statements, read from the table's changelogs.

    Orders that were inserted and then deleted are omitted, and adding the column produces no change rows.
    """
    table = run_daily_changes(
        spark, ORDERS.path(data_dir), ARRIVALS.path(data_dir), scratch_location(spark)
    )
    return to_stream_rows(net_pairs(table.changes(after=0), ORDER_COLUMNS)).select(
        *CHANGE_ROW_COLUMNS
    )


def update_where_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after images of each discounted order, excluding no-op updates."""
    table = discount_old_orders(spark, ORDERS.path(data_dir), scratch_location(spark))
    changelog_df = to_changelog_rows(
        changed_pairs(table.changes(after=0), ORDER_COLUMNS)
    )
    return changelog_df.select("row_id", "change_type", *ORDER_COLUMNS)


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders remaining after those in the arrivals are deleted ahead of a reload."""
    table = delete_listed_orders(
        spark, ORDERS.path(data_dir), ARRIVALS.path(data_dir), scratch_location(spark)
    )
    return table.read().select(*ORDER_ROW_COLUMNS)


def upsert_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders after the upsert, each with its merge action."""
    table = upsert_orders(
        spark, ORDERS.path(data_dir), ARRIVALS.path(data_dir), scratch_location(spark)
    )
    return table.read().select(
        *ORDER_ROW_COLUMNS, table.last_action().alias("merge_action")
    )


def two_writer_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders after two concurrent writers finish. Only the new row ids depend on commit order."""
    table = run_two_writers(
        spark, ORDERS.path(data_dir), ARRIVALS.path(data_dir), scratch_location(spark)
    )
    return table.read().select(*ORDER_ROW_COLUMNS)
