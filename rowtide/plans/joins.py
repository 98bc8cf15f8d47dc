"""Incrementally maintained joins of two changing source tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.names import resolve_name
from rowtide.plans.merge_on_read import open_merge_on_read_table
from rowtide.plans.refresh import sync_orders
from rowtide.sources.inputs import CHANGES, DELETE_MARKS, ORDERS, STORED_ROWS
from rowtide.sources.scratch import scratch_location
from rowtide.tables.joined import Join, JoinedTable
from rowtide.tables.lineage import LineageTable

log = logging.getLogger(__name__)

# Enrich each order with its customer's order count and revenue from the other system.
OTHER_ORDERS_JOIN = Join(
    ["customer_id"],
    ["order_id", "customer_id", "amount"],
    count="other_orders",
    sums={"other_revenue": "amount"},
)


def refresh_join(
    spark: SparkSession,
    left: str,
    right: str,
    on: Sequence[str],
    output: str,
    right_columns: Sequence[str] = (),
    count: str | None = None,
    sums: Sequence[str] = (),
    how: str = "left",
) -> JoinedTable:
    """Materialize the join of any two tables, or refresh it incrementally from their new commits.

    Specify a join key as left=right if its name differs between the tables. The result has the left
    table's columns plus ``right_columns``. If ``count`` is set, matches are aggregated into a count
    column of that name instead of returned as rows. Specify ``sums`` as name=column.
    """
    left_table = LineageTable.open(spark, left)
    right_table = LineageTable.open(spark, right)
    left_columns = left_table.snapshot().columns
    sum_columns = dict(spec.split("=", 1) for spec in sums)
    left_keys = [resolve_name(pair.split("=")[0], left_columns) for pair in on]
    right_keys = [pair.split("=")[-1] for pair in on]
    joined = JoinedTable(
        left_table,
        right_table,
        output,
        Join(
            left_keys, left_columns, right_columns, count, sum_columns, how, right_keys
        ),
    )
    log.info("%s: %s", joined.table.location, joined.refresh())
    return joined


def joined_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's order count and revenue in the merge-on-read table. Build with
    both sides at commit 50, advance the left to 150, then the right, then both to their latest commits.
    """
    work_dir = scratch_location(spark)
    other_orders = open_merge_on_read_table(
        spark,
        STORED_ROWS.path(data_dir),
        DELETE_MARKS.path(data_dir),
        f"{work_dir}/others",
    )
    for refresh_number, (left_commit, right_commit) in enumerate(
        [(50, 50), (150, 50), (150, 150), (None, None)]
    ):
        orders = sync_orders(
            spark,
            ORDERS.path(data_dir),
            CHANGES.path(data_dir),
            f"{work_dir}/orders",
            left_commit,
        )
        joined = JoinedTable(
            orders, other_orders, f"{work_dir}/joined", OTHER_ORDERS_JOIN
        )
        joined.refresh(right_commit=right_commit, number=refresh_number)
    return joined.read()
