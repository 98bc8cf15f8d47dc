"""Load orders into a table from arrivals, in bulk, or as synthetic load-test data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.plans.orders import (
    ORDER_ROW_COLUMNS,
    TABLE_PROPERTIES,
    validate_arrivals,
    build_price_increase,
)
from rowtide.sources.inputs import ARRIVALS, ORDER_SCHEMA, ORDERS, SALES_ORDERS
from rowtide.sources.scratch import scratch_location
from rowtide.sources.synthetic import generate_orders
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import QUARANTINE, ROWS, Snapshot, Step
from rowtide.tables.table import Table

log = logging.getLogger(__name__)


def open_delivered_orders(spark: SparkSession, location: str) -> LineageTable:
    """Open or create the delivered orders table, which stores each row's ``arrival_id``."""
    schema = f"arrival_id bigint, {ORDER_SCHEMA}"
    return LineageTable.create(spark, location, schema, properties=TABLE_PROPERTIES)


def ingest(
    table: LineageTable,
    arrivals: DataFrame,
    order_by: Sequence[str] = (),
    step: Step | None = None,
) -> Snapshot:
    """Ingest the arrivals not yet in the table. Valid records are appended with new row ids and
    invalid records are quarantined, both in a single commit."""
    valid_df, invalid_df = validate_arrivals(
        table.unseen(arrivals, ["arrival_id"], ROWS, QUARANTINE)
    )
    return table.append(
        valid_df.drop("received_at"),
        order_by=order_by,
        step=step,
        beside={QUARANTINE: invalid_df},
    )


def load_orders(spark: SparkSession, arrivals: str, table: str) -> LineageTable:
    """Load delivered orders, assigning row ids in ``arrival_id`` order. Reruns add only new arrivals."""
    orders_table = open_delivered_orders(spark, table)
    snapshot = ingest(
        orders_table, ARRIVALS.read(spark, arrivals), order_by=["arrival_id"]
    )
    log.info(
        "next row id %d, %d arrivals in quarantine",
        snapshot.next_row_id,
        snapshot.count(QUARANTINE),
    )
    return orders_table


def reload_and_reprice(
    spark: SparkSession,
    orders: str,
    table: str,
    first_key: int = 5000,
    last_key: int = 5999,
) -> LineageTable:
    """Replace the table with ``orders``, then raise prices by 10% for a range of order ids.

    The loaded files are not rewritten; the update writes only delete marks and new row versions.
    """
    target = LineageTable.create(
        spark, table, ORDER_SCHEMA, properties=TABLE_PROPERTIES, or_replace=True
    )
    loaded_count = target.append(ORDERS.read(spark, orders)).count(ROWS)
    target.update(*build_price_increase(F.col("order_id").between(first_key, last_key)))
    live_count = target.read().count()
    if live_count != loaded_count:
        raise RuntimeError(
            f"{loaded_count} rows were loaded, but {live_count} are live after the update"
        )
    log.info("%d live rows", live_count)
    return target


def generate_table(
    spark: SparkSession, table: str, row_count: int, seed: int = 42
) -> Table:
    """Replace the table with ``row_count`` synthetic orders, deterministic for a given ``seed``."""
    target = Table.create(spark, table, ORDER_SCHEMA, or_replace=True)
    written_count = target.append(generate_orders(spark, row_count, seed)).count(ROWS)
    log.info("%d rows written", written_count)
    return target


def orders_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid arrivals into a new table and return them with their stable row ids."""
    table = load_orders(spark, ARRIVALS.path(data_dir), scratch_location(spark))
    return table.read().select("arrival_id", *ORDER_ROW_COLUMNS)


def orders_bulk_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full orders table after a price increase on a narrow key range."""
    table = reload_and_reprice(spark, ORDERS.path(data_dir), scratch_location(spark))
    is_updated = F.col("commit_seq") == table.snapshot().commit_seq
    return table.read().select(*ORDER_ROW_COLUMNS, is_updated.alias("updated"))


def synthetic_orders_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a load-test table with the same row count as the sales orders dataset."""
    row_count = SALES_ORDERS.load(spark, data_dir).count()
    return generate_table(spark, scratch_location(spark), row_count).read()
