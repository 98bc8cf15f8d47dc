"""Table definitions, validation and transformations shared by the order jobs."""

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import parse_date, parse_money, scale_money, year_month
from rowtide.operators.validation import validate
from rowtide.sources.inputs import ORDER_COLUMNS, ORDER_SCHEMA, ORDERS
from rowtide.tables.lineage import (
    DELETE_MODE,
    MERGE_MODE,
    MERGE_ON_READ,
    UPDATE_MODE,
    LineageTable,
)
from rowtide.tables.snapshot import ROW_LINEAGE, Step
from rowtide.tables.summary import Measures

ORDER_ROW_COLUMNS = ("row_id", *ORDER_COLUMNS)
CHANGE_ROW_COLUMNS = ("row_id", "change_action", "is_update", *ORDER_COLUMNS)
ENRICHED_COLUMNS = ("order_id", "product_name", "amount", "region", "order_month")
ENRICHED_SCHEMA = "order_id bigint, product_name string, amount decimal(10,2), region string, order_month string"

TABLE_PROPERTIES = {
    ROW_LINEAGE: "true",
    UPDATE_MODE: MERGE_ON_READ,
    DELETE_MODE: MERGE_ON_READ,
    MERGE_MODE: MERGE_ON_READ,
}

# Fixed timestamp that the built-in queries write to rows, so their results are reproducible.
NOMINAL_RUN_TIME = datetime(2026, 2, 6, tzinfo=UTC)

REGION_TOTALS = Measures(["region"], "total_orders", {"total_revenue": "amount"})


def open_orders(spark: SparkSession, orders: str, location: str) -> LineageTable:
    """Open the orders table at ``location``, loading ``orders`` as commit 0 on first use."""
    table = LineageTable.create(
        spark, location, ORDER_SCHEMA, properties=TABLE_PROPERTIES
    )
    table.append(ORDERS.read(spark, orders), step=Step("load"))
    return table


def validate_arrivals(
    arrivals: DataFrame, *required_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate arrivals and split them into typed valid rows and invalid rows with a reason."""
    return validate(
        arrivals.distinct(),
        {"order_date": parse_date, "amount": parse_money},
        required_columns,
    )


def enrich(orders: DataFrame) -> DataFrame:
    """Add ``order_month`` and drop ``order_date`` and ``customer_id``. Other columns pass through."""
    orders_with_month = orders.withColumn(
        "order_month", year_month(F.col("order_date"))
    )
    return orders_with_month.drop("order_date", "customer_id")


def build_price_increase(
    condition: Column, factor: Decimal = Decimal("1.1")
) -> tuple[Column, dict[str, Column]]:
    """Build the condition and assignments for a price increase, skipping rows that would overflow."""
    new_amount = scale_money(F.col("amount"), factor)
    is_in_range = F.col("amount").isNull() | new_amount.isNotNull()
    new_product_name = F.concat("product_name", F.lit("-UPDATED"))
    return condition & is_in_range, {
        "amount": new_amount,
        "product_name": new_product_name,
    }
