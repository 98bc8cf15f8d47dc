"""Common queries on the orders that mostly use built-in Spark operations.

They also serve as a reference for users migrating from a SQL warehouse: each shows the form that
preserves the warehouse's semantics and that Spark can push down to the scan.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import row_label
from rowtide.functions.values import MONEY_TYPE, scale_money, year_month
from rowtide.operators import dml, feed, merge
from rowtide.operators.diff import diff_snapshots_by_id
from rowtide.operators.evolution import add_column, migrate_schema
from rowtide.operators.marks import live_rows
from rowtide.operators.pairs import to_stream_rows
from rowtide.operators.rows import get_latest_per_key
from rowtide.operators.skew import apply_join_hint, join_lookup
from rowtide.plans.governance import AMOUNT_MASK, REGION_ACCESS
from rowtide.plans.merge_on_read import load_rows_and_delete_marks
from rowtide.plans.targets import KEY, VALUES
from rowtide.sources.inputs import (
    ARRIVALS,
    CHANGES,
    FILES,
    ORDER_COLUMNS,
    ORDERS,
    TARGET,
)
from rowtide.sources.synthetic import draw

# Projections and filters


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's id, product and price. Column pruning limits the scan to these columns."""
    return ORDERS.load(spark, data_dir).select(
        "order_id",
        F.col("product_name").alias("product"),
        F.col("amount").alias("price"),
    )


def orders_with_tax(
    spark: SparkSession, data_dir: str, rate: Decimal = Decimal("0.19")
) -> DataFrame:
    """Replace each order's net amount with tax and gross amount columns."""
    taxed_df = ORDERS.load(spark, data_dir).withColumn(
        "tax", scale_money(F.col("amount"), rate)
    )
    gross_amount = (F.col("amount") + F.col("tax")).cast("decimal(11,2)")
    return taxed_df.withColumn("gross_amount", gross_amount).drop("amount")


def orders_in_region(
    spark: SparkSession, data_dir: str, region: str = "EU"
) -> DataFrame:
    """Filter orders by region. The match is case- and whitespace-sensitive."""
    return ORDERS.load(spark, data_dir).filter(F.col("region") == region)


def orders_in_period(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 1, 1),
    end_date: date = date(2025, 3, 31),
) -> DataFrame:
    """Return orders dated between ``start_date`` and ``end_date``, inclusive."""
    return ORDERS.load(spark, data_dir).filter(
        F.col("order_date").between(start_date, end_date)
    )


def orders_in_americas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders in the US, CA and BR regions."""
    return ORDERS.load(spark, data_dir).filter(F.col("region").isin("US", "CA", "BR"))


def deletion_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deletion vector files, identified by their file name suffix."""
    return FILES.load(spark, data_dir).filter(
        F.col("file_name").like("%-deletes.puffin")
    )


def us_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return US orders with a negative amount."""
    return ORDERS.load(spark, data_dir).filter(
        (F.col("region") == "US") & (F.col("amount") < 0)
    )


def orders_by_region_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort orders by region, then amount descending. Spark's ascending sort defaults to nulls first."""
    return ORDERS.load(spark, data_dir).orderBy(
        F.asc_nulls_last("region"), F.desc_nulls_last("amount"), "row_id"
    )


def largest_orders(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Preview the top orders by amount. Each task keeps only its local top N rows."""
    return (
        ORDERS.load(spark, data_dir)
        .orderBy(F.desc_nulls_last("amount"), "row_id")
        .limit(num_rows)
    )


def live_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live rows in the merge-on-read table. Only row positions are read."""
    return live_rows(*load_rows_and_delete_marks(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("live_rows")
    )


# Joins, and DML and DDL on DataFrames


def arrival_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target rows that a merge would match for each arrival; 0 means an insert."""
    arrivals_df = (
        ARRIVALS.load(spark, data_dir).select("arrival_id", "order_id").distinct()
    )
    counts_df = (
        TARGET.load(spark, data_dir)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("target_rows"))
    )
    return join_lookup(arrivals_df, counts_df, "order_id", "left").fillna(
        0, "target_rows"
    )


def never_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from the initial load that no commit has deleted or rewritten."""
    deleted_ids_df = (
        CHANGES.load(spark, data_dir).filter(~feed.is_insert()).select("row_id")
    )
    return ORDERS.load(spark, data_dir).join(
        apply_join_hint(deleted_ids_df).distinct(), "row_id", "left_anti"
    )


def changes_since_load(
    spark: SparkSession, data_dir: str, commit: int = 100
) -> DataFrame:
    """Compute the net changes up to ``commit`` by diffing two full snapshots on row id."""
    initial_df = ORDERS.load(spark, data_dir)
    snapshot_df = feed.state_at(
        initial_df, CHANGES.load(spark, data_dir), ORDER_COLUMNS, commit
    )
    return to_stream_rows(diff_snapshots_by_id(initial_df, snapshot_df, ORDER_COLUMNS))


def orders_without_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders with a negative amount. Rows with a null amount are kept."""
    return dml.delete_where(ORDERS.load(spark, data_dir), F.col("amount") < 0)


def target_with_source_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each order's latest source row into the target: delete refunds and upsert the rest."""
    latest_df = get_latest_per_key(
        ORDERS.load(spark, data_dir), KEY, ["row_id"]
    ).select(*KEY, *VALUES)
    assignments = {name: merge.source(name) for name in VALUES}
    is_refund = dml.matches(merge.source("amount") < 0)
    clauses = [
        merge.when_matched_delete(is_refund),
        merge.when_matched_update(assignments),
        merge.when_not_matched_insert(assignments, ~is_refund),
    ]
    return merge.merge_into(TARGET.load(spark, data_dir), latest_df, KEY, clauses)


def orders_with_loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``loyalty_tier`` column to the orders schema. It is null in every existing row."""
    return migrate_schema(
        ORDERS.load(spark, data_dir), [add_column("loyalty_tier", "string")]
    )


# Expressions


def _select_per_order(spark: SparkSession, data_dir: str, **values) -> DataFrame:
    return ORDERS.load(spark, data_dir).withColumns(values).select("row_id", *values)


def order_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders by amount. The first matching branch applies; nulls fall through to the default."""
    amount = F.col("amount")
    size_class = (
        F.when(amount < 0, "REFUND")
        .when(amount < 100, "SMALL")
        .when(amount >= 100, "LARGE")
    )
    return _select_per_order(
        spark, data_dir, size_class=size_class.otherwise("UNKNOWN")
    )


def order_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate region and product name. The result is null if either is null."""
    return _select_per_order(
        spark, data_dir, caption=F.concat("region", F.lit(": "), "product_name")
    )


def amounts_in_other_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each amount to an integer (truncated), to one decimal place (rounded) and to a string."""
    amount = F.col("amount")
    return _select_per_order(
        spark,
        data_dir,
        whole=amount.cast("int"),
        tenths=amount.cast("decimal(10,1)"),
        text=amount.cast("string"),
    )


def quoted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount with a 10% markup, the amount plus a flat fee, and its fractional part."""
    amount = F.col("amount")
    return _select_per_order(
        spark,
        data_dir,
        raised=scale_money(amount, Decimal("1.1")),
        with_fee=(amount + Decimal("4.90")).cast("decimal(11,2)"),
        cents=(amount % 1).cast(MONEY_TYPE),
    )


def audit_lots(
    spark: SparkSession, data_dir: str, num_lots: int = 10, seed: int = 42
) -> DataFrame:
    """Assign each order to a reproducible pseudo-random lot for audit sampling."""
    return _select_per_order(
        spark, data_dir, lot=draw(F.col("row_id"), "audit lot", seed, num_lots)
    )


def payment_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute due dates: 60 days after the order date for amounts above 500.00, otherwise 30."""
    term_days = F.when(F.col("amount") > 500, 60).otherwise(30)
    return _select_per_order(
        spark, data_dir, due_date=F.date_add("order_date", term_days)
    )


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order date as year and month. Spark's year pattern is yyyy; it rejects YYYY."""
    return _select_per_order(
        spark, data_dir, order_month=year_month(F.col("order_date"))
    )


def orders_with_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with typed defaults. A Decimal default avoids casting the amount to floating point."""
    defaults = {
        "customer_id": 0,
        "order_date": date(1970, 1, 1),
        "amount": Decimal("0.00"),
        "region": "UNKNOWN",
    }
    filled_columns = {
        name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
    }
    return _select_per_order(spark, data_dir, **filled_columns)


def orders_with_read_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an audit timestamp, which is identical for all rows of a query."""
    return _select_per_order(spark, data_dir, read_at=F.current_timestamp())


def order_row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row id as it appears in change reports."""
    return _select_per_order(spark, data_dir, row_label=row_label(F.col("row_id")))


def orders_for_role(
    spark: SparkSession, data_dir: str, role: str = "US_ANALYST"
) -> DataFrame:
    """Apply the policies as SQL functions, passing the caller's role as a query parameter."""
    for policy in (AMOUNT_MASK, REGION_ACCESS):
        policy.create_function(spark)
    return spark.sql(
        "SELECT :role AS role_name, row_id, amount_mask(:role, amount) AS amount, region "
        "FROM {orders} WHERE region_access(:role, region)",
        {"role": role},
        orders=ORDERS.load(spark, data_dir),
    )
