"""Data quality checks on orders, and approximate statistics for sizing merges and refreshes."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import MONEY_TYPE, seconds_between, utc_date
from rowtide.operators import feed, quality, sketches
from rowtide.operators.marks import live_rows
from rowtide.operators.rows import union_all
from rowtide.operators.skew import join_lookup
from rowtide.plans.merge_on_read import load_rows_and_delete_marks
from rowtide.plans.targets import KEY, VALUES
from rowtide.sources.inputs import CHANGES, COMMITS, ORDERS, TARGET


def build_order_quality_rules() -> dict[str, Column]:
    """Return the validity predicate for each order column."""

    def is_nonempty_and_trimmed(column_name: str) -> Column:
        text = F.col(column_name)
        return (text != "") & ~text.startswith(" ") & ~text.endswith(" ")

    return {
        "order_id": F.col("order_id") >= 1,
        "customer_id": F.col("customer_id") >= 1,
        "order_date": F.col("order_date").between(date(2024, 1, 1), date(2026, 12, 31)),
        "product_name": is_nonempty_and_trimmed("product_name"),
        "amount": F.col("amount") >= 0,
        "region": is_nonempty_and_trimmed("region"),
    }


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicate values and rule violations for each order column."""
    return quality.compute_column_metrics(
        ORDERS.load(spark, data_dir), build_order_quality_rules()
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate order ids in the source and target tables."""
    return union_all(
        quality.find_key_violations(dataset.load(spark, data_dir), KEY, VALUES).select(
            F.lit(dataset.name).alias("table_name"), "*"
        )
        for dataset in (ORDERS, TARGET)
    )


def approx_change_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct rows and customers in the change feed per day, by region and overall."""
    changes = CHANGES.load(spark, data_dir).withColumn(
        "arrival_day", utc_date(F.col("arrived_at"))
    )
    distinct_counts = sketches.approx_distinct_rollup(
        changes,
        "arrival_day",
        "region",
        approx_rows="row_id",
        approx_customers="customer_id",
    )
    return distinct_counts.select(
        "arrival_day",
        F.col("overall").alias("all_regions"),
        "region",
        "approx_rows",
        "approx_customers",
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 lag between a commit and the arrival of its changes, per writer."""
    deduplicated_changes = feed.deduplicate_changes(
        CHANGES.load(spark, data_dir), ["arrived_at"]
    )
    lag = seconds_between(F.col("committed_at"), F.col("arrived_at"))
    percentiles = (50, 95, 99)
    quantiles = sketches.approx_quantiles(
        lag, [percentile / 100 for percentile in percentiles]
    )
    return (
        join_lookup(deduplicated_changes, COMMITS.load(spark, data_dir), "commit_seq")
        .groupBy("writer_name")
        .agg(
            F.count(F.lit(1)).alias("change_rows"),
            F.max(lag).alias("max_seconds"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find order and customer ids in at least ``share`` of the change feed, which would skew a merge."""
    return sketches.find_heavy_hitters(
        CHANGES.load(spark, data_dir), ["order_id", "customer_id"], share
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile live rows, distinct orders and products, and amount quantiles per region in one pass."""
    # Use integer cents, which the sketch's floating-point values represent exactly.
    quantiles_in_cents = sketches.approx_quantiles(
        (F.col("amount") * 100).cast("long"), [0.5, 0.95]
    )
    median, p95 = (
        (quantiles_in_cents[i] * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)
        for i in range(2)
    )
    return (
        live_rows(*load_rows_and_delete_marks(spark, data_dir))
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("live_rows"),
            sketches.approx_distinct("order_id").alias("approx_orders"),
            sketches.approx_distinct("product_name").alias("approx_products"),
            median.alias("median_amount"),
            p95.alias("p95_amount"),
        )
    )
