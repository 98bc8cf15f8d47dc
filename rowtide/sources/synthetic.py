"""Synthetic orders for load tests."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Cardinalities and value distributions of the generated data.
CUSTOMERS = 100_000
FIRST_DAY, DAYS = date(2024, 1, 1), 365
PRODUCTS = 500
LOWEST_CENTS, HIGHEST_CENTS = 1_000, 101_000
REGION_WEIGHTS = {"US-EAST": 8, "US-WEST": 12, "EU-WEST": 9, "AP-SOUTH": 3}

ROWS_PER_TASK = 2_000_000


def draw(key: Column, name: str, seed: int, upper_bound: int) -> Column:
    """Return a uniform pseudorandom integer in ``[0, upper_bound)``, independent for each ``name``.

    The value is a hash of the row's key, so unlike ``rand`` it is deterministic regardless of
    partitioning or task retries.
    """
    return F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), F.lit(name), key), F.lit(upper_bound)
    )


def generate_orders(spark: SparkSession, row_count: int, seed: int = 42) -> DataFrame:
    """Generate orders with ids 0 to ``row_count - 1`` and random customers, dates, amounts and regions."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK
    )
    key = F.col("id")
    cents = LOWEST_CENTS + draw(key, "amount", seed, HIGHEST_CENTS - LOWEST_CENTS + 1)
    weighted_regions = [
        region for region, weight in REGION_WEIGHTS.items() for _ in range(weight)
    ]
    return spark.range(row_count, numPartitions=num_partitions).select(
        key.alias("order_id"),
        draw(key, "customer_id", seed, CUSTOMERS).alias("customer_id"),
        F.date_add(
            F.lit(FIRST_DAY), draw(key, "order_date", seed, DAYS).cast("int")
        ).alias("order_date"),
        F.concat(F.lit("Product-"), (key % PRODUCTS).cast("string")).alias(
            "product_name"
        ),
        (cents.cast("decimal(10,0)") * Decimal("0.01"))
        .cast("decimal(10,2)")
        .alias("amount"),
        F.get(
            F.lit(weighted_regions),
            draw(key, "region", seed, len(weighted_regions)).cast("int"),
        ).alias("region"),
    )
