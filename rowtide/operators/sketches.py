"""Approximate aggregates using fixed-size sketches, for sizing work on data too large to count exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8 percent; low cardinalities are nearly exact.
HLL_BITS = 14
QUANTILE_ACCURACY = 2_000
MERGE_FAN_IN = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values, including empty strings, into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_BITS
    )


def approx_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(column))


def approx_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Aggregate to approximate quantiles: input values with a relative rank error of at most 1 / QUANTILE_ACCURACY."""
    return F.percentile_approx(value, list(probabilities), QUANTILE_ACCURACY)


def approx_distinct_rollup(
    df: DataFrame, outer_col: str, inner_col: str, **columns_by_alias: str
) -> DataFrame:
    """Estimate distinct counts per ``outer_col`` and ``inner_col``, with subtotals per ``outer_col``.

    Subtotal rows are flagged ``overall``. They merge the group sketches, so each row is sketched only once.
    """
    sketches_df = df.groupBy(outer_col, inner_col).agg(
        *(
            distinct_sketch(column).alias(name)
            for name, column in columns_by_alias.items()
        )
    )
    return sketches_df.groupingSets(
        [[outer_col, inner_col], [outer_col]], outer_col, inner_col
    ).agg(
        (F.grouping(inner_col) == 1).alias("overall"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in columns_by_alias
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``min_fraction`` of the rows, in one pass.

    Values below half that threshold are never reported, and the count error is less than a quarter of it.
    Sketches are merged in two stages so that no single task receives a sketch from every scan task.
    """
    max_items_tracked = math.ceil(16 / min_fraction)
    sketches_df = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN))).agg(
        F.count(F.lit(1)).alias("_rows"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {max_items_tracked})").alias(name)
            for name in columns
        ),
    )
    # Group by a constant so that empty input returns no rows instead of merging zero sketches.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.sum("_rows").alias("_rows"),
        *(
            F.expr(f"approx_top_k_combine({name}, {max_items_tracked})").alias(name)
            for name in columns
        ),
    )
    top_k_per_column = F.array(
        *(
            F.struct(
                F.lit(name).alias("key_column"),
                F.expr(
                    f"approx_top_k_estimate({name}, {math.ceil(2 / min_fraction) + 1})"
                ).alias("_top"),
            )
            for name in columns
        )
    )
    candidates_df = merged_df.select("_rows", F.inline(top_k_per_column)).select(
        "_rows", "key_column", F.inline("_top")
    )
    is_heavy_hitter = F.col("item").isNotNull() & (
        F.col("count") >= 0.75 * min_fraction * F.col("_rows")
    )
    return candidates_df.filter(is_heavy_hitter).select(
        "key_column",
        F.col("item").alias("key_value"),
        F.col("count").alias("approx_rows"),
    )
