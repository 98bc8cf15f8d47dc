"""Diff two snapshots of a table, or reconcile a table with its replica."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.pairs import images_differ
from rowtide.operators.rows import row_image
from rowtide.operators.skew import repeat_rows


def diff_snapshots_by_id(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the net changes between two snapshots as pairs. ``row_id`` must be unique in each."""
    old_images = old_df.select("row_id", row_image(columns).alias("old"))
    new_images = new_df.select("row_id", row_image(columns).alias("new"))
    return old_images.join(new_images, "row_id", "full").filter(images_differ())


def diff_signed_rows(signed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows to insert and delete, given ``sign`` -1 for old rows and 1 for new rows.

    Without row ids, an update is indistinguishable from a delete plus an unrelated insert, so
    ``is_update`` is always false.
    """
    net_counts = (
        signed_df.groupBy(*columns)
        .agg(F.sum("sign").alias("net"))
        .filter(F.col("net") != 0)
    )
    actions_df = net_counts.select(
        F.when(F.col("net") > 0, "INSERT").otherwise("DELETE").alias("change_action"),
        F.lit(False).alias("is_update"),
        *columns,
        F.abs("net").alias("copies"),
    )
    return repeat_rows(actions_df, "copies")


def diff_snapshots_by_value(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Diff two snapshots by column values only, taking duplicate rows into account."""
    signed_old_df = old_df.select(*columns, F.lit(-1).alias("sign"))
    return diff_signed_rows(
        signed_old_df.union(new_df.select(*columns, F.lit(1))), columns
    )


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    columns: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Return the keys whose rows differ between source and target, with counts and sums per side.

    ``status`` is MISSING (source only), EXTRA (target only) or DIFFERENT. Rows are aggregated by
    value and then by key, which avoids a many-to-many join on keys with many rows.
    """
    from_source = F.col("from_source")
    combined_df = source_df.select(
        key, *columns, F.lit(True).alias("from_source")
    ).union(target_df.select(key, *columns, F.lit(False)))
    totals_by_value = (
        combined_df.filter(F.col(key).isNotNull())
        .groupBy(key, *columns)
        .agg(
            F.count_if(from_source).alias("source_rows"),
            F.count_if(~from_source).alias("target_rows"),
            F.sum(F.when(from_source, F.col(amount_col))).alias("source_amount"),
            F.sum(F.when(~from_source, F.col(amount_col))).alias("target_amount"),
        )
    )
    metric_fields = [
        field for field in totals_by_value.schema if field.name not in (key, *columns)
    ]
    totals_by_key = totals_by_value.groupBy(key).agg(
        F.max(F.col("source_rows") != F.col("target_rows")).alias("unequal"),
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in metric_fields
        ),
    )
    status = (
        F.when(F.col("target_rows") == 0, "MISSING")
        .when(F.col("source_rows") == 0, "EXTRA")
        .otherwise("DIFFERENT")
    )
    return totals_by_key.filter("unequal").select(
        key, status.alias("status"), *(field.name for field in metric_fields)
    )
