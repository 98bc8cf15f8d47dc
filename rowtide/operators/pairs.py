"""Changes as pairs of before and after images, and conversions to the formats that consumers read.

A pair has the struct columns ``old`` and ``new``. A pair with only ``new`` is an insert, with only
``old`` a delete, and with both an update, or a carry-over if they are equal. One row per change keeps
both images together through filters and joins; they are split into two rows only on output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted


def has_old_image() -> Column:
    return F.col("old").isNotNull()


def has_new_image() -> Column:
    return F.col("new").isNotNull()


def has_both_images() -> Column:
    return has_old_image() & has_new_image()


def images_differ() -> Column:
    """Return a null-safe inequality predicate, false for carry-overs and pairs with no images."""
    return ~F.col("old").eqNullSafe(F.col("new"))


def count_change_types() -> list[Column]:
    """Return aggregate expressions that count pairs by change type."""
    return [
        F.count_if(~has_old_image() & has_new_image()).alias("inserts"),
        F.count_if(has_both_images() & images_differ()).alias("updates"),
        F.count_if(has_old_image() & ~has_new_image()).alias("deletes"),
        F.count_if(has_both_images() & ~images_differ()).alias("carry_overs"),
    ]


def _explode_images(
    pairs_df: DataFrame,
    label_col: str,
    old_label: Column,
    new_label: Column,
    *extra_cols: Column,
) -> DataFrame:
    images = F.array(
        F.struct(old_label.alias(label_col), F.col("old").alias("_image")),
        F.struct(new_label.alias(label_col), F.col("new").alias("_image")),
    )
    passthrough_cols = [name for name in pairs_df.columns if name not in ("old", "new")]
    exploded_df = pairs_df.select(
        *passthrough_cols, F.inline(images), *extra_cols
    ).filter(F.col("_image").isNotNull())
    return exploded_df.select("*", "_image.*").drop("_image")


def to_stream_rows(pairs_df: DataFrame) -> DataFrame:
    """Return one row per image, with ``change_action`` (DELETE or INSERT) and an ``is_update`` flag."""
    return _explode_images(
        pairs_df,
        "change_action",
        F.lit("DELETE"),
        F.lit("INSERT"),
        has_both_images().alias("is_update"),
    )


def to_changelog_rows(pairs_df: DataFrame) -> DataFrame:
    """Return one row per image, with ``change_type`` INSERT, DELETE, UPDATE_BEFORE or UPDATE_AFTER."""
    return _explode_images(
        pairs_df,
        "change_type",
        F.when(has_new_image(), "UPDATE_BEFORE").otherwise("DELETE"),
        F.when(has_old_image(), "UPDATE_AFTER").otherwise("INSERT"),
    )


def get_column_changes(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per changed column of each update, with the old and new values cast to strings."""
    column_diffs = []
    for name in columns:
        old = F.col(f"old.{quoted(name)}")
        new = F.col(f"new.{quoted(name)}")
        column_diff = F.struct(
            F.lit(name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        column_diffs.append(F.when(~old.eqNullSafe(new), column_diff))
    passthrough_cols = [name for name in pairs_df.columns if name not in ("old", "new")]
    changes_df = pairs_df.filter(has_both_images()).select(
        *passthrough_cols, F.inline(F.array(*column_diffs))
    )
    return changes_df.filter(F.col("column_name").isNotNull())
