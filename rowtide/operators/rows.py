"""Common DataFrame and column helpers shared by the other operators."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowtide.functions.names import quoted, resolve_name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def has_non_null_key(key: Sequence[str]) -> Column:
    return all_of(F.col(quoted(name)).isNotNull() for name in key)


def normalize_column_names(df: DataFrame, declared_names: Collection[str]) -> DataFrame:
    """Rename columns to match their spelling in ``declared_names``, using ``resolve_name``."""
    resolved_names = [resolve_name(name, declared_names) for name in df.columns]
    return df if resolved_names == df.columns else df.toDF(*resolved_names)


def row_image(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into a single struct. Compare row images with ``eqNullSafe``."""
    return F.struct(*map(quoted, columns))


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by``.

    Uses an aggregate rather than a window to handle skew: with partial aggregation, even a key
    holding a third of the table shuffles only one row per task.
    """
    value_cols = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    latest_df = df.groupBy(*key).agg(
        F.max(row_image([*order_by, *value_cols])).alias("_last")
    )
    return latest_df.select(*key, "_last.*").select(*map(quoted, df.columns))


def key_range_metrics(df: DataFrame, column: str) -> dict[str, Column]:
    """Return write metrics for the min (``lowest``) and max (``highest``) of an integral column."""
    if not isinstance(df.schema[column].dataType, IntegralType):
        return {}
    return {"lowest": F.min(column), "highest": F.max(column)}


def filter_by_key_range(
    df: DataFrame, column: str, metrics: Mapping[str, Any]
) -> DataFrame:
    """Filter to the range measured by ``key_range_metrics`` so the scan can skip files and row groups."""
    if "lowest" not in metrics:
        return df
    return df.filter(F.col(column).between(metrics["lowest"], metrics["highest"]))
