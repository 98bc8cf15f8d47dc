"""UPDATE and DELETE as DataFrame transformations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted, resolve_name


def matches(condition: Column) -> Column:
    """Evaluate ``condition`` with SQL WHERE semantics, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def assign(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Update existing columns, preserving their types. Every expression sees the pre-update row."""
    assignments = {
        resolve_name(name, df.columns): value for name, value in assignments.items()
    }
    updated_columns = {
        name: value.cast(df.schema[name].dataType)
        for name, value in assignments.items()
    }
    if where is not None:
        updated_columns = {
            name: F.when(where, value).otherwise(F.col(quoted(name)))
            for name, value in updated_columns.items()
        }
    return df.withColumns(updated_columns)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows that remain after deleting those that match ``condition``."""
    return df.filter(~matches(condition))
