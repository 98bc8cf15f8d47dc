"""Exact data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.names import quoted
from rowtide.operators.rows import has_non_null_key
from rowtide.sources.literals import create_local_df


def compute_column_metrics(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count nulls, distinct values, duplicates and rule violations for each column in ``rules``.

    All columns are profiled in a single scan, with partial aggregation before the shuffle.
    """
    cells = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(quoted(name)).cast("string").alias("value"),
                (~rule).alias("breaks"),
            )
            for name, rule in rules.items()
        )
    )
    value_counts_df = (
        df.select(F.inline(cells)).groupBy("column_name", "value", "breaks").count()
    )
    # Zero-count rows keep every column in the report even when the table is empty.
    zero_counts_df = create_local_df(
        df.sparkSession, ((n, 0) for n in rules), "column_name string, count long"
    )
    has_value = F.col("value").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            count_rows_where(~has_value).alias("null_values"),
            F.count("value").alias("distinct_values"),
            (count_rows_where(has_value) - F.count("value")).alias("repeated_values"),
            count_rows_where(has_value & F.col("breaks")).alias("violations"),
        )
    )


def find_key_violations(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return null and duplicate keys with their row count and number of distinct versions of ``columns``."""
    key_counts_df = (
        df.groupBy(*key, *columns)
        .count()
        .groupBy(*key)
        .agg(
            F.sum("count").alias("key_rows"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
    )
    violation = F.when(~has_non_null_key(key), "NULL_KEY").when(
        F.col("key_rows") > 1, "DUPLICATE_KEY"
    )
    checked_df = key_counts_df.select(
        *key, violation.alias("violation"), "key_rows", "distinct_versions"
    )
    return checked_df.filter(F.col("violation").isNotNull())


@dataclass(frozen=True)
class LineageAudit:
    rows: int
    rows_without_id: int
    repeated_ids: int
    next_row_id: int | None

    @property
    def stream_mode(self) -> str:
        """DEFAULT if updates and deletes can be captured, INSERT_ONLY if row ids are missing or duplicated."""
        return "INSERT_ONLY" if self.rows_without_id or self.repeated_ids else "DEFAULT"


def audit_lineage(df: DataFrame) -> LineageAudit:
    """Check that every row has a unique, non-null ``row_id``.

    Only that column is read, and adjacent ids are packed into 64-bit bitmaps before the shuffle.
    """
    bit_mask = F.expr("shiftleft(1L, cast(row_id & 63 AS int))")
    buckets_df = df.groupBy(F.shiftright("row_id", 6)).agg(
        F.count(F.lit(1)).alias("total"),
        F.count("row_id").alias("with_id"),
        F.bit_count(F.bit_or(bit_mask)).alias("ids"),
        F.max("row_id").alias("highest"),
    )
    sums = (F.coalesce(F.sum(name), F.lit(0)) for name in ("total", "with_id", "ids"))
    total_rows, rows_with_id, distinct_ids, max_id = buckets_df.agg(
        *sums, F.max("highest")
    ).first()
    next_row_id = None if max_id is None else max_id + 1
    return LineageAudit(
        total_rows, total_rows - rows_with_id, rows_with_id - distinct_ids, next_row_id
    )
