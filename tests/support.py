"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet dataset in the directory."""
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    return db


def fetch(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as db:
        return pa.table(db.sql(sql))


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.12g}") if math.isfinite(value) else str(value)
    return value.timestamp() if isinstance(value, datetime) else value


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def to_tuples(table: pa.Table) -> list[tuple]:
    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return list(zip(*columns, strict=True))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, order and types match the DuckDB result, and that rows match as a multiset."""
    actual = result_df.toArrow()
    expected = fetch(data_dir, sql)
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows = Counter(to_tuples(actual))
    expected_rows = Counter(to_tuples(expected))
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, so that comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def read_file_contents(directory: str) -> dict[str, bytes]:
    """Read every file under a local directory, so that tests can check that none was modified or deleted."""
    paths = Path(directory.removeprefix("file:")).rglob("*")
    return {str(path): path.read_bytes() for path in paths if path.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def planned_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the FileScan plan lines, including paths, of each DataFrame observed or collected in the block."""
    scans, df_class = [], type(spark.range(0))

    def record_scans(method):
        def wrapper(df, *args):
            scans.extend(
                line
                for line in get_physical_plan(df).splitlines()
                if "FileScan" in line
            )
            return method(df, *args)

        return wrapper

    with ExitStack() as patches:
        for name in ("observe", "collect"):
            patches.enter_context(
                mock.patch.object(df_class, name, record_scans(getattr(df_class, name)))
            )
        yield scans
