"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from rowtide.sources.parquet import PLAIN_WRITE_OPTIONS, write_parquet
from rowtide.sources.storage import Folder

SCRATCH_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str = "work") -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{scratch_root(spark)}/rowtide/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables materialized within this context.

    Without this cleanup, a long-running stream would fill the scratch directory.
    """
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            Folder(spark, path).remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the ``metrics`` plus the row count, keyed as ``rows``."""
    path = scratch_location(rows.sparkSession)
    observed_metrics = write_parquet(
        rows, path, metrics=metrics, encoding=PLAIN_WRITE_OPTIONS
    )
    if (created_paths := _scoped_scratch_paths.get()) is not None:
        created_paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observed_metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, freezes nondeterministic results, and gives the optimizer accurate
    size statistics for choosing a join strategy.
    """
    return materialize_with_metrics(rows)[0]


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-pass computation, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with short_lived_scratch(spark):
        return outer_context.run(materialize, compute())


def run_in_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``stages`` in order, materializing each result. After each write, delete that stage's
    scratch tables and the previous result, so at most two results are stored at a time.
    """
    spark, previous_paths = rows.sparkSession, []
    for stage in stages:
        path = scratch_location(spark)
        with short_lived_scratch(spark):
            result_df = stage(rows)
            write_parquet(result_df, path, encoding=PLAIN_WRITE_OPTIONS)
        for previous_path in previous_paths:
            Folder(spark, previous_path).remove()
        rows = spark.read.schema(result_df.schema).parquet(path)
        previous_paths = [path]
    return rows
