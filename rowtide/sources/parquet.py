"""Write Parquet directories and collect write metrics, never overwriting existing data."""

import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Parquet v2 pages delta-encode row ids and positions, so they take almost no space. These values
# do not repeat, so attempting dictionary encoding first would only slow the write.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("row_id", "row_pos", "prior_row_pos")
    },
}
# Fastest to write, and the file size is a good estimate of the data's in-memory size.
PLAIN_WRITE_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "false"}


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    metrics: Mapping[str, Column] | None = None,
    encoding: Mapping[str, str] = COMPACT_WRITE_OPTIONS,
    partition_by: Sequence[str] = (),
    bucket_by: tuple[int, str] | None = None,
) -> dict[str, Any]:
    """Write ``rows`` to a new directory and return the ``metrics`` plus the row count, keyed as ``rows``.

    Metrics are aggregated in the write tasks, so they need no second pass and retried tasks are
    counted once. ``bucket_by``, a (bucket count, column) pair, writes one sorted file per bucket.
    A catalog table that declares this bucketing can be joined on that column without a shuffle.
    """
    rows = rows if bucket_by is None else rows.repartition(*bucket_by)
    metric_exprs = {"rows": F.count(F.lit(1)), **(metrics or {})}
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    writer = observed_df.write.mode("errorifexists").options(**encoding)
    if bucket_by is None:
        writer.parquet(path, partitionBy=list(partition_by) or None)
    else:
        # Spark only supports bucketed writes to tables. This one is external, so dropping it keeps the files.
        temp_table_name = f"buckets_{uuid.uuid4().hex}"
        writer.bucketBy(*bucket_by).sortBy(bucket_by[1]).saveAsTable(
            temp_table_name, "parquet", path=path
        )
        rows.sparkSession.sql(f"DROP TABLE {temp_table_name}")
    return observation.get
