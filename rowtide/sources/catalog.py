"""Register Parquet directories as external tables in the Spark catalog for other readers to query."""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.functions.names import quoted, quote_sql_string


def _drop_external_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type != "EXTERNAL":
            raise ValueError(
                f"{name} exists as a {table_type} table and will not be replaced"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace the external table ``name`` at ``location``, and return it.

    Replacing an external table drops its catalog entry but keeps its files. Managed tables and
    views are never replaced, because dropping them would lose their data or definition.
    """
    _drop_external_table(spark, name)
    properties_sql = ", ".join(
        f"{quote_sql_string(k)} = {quote_sql_string(v)}"
        for k, v in (properties or {}).items()
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet "
        f"LOCATION {quote_sql_string(location)} {f'TBLPROPERTIES ({properties_sql})' if properties_sql else ''}",
        {"name": name},
    )
    return spark.table(name)


def register_partitions(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_column: str,
) -> None:
    """Like ``register_table``, for a ``location`` with Hive-style ``column=value`` partitions.

    The table is built under a staging name first, so readers never see an incomplete set of partitions.
    """
    staging_args = {"draft": f"{name}_{uuid.uuid4().hex}"}
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:draft) ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({quoted(partition_column)}) LOCATION {quote_sql_string(location)}",
        staging_args,
    )
    try:
        spark.catalog.recoverPartitions(staging_args["draft"])
        _drop_external_table(spark, name)
        spark.sql(
            "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:name)",
            {**staging_args, "name": name},
        )
    finally:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:draft)", staging_args)


def register_buckets(
    spark: SparkSession,
    name: str,
    location: str,
    schema: str,
    num_buckets: int,
    bucket_column: str,
) -> None:
    """Register bucketed ``write_parquet`` output at ``location`` as a table, unless the table exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) USING parquet CLUSTERED BY ({quoted(bucket_column)}) "
        f"SORTED BY ({quoted(bucket_column)}) INTO {num_buckets} BUCKETS LOCATION {quote_sql_string(location)}",
        {"name": name},
    )


def unregister_tables(
    spark: SparkSession, database: str, prefix: str, keep: Collection[str]
) -> None:
    """Drop external tables whose names start with ``prefix``, except those in ``keep``. No files are deleted."""
    for table in spark.sql(
        f"SHOW TABLES IN {quoted(database)} LIKE {quote_sql_string(prefix + '*')}"
    ).collect():
        if table.tableName not in keep:
            _drop_external_table(spark, f"{quoted(database)}.{quoted(table.tableName)}")
