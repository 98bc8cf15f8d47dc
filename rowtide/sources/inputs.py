"""Input datasets of the orders lakehouse and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, order_date date, product_name string, "
    "amount decimal(10,2), region string"
)
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "product_name",
    "amount",
    "region",
)


@dataclass(frozen=True)
class Dataset:
    """A Parquet input with an explicit schema, which avoids reading file footers for schema inference."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under the lakehouse root ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(location)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read ``location``, either a single file or a directory receiving new files, as a stream."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source requires a directory unless the path is a glob pattern.
        parent, separator, basename = location.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{basename}}}")


# Snapshot of the orders table before the change feed begins; row_id is unique and immutable.
ORDERS = Dataset("customer_orders", f"row_id bigint, {ORDER_SCHEMA}")

# Raw change feed of the orders table. An update is a DELETE and an INSERT of the same row_id in one commit.
CHANGES = Dataset(
    "order_changes",
    f"row_id bigint, commit_seq bigint, change_type string, arrived_at timestamp, {ORDER_SCHEMA}",
)
COMMITS = Dataset(
    "commit_log",
    "commit_seq bigint, committed_at timestamp, writer_name string, commit_kind string",
)

# Downstream copy of the orders, keyed by order_id. The key is not enforced.
TARGET = Dataset(
    "orders_target",
    "order_id bigint, product_name string, amount decimal(10,2), region string, "
    "last_updated timestamp",
)

# Raw orders awaiting ingestion, with date and amount as unparsed strings.
ARRIVALS = Dataset(
    "order_arrivals",
    "arrival_id bigint, received_at timestamp, order_id bigint, customer_id bigint, "
    "order_date string, product_name string, amount string, region string",
)

# A merge-on-read table: every row version ever written, plus position deletes for superseded versions.
STORED_ROWS = Dataset(
    "stored_rows",
    f"file_id bigint, row_pos bigint, row_id bigint, commit_seq bigint, {ORDER_SCHEMA}",
)
DELETE_MARKS = Dataset(
    "delete_marks", "file_id bigint, row_pos bigint, commit_seq bigint"
)

# Catalog metadata: tables, derived tables and streams, with their files, policies and tags.
OBJECTS = Dataset(
    "catalog_objects",
    "object_id bigint, object_name string, object_kind string, source_id bigint, "
    "format_version int, next_row_id bigint, target_lag_minutes int, consumed_commit bigint, "
    "column_names array<string>",
)
FILES = Dataset(
    "table_files",
    "file_id bigint, object_id bigint, file_name string, file_size bigint, row_count bigint",
)
GOVERNANCE_LOG = Dataset(
    "governance_log",
    "event_id bigint, logged_at timestamp, object_id bigint, column_name string, "
    "rule_kind string, rule_name string, is_set boolean, tag_value string",
)

# Records stored as (column name, string value) pairs, written under an evolving schema.
BATCHES = Dataset(
    "order_batches",
    "record_id bigint, commit_seq bigint, "
    "cells array<struct<column_name: string, cell_text: string>>, steward_flag boolean",
)
SCHEMA_CHANGES = Dataset(
    "schema_changes",
    "change_no bigint, after_commit bigint, change_kind string, column_name string, "
    "new_name string",
)

# Orders from the sales system. Only the row count is used, to size a load test.
SALES_ORDERS = Dataset("orders", "o_orderkey bigint")
