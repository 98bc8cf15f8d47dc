"""Schema evolution: reading tables across added, dropped and renamed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import feed, records
from rowtide.operators.evolution import (
    SchemaChange,
    add_column,
    drop_column,
    migrate_schema,
    check_name_portability,
    rename_column,
)
from rowtide.operators.pairs import to_stream_rows
from rowtide.operators.records import SchemaHistory
from rowtide.sources.inputs import (
    BATCHES,
    CHANGES,
    OBJECTS,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    ORDERS,
    SCHEMA_CHANGES,
)
from rowtide.sources.scratch import scratch_location
from rowtide.tables.snapshot import Step
from rowtide.tables.table import Table

# Maps a commit to the schema changes applied after it.
Migrations = dict[int, Sequence[SchemaChange]]

RENAMES: Migrations = {
    0: (rename_column("amount", "net_amount"), rename_column("region", "market")),
    100: (rename_column("net_amount", "order_total"),),
}
DROP_AND_ADD: Migrations = {
    0: (drop_column("product_name"),),
    100: (add_column("product_name", "string"),),
}
SLIM_ORDERS_MIGRATION = (
    drop_column("customer_id"),
    drop_column("order_date"),
    rename_column("amount", "net_amount"),
    add_column("loyalty_tier", "string"),
)


def archive_versions(
    spark: SparkSession, orders: str, changes: str, output: str, migrations: Migrations
) -> Table:
    """Append every version of every order to a table, applying schema migrations between batches.

    Each batch is written with the schema current at the time. Migrations never rewrite existing batches.
    """
    table = Table.create(
        spark, output, f"row_id bigint, commit_seq bigint, {ORDER_SCHEMA}"
    )
    initial_df = ORDERS.read(spark, orders).withColumn("commit_seq", F.lit(0))
    inserts_df = CHANGES.read(spark, changes).filter(feed.is_insert())
    versions_df = feed.deduplicate_changes(inserts_df, ORDER_COLUMNS)
    table.append(initial_df, step=Step("load"))

    # Map each table column to its source column in the change feed, tracking renames.
    column_mapping = {name: name for name in initial_df.columns}
    commits = sorted({0, *migrations})
    for after, until in zip(commits, [*commits[1:], None], strict=True):
        for change in migrations.get(after, ()):
            source_column = column_mapping.pop(change.name, change.name)
            if change.kind != "DROP" and source_column in versions_df.columns:
                column_mapping[change.new_name or change.name] = source_column
        table.alter(*migrations.get(after, ()), step=Step("schema", after))
        batch_df = feed.filter_commit_range(versions_df, after, until)
        renamed_df = batch_df.select(
            [
                F.col(source_column).alias(name)
                for name, source_column in column_mapping.items()
            ]
        )
        table.append(renamed_df, step=Step("batch", after))
    return table


def _build_archive(
    spark: SparkSession, data_dir: str, migrations: Migrations
) -> DataFrame:
    orders_path = ORDERS.path(data_dir)
    changes_path = CHANGES.path(data_dir)
    return archive_versions(
        spark, orders_path, changes_path, scratch_location(spark), migrations
    ).read()


def load_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SchemaHistory]:
    return BATCHES.load(spark, data_dir), SchemaHistory.read(
        SCHEMA_CHANGES.load(spark, data_dir)
    )


def rename_column_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read batches written before and after three column renames, using the latest column names."""
    archive_df = _build_archive(spark, data_dir, RENAMES)
    return archive_df.select(
        "row_id", "commit_seq", "order_id", "order_total", "market"
    )


def drop_column_readd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table after dropping and re-adding ``product_name``; the old values are not restored."""
    archive_df = _build_archive(spark, data_dir, DROP_AND_ADD)
    return archive_df.select(
        "row_id", "commit_seq", "order_id", "amount", "product_name"
    )


def changes_across_schema_change(
    spark: SparkSession,
    data_dir: str,
    migration: Sequence[SchemaChange] = SLIM_ORDERS_MIGRATION,
) -> DataFrame:
    """Return the net changes since the initial load, across a schema ``migration``.

    Both snapshots are migrated to the new schema first, so the migration itself produces no change rows.
    """
    orders_df = migrate_schema(ORDERS.load(spark, data_dir), migration)
    changes_df = migrate_schema(CHANGES.load(spark, data_dir), migration)
    return to_stream_rows(
        feed.build_changed_state_pairs(
            orders_df, changes_df, orders_df.drop("row_id").columns
        )
    )


def schema_sync_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cells using the schema as of the latest data commit, ignoring later schema changes."""
    batches_df, history = load_records(spark, data_dir)
    visible_fields = history.fields(feed.last_commit(batches_df))
    wide_df = history.project(
        batches_df, records.by_id(field.id for field in visible_fields), "record_id"
    )
    return records.unpivot_records(wide_df, visible_fields)


def schema_column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's rename and drop history, with its non-null value count."""
    return records.summarize_column_history(*load_records(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values whose column name was not in the schema at write time."""
    return records.stray_cells(*load_records(spark, data_dir))


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each catalog column name for an engine that uppercases unquoted identifiers."""
    return check_name_portability(
        OBJECTS.load(spark, data_dir), "object_id", "column_names"
    )
