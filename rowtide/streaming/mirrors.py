"""Replicate external tables with arbitrary schemas, keys and change feed formats."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.names import quoted, quote_sql_string
from rowtide.operators import feed
from rowtide.operators.evolution import (
    SchemaChange,
    SchemaHistory,
    align_to_schema,
    diff_schemas,
)
from rowtide.operators.rows import union_all
from rowtide.session import run_in_parallel
from rowtide.sources.inputs import (
    CHANGES,
    DELETE_MARKS,
    GOVERNANCE_LOG,
    ORDER_SCHEMA,
    ORDERS,
    STORED_ROWS,
    Dataset,
)
from rowtide.sources.literals import create_local_df
from rowtide.sources.scratch import scratch_location
from rowtide.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from rowtide.tables.replica import BUCKETED, TIEBREAK_FIRST, Replica
from rowtide.tables.replica_view import register_view
from rowtide.tables.snapshot import Step

# Progress key that records which source commit the replica's schema corresponds to.
SCHEMA_STEP = "columns of commit"


@dataclass(frozen=True)
class Feed:
    """A file-based change feed with a declared schema and SQL expressions that interpret each change.

    For each key, the change with the highest ``order`` wins, then the highest ``tiebreak`` (both
    integers), then the one where ``present`` is true. The defaults describe a raw change feed.
    """

    dataset: Dataset
    location: str
    order: str = "commit_seq"
    tiebreak: str = "0"
    present: str = "change_type = 'INSERT'"

    def versions(
        self, spark: SparkSession, columns: Sequence[str], trigger: Pace
    ) -> DataFrame:
        changes_df = self.dataset.stream(spark, self.location, trigger.files_per_batch)
        return changes_df.select(
            *(quoted(name) for name in columns if name in changes_df.columns),
            F.expr(self.order).cast("long").alias("commit_seq"),
            F.expr(self.tiebreak).cast("long").alias("tiebreak"),
            F.expr(self.present).alias("present"),
        )


@dataclass(frozen=True)
class LinkedTable:
    """An external table to replicate. ``initial`` is the path of its initial snapshot, if it has one."""

    name: str
    schema: str
    key: Sequence[str]
    feeds: Sequence[Feed]
    initial: str | None = None


def _ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {quote_sql_string(location)}",
        {"name": database},
    )


def link_database(
    spark: SparkSession,
    tables: Sequence[LinkedTable],
    output_path: str,
    database: str,
    trigger: Pace = AVAILABLE_NOW,
) -> dict[str, Replica]:
    """Sync a replica of each table and register it in ``database`` as a view with the table's name.

    Each table runs as a separate stream with its own checkpoint. Key comparison is null-safe.
    Replicas are bucketed by key, so reading a view shuffles only the changes not yet compacted.
    """
    _ensure_database(spark, database, output_path)

    def sync_table(table: LinkedTable) -> Replica:
        reader = spark.read.schema(table.schema)
        initial_df = (
            reader.parquet(table.initial)
            if table.initial
            else create_local_df(spark, [], table.schema)
        )
        base_path = f"{output_path}/{table.name}"
        properties = {**TIEBREAK_FIRST, BUCKETED: "true"}
        replica = Replica.seeded(
            spark,
            f"{base_path}/table",
            initial_df,
            table.key,
            f"link of {table.name}",
            properties,
        )
        refresh_view = partial(register_view, replica, database, table.name)

        def process_batch(batch_df: DataFrame, step: Step) -> None:
            replica.apply(batch_df, step=step)
            refresh_view()

        refresh_view()
        changes_df = union_all(
            source.versions(spark, initial_df.columns, trigger)
            for source in table.feeds
        )
        run_stream(changes_df, f"{base_path}/position", process_batch, trigger)
        return replica

    replicas = run_in_parallel(spark, *(partial(sync_table, table) for table in tables))
    return {
        table.name: replica for table, replica in zip(tables, replicas, strict=True)
    }


def link_table(
    spark: SparkSession,
    name: str,
    schema: str,
    key_columns: Sequence[str],
    changes_path: str,
    output_path: str,
    database: str,
    initial_path: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> Replica:
    """Sync a replica of a single table whose feed has the table's columns plus commit_seq and change_type."""
    dataset = Dataset(name, f"commit_seq bigint, change_type string, {schema}")
    table = LinkedTable(
        name, schema, key_columns, [Feed(dataset, changes_path)], initial_path
    )
    return link_database(spark, [table], output_path, database, trigger)[name]


def settle_link(
    spark: SparkSession, name: str, output_path: str, database: str
) -> None:
    """Compact a linked table's pending changes into its buckets, e.g. before a read-heavy workload."""
    replica = Replica.open(spark, f"{output_path}/{name}/table")
    replica.settle()
    _ensure_database(spark, database, output_path)
    register_view(replica, database, name)


def _read_version(
    spark: SparkSession,
    schema_history: SchemaHistory,
    version: int,
    files: Sequence[str],
    target_commit: int,
) -> DataFrame:
    """Read the changes in ``files`` written with schema ``version`` and align them to the schema at ``target_commit``."""
    writer_schema = schema_history.versions[version]
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.type}" for field in writer_schema
    )
    # The stream reports files as URIs but the reader expects glob patterns, so decode and escape them.
    paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files)
    changes_df = spark.read.schema(
        f"commit_seq bigint, change_type string, {columns_ddl}"
    ).parquet(*paths)
    filtered_df = changes_df.filter(schema_history.version() == version).withColumn(
        "present", feed.is_insert()
    )
    return align_to_schema(
        filtered_df,
        writer_schema,
        schema_history.at(target_commit),
        keep=["commit_seq", "present"],
    )


def mirror_table(
    initial_df: DataFrame,
    changes_path: str,
    key_columns: Sequence[str],
    schema_changes: Mapping[int, Sequence[SchemaChange]],
    replica_path: str,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
) -> Replica:
    """Sync a keyed replica of a table, applying both row changes and schema changes.

    Files at ``changes_path`` contain ``commit_seq``, ``change_type`` and the table's columns at write
    time. ``schema_changes`` is keyed by the commit after which the changes take effect. The replica
    applies a schema change when it first sees a later commit, without rewriting any rows. Changes may
    arrive out of order, and a dropped column may be re-added with a different type.
    """
    spark = initial_df.sparkSession
    schema_history = SchemaHistory(initial_df.schema, schema_changes)
    table = Replica.seeded(
        spark, replica_path, initial_df, key_columns, "evolving mirror"
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        # Safe to collect: the stream already holds the batch's file names in memory.
        files_by_version = (
            batch_df.groupBy("version")
            .agg(F.collect_set("file"), F.max("commit_seq"))
            .collect()
        )
        if not files_by_version:
            return
        schema_commit = table.snapshot().progress.get(SCHEMA_STEP, 0)
        latest_commit = max(
            schema_commit, *(commit for _, _, commit in files_by_version)
        )
        if statements := diff_schemas(
            schema_history.at(schema_commit), schema_history.at(latest_commit)
        ):
            table.alter(*statements, step=Step(SCHEMA_STEP, latest_commit))
        aligned_dfs = (
            _read_version(spark, schema_history, version, files, latest_commit)
            for version, files, _ in files_by_version
        )
        table.apply(union_all(aligned_dfs), step=step)

    commits_df = Dataset("changes", "commit_seq bigint").stream(
        spark, changes_path, trigger.files_per_batch
    )
    commit_files_df = commits_df.withColumns(
        {"file": F.col("_metadata.file_path"), "version": schema_history.version()}
    )
    run_stream(commit_files_df, checkpoint, process_batch, trigger)
    return table


def lakehouse_tables(data_dir: str) -> list[LinkedTable]:
    """Return three tables with different feed formats: CDC rows, data files with delete markers, and a statement log."""
    orders_feed = Feed(CHANGES, CHANGES.path(data_dir))
    inserts_feed = Feed(
        STORED_ROWS, STORED_ROWS.path(data_dir), order="1", present="true"
    )
    deletes_feed = Feed(
        DELETE_MARKS, DELETE_MARKS.path(data_dir), order="2", present="false"
    )
    governance_feed = Feed(
        GOVERNANCE_LOG,
        GOVERNANCE_LOG.path(data_dir),
        "unix_micros(logged_at)",
        "event_id",
        "is_set",
    )
    stored_schema = f"file_id bigint, row_pos bigint, row_id bigint, {ORDER_SCHEMA}"
    rules_schema = "object_id bigint, column_name string, rule_kind string, rule_name string, tag_value string"
    return [
        LinkedTable(
            "ORDERS", ORDERS.schema, ["row_id"], [orders_feed], ORDERS.path(data_dir)
        ),
        LinkedTable(
            "STORED",
            stored_schema,
            ["file_id", "row_pos"],
            [inserts_feed, deletes_feed],
        ),
        LinkedTable(
            "RULES",
            rules_schema,
            ["object_id", "column_name", "rule_kind", "rule_name"],
            [governance_feed],
        ),
    ]


def linked_database_sync(
    spark: SparkSession, data_dir: str, database: str = "linked"
) -> DataFrame:
    """Sync the three lakehouse tables to the end of their feeds and return the union of their replicas."""
    replicas = link_database(
        spark, lakehouse_tables(data_dir), scratch_location(spark), database
    )
    views = {name: spark.table(f"{quoted(database)}.{name}") for name in replicas}
    combined_df = union_all(
        view.withColumn("table_name", F.lit(name)) for name, view in views.items()
    )
    leading_columns = ("table_name", "row_id", "file_id", "row_pos")
    return combined_df.select(
        *leading_columns,
        *(name for name in combined_df.columns if name not in leading_columns),
    )


def settled_replica_query(
    spark: SparkSession,
    data_dir: str,
    compact_until: int = 100,
    region: str = "US",
    database: str = "settled",
) -> DataFrame:
    """Query one region's orders through the SQL view of a partially compacted replica. Commits up to
    ``compact_until`` are compacted into buckets, and later ones remain as pending changes.
    """
    scratch_dir = scratch_location(spark)
    orders_df = ORDERS.load(spark, data_dir)
    changes_df = CHANGES.load(spark, data_dir)
    replica = Replica.seeded(
        spark,
        f"{scratch_dir}/table",
        orders_df,
        ["row_id"],
        "orders mirror",
        {BUCKETED: "true"},
    )
    versions_df = feed.to_row_versions(changes_df, orders_df.drop("row_id").columns)
    replica.apply(feed.filter_commit_range(versions_df, until=compact_until))
    replica.settle()
    replica.apply(feed.filter_commit_range(versions_df, after=compact_until))
    _ensure_database(spark, database, scratch_dir)
    register_view(replica, database, "orders")
    return spark.sql(
        f"SELECT * FROM {quoted(database)}.orders WHERE region = :region",
        {"region": region},
    )
