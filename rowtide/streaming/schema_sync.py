"""Replicate a stream of records with an evolving schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.operators.records import SchemaHistory
from rowtide.sources.inputs import BATCHES, SCHEMA_CHANGES
from rowtide.sources.scratch import scratch_location
from rowtide.streaming.runner import AVAILABLE_NOW, Pace, follow
from rowtide.tables.records import RecordReplica
from rowtide.tables.snapshot import OWNER, Step


def replicate_records(
    spark: SparkSession,
    batches_path: str,
    schema_changes_path: str,
    replica_path: str,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
) -> RecordReplica:
    """Stream record batches into a replica, applying each schema change with the first data that uses it."""
    table = RecordReplica.create(
        spark, replica_path, StructType(), properties={OWNER: "record replica"}
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        table.take(
            batch_df,
            SchemaHistory.read(SCHEMA_CHANGES.read(spark, schema_changes_path)),
            step,
        )

    follow(
        spark,
        BATCHES,
        batches_path,
        checkpoint,
        process_batch,
        trigger,
        lambda df: df.drop("steward_flag"),
    )
    return table


def stream_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica after processing the full stream, using the schema of the latest data commit."""
    scratch_dir = scratch_location(spark)
    schema_changes_path = SCHEMA_CHANGES.path(data_dir)
    replica = replicate_records(
        spark,
        BATCHES.path(data_dir),
        schema_changes_path,
        f"{scratch_dir}/table",
        f"{scratch_dir}/checkpoint",
    )
    return replica.as_lists(
        SchemaHistory.read(SCHEMA_CHANGES.read(spark, schema_changes_path))
    )
