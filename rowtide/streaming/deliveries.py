"""Streaming jobs that process each record exactly once, even when it is redelivered."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import MONEY_TOTAL_TYPE, sum_or_zero
from rowtide.operators import feed
from rowtide.operators.evolution import conform_to_schema
from rowtide.operators.pairs import to_stream_rows
from rowtide.operators.rows import union_all
from rowtide.plans.loading import ingest, open_delivered_orders
from rowtide.plans.orders import ORDER_ROW_COLUMNS
from rowtide.session import run_in_parallel
from rowtide.sources.inputs import ARRIVALS, CHANGES, ORDER_COLUMNS, ORDER_SCHEMA
from rowtide.sources.scratch import scratch_location
from rowtide.streaming.runner import AVAILABLE_NOW, Pace, follow
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import OWNER, QUARANTINE, ROWS, Snapshot, Step
from rowtide.tables.table import Table

INBOX_SCHEMA = f"row_id bigint, commit_seq bigint, change_type string, {ORDER_SCHEMA}"
RATES_SCHEMA = (
    "window_start timestamp, region string, insert_rows bigint, delete_rows bigint, "
    f"net_amount {MONEY_TOTAL_TYPE}"
)
COUNTED_CHANGES = "counted"

# Starting commit offset (exclusive) for each consumer.
CONSUMER_OFFSETS = {"audit": 0, "billing": 100, "search": 180}


def follow_arrivals(
    spark: SparkSession,
    arrivals: str,
    table: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> LineageTable:
    """Append incoming orders with gapless ids, using one commit per micro-batch."""
    orders = open_delivered_orders(spark, table)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        ingest(orders, batch_df, step=step)
        orders.pack(ROWS, QUARANTINE)

    follow(spark, ARRIVALS, arrivals, checkpoint, process_batch, pace)
    return orders


def deliver_to_consumer(
    spark: SparkSession,
    changes: str,
    inbox: str,
    checkpoint: str,
    start_offset: int,
    pace: Pace = AVAILABLE_NOW,
) -> Table:
    """Append each change after commit ``start_offset`` to a consumer's inbox table exactly once."""
    table = Table.create(
        spark, inbox, INBOX_SCHEMA, properties={OWNER: "consumer inbox"}
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        table.append(table.unseen(batch_df, feed.CHANGE_KEY, ROWS), step=step)
        table.pack(ROWS)

    def filter_after_offset(stream_df: DataFrame) -> DataFrame:
        return feed.filter_commit_range(stream_df, after=start_offset).drop(
            "arrived_at"
        )

    follow(
        spark, CHANGES, changes, checkpoint, process_batch, pace, filter_after_offset
    )
    return table


def read_inbox(inbox: Table) -> DataFrame:
    """Read an inbox as change rows, pairing each update's DELETE and INSERT even across micro-batches."""
    return to_stream_rows(feed.changed_pairs(inbox.read(), ORDER_COLUMNS))


def deliver_to_consumers(
    spark: SparkSession,
    changes: str,
    output: str,
    consumers: Mapping[str, int] = CONSUMER_OFFSETS,
    pace: Pace = AVAILABLE_NOW,
) -> dict[str, Table]:
    """Run one stream per consumer, each with its own offset. A failed stream does not stop the others."""

    def run_consumer(name: str, start_offset: int) -> Table:
        consumer_dir = f"{output}/{quote(name, safe='')}"
        return deliver_to_consumer(
            spark,
            changes,
            f"{consumer_dir}/inbox",
            f"{consumer_dir}/checkpoint",
            start_offset,
            pace,
        )

    inboxes = run_in_parallel(
        spark, *(partial(run_consumer, *consumer) for consumer in consumers.items())
    )
    return dict(zip(consumers, inboxes, strict=True))


def maintain_change_rates(
    spark: SparkSession,
    changes: str,
    output: str,
    checkpoint: str,
    window: str = "20 minutes",
    pace: Pace = AVAILABLE_NOW,
) -> Table:
    """Maintain insert counts, delete counts and net amounts per region and arrival-time ``window``.

    Processed changes are stored alongside the totals for deduplication. This replaces streaming
    state, which would have to hold the entire feed because there is no watermark.
    """
    table = Table.create(
        spark, output, RATES_SCHEMA, properties={OWNER: f"rates per {window}"}
    )

    def update_totals(batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        new_changes_part = table.stage(
            COUNTED_CHANGES, table.unseen(batch_df, feed.CHANGE_KEY, COUNTED_CHANGES)
        )
        is_insert = feed.is_insert()
        deltas_df = table.scan([new_changes_part]).select(
            F.window("arrived_at", window)["start"].alias("window_start"),
            "region",
            is_insert.cast("long").alias("insert_rows"),
            (~is_insert).cast("long").alias("delete_rows"),
            F.when(is_insert, F.col("amount"))
            .otherwise(-F.col("amount"))
            .alias("net_amount"),
        )
        totals_df = (
            union_all([table.scan(snapshot.parts_of(ROWS), snapshot.fields), deltas_df])
            .groupBy("window_start", "region")
            .agg(
                F.sum("insert_rows"),
                F.sum("delete_rows"),
                sum_or_zero(F.col("net_amount")),
            )
        )
        totals_part = table.stage(
            ROWS,
            conform_to_schema(totals_df, snapshot.fields, by_position=True),
            snapshot.fields,
        )
        return snapshot.next_commit().adding(new_changes_part).replacing(totals_part)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        table.commit(partial(update_totals, batch_df), step)
        table.pack(COUNTED_CHANGES)

    def select_required_columns(stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*feed.CHANGE_KEY, "arrived_at", "region", "amount")

    follow(
        spark,
        CHANGES,
        changes,
        checkpoint,
        process_batch,
        pace,
        select_required_columns,
    )
    return table


def stream_insert_only_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested orders after processing the entire arrivals stream."""
    work_dir = scratch_location(spark)
    table = follow_arrivals(
        spark, ARRIVALS.path(data_dir), f"{work_dir}/table", f"{work_dir}/checkpoint"
    )
    return table.read().select("arrival_id", *ORDER_ROW_COLUMNS)


def stream_consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes delivered to each consumer after processing the entire feed."""
    inboxes = deliver_to_consumers(
        spark, CHANGES.path(data_dir), scratch_location(spark)
    )
    return union_all(
        read_inbox(inbox).select(F.lit(name).alias("consumer"), "*")
        for name, inbox in inboxes.items()
    )


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert counts, delete counts and net amounts per region and 20-minute window for the entire feed."""
    work_dir = scratch_location(spark)
    changes = CHANGES.path(data_dir)
    return maintain_change_rates(
        spark, changes, f"{work_dir}/table", f"{work_dir}/checkpoint"
    ).read()
