"""Table publishing for external engines, scheduled change consumption and history retention."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import feed
from rowtide.operators.pairs import to_stream_rows
from rowtide.operators.skew import join_lookup
from rowtide.plans.admin import read_table
from rowtide.plans.orders import ENRICHED_COLUMNS
from rowtide.plans.refresh import refresh_enriched
from rowtide.sources.inputs import CHANGES, OBJECTS, ORDER_COLUMNS, ORDERS
from rowtide.sources.scratch import scratch_location
from rowtide.tables.lineage import LineageTable
from rowtide.tables.publication import Publication
from rowtide.tables.replica import PENDING, SETTLED, Replica
from rowtide.tables.retained import RetainedFeed
from rowtide.tables.snapshot import Snapshot, Step

log = logging.getLogger(__name__)

DELIVERED, RUN = "delivered", "run"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def publish_table(
    spark: SparkSession, table: str, column: str, output: str, name: str, role: str = ""
) -> DataFrame:
    """Publish a role's view of any table as plain Parquet, partitioned by a column, and list its files.

    Only partitions that changed since the last publication are written. ``output`` holds only the
    current files; superseded files move to a sibling directory with the suffix _history.
    If the table tracks changes and has no policies, changed partitions are detected from its new commits.
    """
    df = read_table(spark, table, role)
    source = LineageTable(spark, table)
    publication = Publication.of(df, output, column)
    if (
        source.snapshot().kind == LineageTable.__name__
        and not source.governance().bindings
    ):
        publication.follow(source, df.columns, name)
    else:
        publication.publish(df, name)
    return publication.files()


def publish_enriched(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    commits: Sequence[int],
    name: str = "enriched_orders",
) -> Publication:
    """Refresh and publish the enriched orders, partitioned by month, at each commit and then at the latest.

    The source table is stored in a sibling directory of ``output`` with the suffix _maintained.
    """
    for publication_number, commit in enumerate([*commits, None], 1):
        table = refresh_enriched(
            spark, orders, changes, f"{output.rstrip('/')}_maintained", commit
        )
        enriched_df = table.read().select("row_id", *ENRICHED_COLUMNS)
        publication = Publication.of(enriched_df, output, "order_month")
        publication.follow(table, enriched_df.columns, name, publication_number)
    return publication


def consume_due_changes(
    spark: SparkSession, orders: str, changes: str, consumer: str, run_at: datetime
) -> Replica:
    """Run one scheduled batch, delivering the net changes that arrived since the last run.

    Batches are selected by arrival time, not commit, so the first run to see a late change delivers it
    and flags it as ``late``. The net changes, consumer state and offset are committed atomically.
    """
    table = Replica.seeded(
        spark, consumer, ORDERS.read(spark, orders), ["row_id"], "scheduled consumer"
    )

    def build_next_snapshot(current: Snapshot) -> Snapshot:
        arrived_df = CHANGES.read(spark, changes).filter(F.col("arrived_at") < run_at)
        if RUN in current.progress:
            arrived_df = arrived_df.filter(
                F.col("arrived_at") >= EPOCH + current.progress[RUN] * MICROSECOND
            )
        batch = table.stage_batch(
            feed.to_row_versions(arrived_df, ORDER_COLUMNS), current
        )
        max_seen_commit = max(
            (
                part.stats["last_commit"] or 0
                for part in current.parts_of(PENDING, SETTLED)
            ),
            default=0,
        )
        net_changes_df = to_stream_rows(
            table.effect(current, batch, ORDER_COLUMNS)
        ).withColumn("run_at", F.lit(run_at))
        is_late = (F.col("commit_seq") <= max_seen_commit).alias("late")
        delivered_df = net_changes_df.select(
            "run_at", "row_id", "change_action", "is_update", is_late, *ORDER_COLUMNS
        )
        return current.next_commit().adding(batch, table.stage(DELIVERED, delivered_df))

    table.commit(build_next_snapshot, Step(RUN, (run_at - EPOCH) // MICROSECOND))
    table.tidy()
    table.pack(DELIVERED)
    return table


def clean_up_feed(
    spark: SparkSession,
    orders: str,
    changes: str,
    objects: str,
    output: str,
    abandoned_below: int = 120,
) -> RetainedFeed:
    """Apply retention to a copy of the orders, their change feed and its streams: drop stale streams,
    then compact the history that no remaining stream needs into a new base snapshot."""
    streams_df = OBJECTS.read(spark, objects).select(
        "object_id", "object_name", "consumed_commit"
    )
    changes_df = CHANGES.read(spark, changes).drop("arrived_at")
    retained_feed = RetainedFeed.copy_of(
        ORDERS.read(spark, orders),
        changes_df,
        streams_df.dropna(subset="consumed_commit"),
        output,
    )
    log.info(
        "the dropped streams are listed in %s",
        retained_feed.drop_streams(abandoned_below).inputFiles(),
    )
    snapshot = retained_feed.expire(otherwise=abandoned_below)
    log.info(
        "the horizon is commit %d, and the next row id %d",
        snapshot.retained_from,
        snapshot.next_row_id,
    )
    return retained_feed


def open_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched orders four times and return each row with the publication that last wrote it."""
    locations = ORDERS.path(data_dir), CHANGES.path(data_dir), scratch_location(spark)
    publication = publish_enriched(spark, *locations, commits=(0, 100, 199))
    partitions_df = publication.contents().select(
        F.col("value").alias("order_month"), "publication_no"
    )
    return join_lookup(publication.read(), partitions_df, "order_month", null_safe=True)


def scheduled_stream_consumption(
    spark: SparkSession, data_dir: str, run_interval: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Consume the entire change feed at a fixed interval and return the net changes delivered."""
    interval_micros = run_interval // MICROSECOND
    arrival_micros = F.unix_micros("arrived_at")
    # Skip intervals with no arrivals, since those runs would deliver nothing.
    run_times_df = (
        CHANGES.load(spark, data_dir)
        .select(
            arrival_micros
            - F.pmod(arrival_micros, F.lit(interval_micros))
            + interval_micros
        )
        .distinct()
    )
    run_batch = partial(
        consume_due_changes,
        spark,
        ORDERS.path(data_dir),
        CHANGES.path(data_dir),
        scratch_location(spark),
    )
    for (run_micros,) in sorted(run_times_df.collect()) or [(0,)]:
        consumer = run_batch(EPOCH + run_micros * MICROSECOND)
    return consumer.read_beside(DELIVERED)


def stream_retention_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run retention cleanup and return the new base snapshot, as BASE rows, with the retained changes."""
    input_paths = (dataset.path(data_dir) for dataset in (ORDERS, CHANGES, OBJECTS))
    retained_feed = clean_up_feed(spark, *input_paths, scratch_location(spark))
    base_df = retained_feed.read().withColumns(
        {"commit_seq": F.lit(retained_feed.horizon), "change_type": F.lit("BASE")}
    )
    combined_df = retained_feed.changes(retained_feed.horizon).unionByName(base_df)
    return combined_df.select("row_id", "commit_seq", "change_type", *ORDER_COLUMNS)
