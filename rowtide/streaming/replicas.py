"""Streaming jobs that maintain replicas and derived tables from the orders change feed."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import MICROS_PER_DAY, floor_div, utc_date
from rowtide.operators import feed
from rowtide.operators.policies import ROLE
from rowtide.operators.rows import has_non_null_key, row_image, union_all
from rowtide.plans.governance import build_orders_governance
from rowtide.plans.orders import ORDER_ROW_COLUMNS, REGION_TOTALS, enrich
from rowtide.plans.targets import KEY, TARGET_COLUMNS, VALUES
from rowtide.session import run_in_parallel
from rowtide.sources.inputs import CHANGES, ORDER_COLUMNS, ORDERS, TARGET
from rowtide.sources.literals import create_local_df
from rowtide.sources.scratch import scratch_location
from rowtide.streaming.lag import refresh_with_target_lag
from rowtide.streaming.runner import AVAILABLE_NOW, STREAM_STEP, Pace, follow
from rowtide.tables.backlog import ARRIVAL
from rowtide.tables.freshness import get_refresh_history
from rowtide.tables.publication import Publication
from rowtide.tables.replica import PENDING, Replica
from rowtide.tables.snapshot import QUARANTINE, Step
from rowtide.tables.summary import MaintainedSummary

ANALYST_ROLES = ("US_ANALYST", "EU_ANALYST")


def _column_selector(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda changes: changes.select(*feed.CHANGE_KEY, *columns)


def mirror_orders(
    spark: SparkSession,
    orders: str,
    changes: str,
    replica_path: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> Replica:
    """Seed a replica with the orders on the first run, then keep it in sync with the change feed."""
    table = Replica.seeded(
        spark, replica_path, ORDERS.read(spark, orders), ["row_id"], "orders mirror"
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        table.apply(feed.to_row_versions(batch_df, ORDER_COLUMNS), step=step)

    follow(
        spark,
        CHANGES,
        changes,
        checkpoint,
        process_batch,
        pace,
        _column_selector(*ORDER_COLUMNS),
    )
    return table


def _init_enriched_table(spark: SparkSession, orders: str, output: str) -> Replica:
    return Replica.seeded(
        spark,
        output,
        enrich(ORDERS.read(spark, orders)),
        ["row_id"],
        "streamed enriched orders",
    )


def follow_enriched(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
    target_lag: timedelta | None = None,
    files_per_batch: int | None = None,
    publish_to: str | None = None,
    name: str = "enriched_orders_live",
) -> Replica:
    """Build the enriched table once, then refresh it from the change feed until caught up or continuously.

    Each refresh records its actual lag and is logged if it misses ``target_lag`` (initially 20 minutes).
    If ``publish_to`` is set, the changed month partitions are then written there as plain Parquet for
    other engines, and the output is registered in the catalog as ``name``.
    """
    table = _init_enriched_table(spark, orders, output)

    def publish() -> None:
        if publish_to is not None:
            enriched_df = table.read().drop("commit_seq")
            Publication.of(enriched_df, publish_to, "order_month").publish(
                enriched_df, name
            )

    changes_df = CHANGES.stream(spark, changes, files_per_batch)
    options = {"continuous": continuous, "afterwards": publish}
    refresh_with_target_lag(
        table, changes_df, checkpoint, enrich, target_lag=target_lag, **options
    )
    return table


def refresh_log(table: Replica) -> DataFrame:
    """Return the commit time and latest source commit of each micro-batch applied to a replica."""
    refreshes = {}
    for snapshot in table.history():
        batch_ids = [
            batch_id
            for name, batch_id in snapshot.progress.items()
            if name.startswith(STREAM_STEP)
        ]
        if batch_ids and snapshot.parts_of(PENDING):
            source_commit = snapshot.parts_of(PENDING)[-1].stats["last_commit"]
            refreshes[snapshot.commit_seq] = (
                batch_ids[-1],
                datetime.fromisoformat(snapshot.written_at),
                source_commit,
            )
    schema = "batch_id bigint, refreshed_at timestamp, source_commit bigint"
    return create_local_df(table.spark, reversed(refreshes.values()), schema)


def stream_into_target(
    spark: SparkSession,
    changes: str,
    initial_path: str,
    target_path: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> Replica:
    """Merge the change feed into a target keyed by ``order_id``. The latest change for each key wins.

    Changes with a null key are quarantined.
    """
    table = Replica.seeded(
        spark, target_path, TARGET.read(spark, initial_path), KEY, "streamed target"
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        versions_df = batch_df.filter(has_non_null_key(KEY)).select(
            *KEY,
            *VALUES,
            F.col("arrived_at").alias("last_updated"),
            "commit_seq",
            feed.is_insert().alias("present"),
            F.col("row_id").alias("tiebreak"),
        )
        null_key_df = table.unseen(
            batch_df.filter(~has_non_null_key(KEY)), feed.CHANGE_KEY, QUARANTINE
        )
        side_outputs = {QUARANTINE: null_key_df.withColumn("reason", F.lit("NULL_KEY"))}
        table.apply(versions_df, step=step, beside=side_outputs)
        table.pack(QUARANTINE)

    follow(spark, CHANGES, changes, checkpoint, process_batch, pace)
    return table


def maintain_region_summary(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    name: str = "orders_summary_live",
) -> MaintainedSummary:
    """Build the per-region summary once, then rewrite it after each micro-batch of the change feed.

    Each version is registered in the catalog as ``name``, as plain Parquet that any engine can read.
    """
    summary = MaintainedSummary(
        spark, output, REGION_TOTALS, ORDERS.read(spark, orders)
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        summary.refresh(batch_df, step)
        summary.register(name)

    summary.register(name)
    follow(
        spark,
        CHANGES,
        changes,
        checkpoint,
        process_batch,
        pace,
        _column_selector(*REGION_TOTALS.inputs),
    )
    return summary


def maintain_role_replicas(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    checkpoint: str,
    roles: Sequence[str] = ANALYST_ROLES,
    pace: Pace = AVAILABLE_NOW,
) -> dict[str, Replica]:
    """Maintain one replica per role, containing only the data that role is allowed to see.

    Values are masked before they are written. A row version hidden from the role becomes a tombstone
    with no values, which deletes the row and stops late-arriving older versions from restoring it.
    """
    governance = build_orders_governance()

    def open_replica(role: str) -> Replica:
        initial_df = governance.view(ORDERS.read(spark, orders), role)
        location = f"{output}/{quote(role, safe='')}"
        return Replica.seeded(
            spark, location, initial_df, ["row_id"], f"{role} replica"
        )

    opened_replicas = run_in_parallel(
        spark, *(partial(open_replica, role) for role in roles)
    )
    replicas = dict(zip(roles, opened_replicas, strict=True))

    def apply_for_role(role: str, batch_df: DataFrame, step: Step) -> None:
        new_image = F.when(feed.is_insert(), row_image(ORDER_COLUMNS))
        masked_df = governance.view_images(
            batch_df.withColumn("new", new_image), ["new"], role
        )
        is_present = F.col("new").isNotNull().alias("present")
        replicas[role].apply(
            masked_df.select("row_id", "commit_seq", is_present, "new.*"), step=step
        )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        run_in_parallel(
            spark, *(partial(apply_for_role, role, batch_df, step) for role in roles)
        )

    follow(
        spark,
        CHANGES,
        changes,
        checkpoint,
        process_batch,
        pace,
        _column_selector(*ORDER_COLUMNS),
    )
    return replicas


def _stream_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str, str]:
    scratch_dir = scratch_location(spark)
    return (
        ORDERS.path(data_dir),
        CHANGES.path(data_dir),
        f"{scratch_dir}/table",
        f"{scratch_dir}/checkpoint",
    )


def linked_mirror_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica after processing the full feed, with the commit that last wrote each row."""
    replica = mirror_orders(spark, *_stream_paths(spark, data_dir))
    return replica.read().withColumnRenamed("commit_seq", "last_commit")


def stream_enriched_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table after processing the full feed."""
    return (
        follow_enriched(spark, *_stream_paths(spark, data_dir))
        .read()
        .drop("commit_seq")
    )


def stream_lag_watch(
    spark: SparkSession, data_dir: str, final_target_lag: timedelta = timedelta(0)
) -> DataFrame:
    """Replay the feed one day at a time and return the row counts and lag of each enriched table refresh.
    The target lag is set to ``final_target_lag`` before the last day to exercise the missed-target alert.
    """
    (orders, _, output, checkpoint), landing_dir = _stream_paths(
        spark, data_dir
    ), scratch_location(spark)
    table = _init_enriched_table(spark, orders, output)
    changes_df = CHANGES.load(spark, data_dir)
    arrival_days_df = changes_df.select(
        floor_div(F.unix_micros("arrived_at"), MICROS_PER_DAY)
    ).distinct()
    days = sorted(day for (day,) in arrival_days_df.collect())
    for day in days:
        start, end = (
            F.timestamp_micros(F.lit(epoch_day * MICROS_PER_DAY))
            for epoch_day in (day, day + 1)
        )
        changes_df.filter(
            (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
        ).write.parquet(landing_dir, "append")
        follow_enriched(
            spark,
            orders,
            landing_dir,
            output,
            checkpoint,
            target_lag=final_target_lag if day == days[-1] else None,
        )
    feed_day = utc_date(F.timestamp_micros(F.col("reached")[ARRIVAL])).alias("feed_day")
    count_columns = (
        f"{kind}_rows" for kind in ("inserted", "deleted", "updated", "table")
    )
    return get_refresh_history(table).select(
        feed_day, *count_columns, "target_seconds", "lag_seconds", "missed_target"
    )


def stream_merge_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed target table after processing the full feed."""
    _, changes, target_path, checkpoint = _stream_paths(spark, data_dir)
    table = stream_into_target(
        spark, changes, TARGET.path(data_dir), target_path, checkpoint
    )
    return table.read().select(*TARGET_COLUMNS)


def stream_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per region after processing the full feed."""
    return maintain_region_summary(spark, *_stream_paths(spark, data_dir)).read()


def stream_governed_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the analyst roles' replicas after processing the full feed."""
    replicas = maintain_role_replicas(spark, *_stream_paths(spark, data_dir))
    return union_all(
        replica.read().select(F.lit(role).alias(ROLE), *ORDER_ROW_COLUMNS)
        for role, replica in replicas.items()
    )
