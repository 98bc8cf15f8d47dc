"""Full and incremental refreshes of derived order tables and summaries.

These jobs track progress by commit. Each run also applies late-arriving changes from earlier
commits, so the result always matches a full rebuild from the change feed.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import MONEY_TOTAL_TYPE
from rowtide.operators import feed
from rowtide.operators.merge import (
    source,
    when_matched_delete,
    when_matched_update,
    when_not_matched_insert,
)
from rowtide.operators.pairs import to_stream_rows
from rowtide.operators.quality import audit_lineage
from rowtide.operators.rows import row_image, union_all
from rowtide.plans.orders import (
    ENRICHED_COLUMNS,
    ENRICHED_SCHEMA,
    ORDER_ROW_COLUMNS,
    REGION_TOTALS,
    enrich,
    open_orders,
)
from rowtide.sources.inputs import CHANGES, ORDER_COLUMNS, ORDERS
from rowtide.sources.scratch import scratch_location
from rowtide.tables.backlog import FEED, backlog
from rowtide.tables.derived import DerivedTable, RefreshResult
from rowtide.tables.freshness import DEFAULT_LAG, lag_property
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import OWNER, ROWS, Snapshot, Step
from rowtide.tables.summary import MaintainedSummary, Measures
from rowtide.tables.table import Table

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = f"region string, total_orders bigint, total_revenue {MONEY_TOTAL_TYPE}"
MONTHLY_SCHEMA = (
    f"region string, order_month string, total_orders bigint, total_revenue {MONEY_TOTAL_TYPE}, "
    "changed_orders bigint"
)
CUSTOMER_TOTALS = Measures(
    ["customer_id"],
    "total_orders",
    {"total_revenue": "amount"},
    {"max_amount": "amount", "last_order_date": "order_date"},
)
REGION_RANGES = Measures(
    ["region"],
    "total_orders",
    maxima={"max_amount": "amount", "last_order_date": "order_date"},
    minima={"min_amount": "amount", "first_order_date": "order_date"},
    distinct={"customers": "customer_id", "products": "product_name"},
)


def rebuild_enriched(
    spark: SparkSession, orders: str, output: str, target_lag: timedelta = DEFAULT_LAG
) -> Table:
    """Fully refresh the enriched table. On failure, its previous contents remain readable."""
    properties = {OWNER: "enriched orders", **lag_property(target_lag)}
    table = Table.create(spark, output, ENRICHED_SCHEMA, properties=properties)
    table.overwrite(enrich(ORDERS.read(spark, orders)).drop("row_id"))
    return table


def refresh_enriched(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    commit: int | None = None,
) -> LineageTable:
    """Refresh the enriched table up to ``commit`` (default: latest). After the initial build, only
    new changes are merged, and only rows whose values differ are written."""
    properties = {OWNER: "incrementally enriched orders"}
    table = LineageTable.create(spark, output, ENRICHED_SCHEMA, properties=properties)
    progress = table.snapshot().progress
    pending = backlog(CHANGES.read(spark, changes), progress, commit)
    if FEED not in progress:
        table.append(
            enrich(
                feed.state_at(ORDERS.read(spark, orders), pending.fresh, ORDER_COLUMNS)
            ),
            step=pending.step,
        )
        return table
    latest_versions = feed.get_latest_versions(
        enrich(pending.changes()), ENRICHED_COLUMNS
    )
    assignments = {name: source(name) for name in ENRICHED_COLUMNS}
    is_changed = ~row_image(ENRICHED_COLUMNS).eqNullSafe(
        F.struct(*(value.alias(name) for name, value in assignments.items()))
    )
    clauses = [
        when_matched_delete(~source("present")),
        when_matched_update(assignments, only_if=is_changed),
        when_not_matched_insert(assignments, source("present")),
    ]
    table.tidy()
    table.merge(latest_versions, ["row_id"], clauses, step=pending.step)
    return table


def _refresh_summary(
    summary: MaintainedSummary, changes: DataFrame, commit: int | None
) -> Snapshot:
    pending = backlog(changes, summary.table.snapshot().progress, commit)
    return summary.refresh(pending.changes(), pending.step)


def refresh_region_summary(
    spark: SparkSession, orders: str, changes: str, output: str, commits: Sequence[int]
) -> DataFrame:
    """Refresh the region summary at each of ``commits`` and return its full refresh history."""
    summary = MaintainedSummary(
        spark, output, REGION_TOTALS, ORDERS.read(spark, orders)
    )
    for commit in sorted(commits):
        _refresh_summary(summary, CHANGES.read(spark, changes), commit)
    populated_snapshots = (
        snapshot for snapshot in summary.table.history() if snapshot.parts
    )
    snapshots_by_commit = {
        snapshot.progress.get(FEED, 0): snapshot for snapshot in populated_snapshots
    }
    return union_all(
        summary.read(snapshot).select(
            F.lit(commit).cast("long").alias("refresh_commit"), "*"
        )
        for commit, snapshot in snapshots_by_commit.items()
    )


def refresh_customer_totals(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    commit: int | None = None,
) -> DataFrame:
    """Refresh and return the per-customer totals and maxima up to ``commit`` (default: latest)."""
    summary = MaintainedSummary(
        spark, output, CUSTOMER_TOTALS, ORDERS.read(spark, orders)
    )
    return summary.read(_refresh_summary(summary, CHANGES.read(spark, changes), commit))


def refresh_region_ranges(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    commit: int | None = None,
) -> DataFrame:
    """Refresh and return the per-region min/max values and distinct customer and product counts
    up to ``commit`` (default: latest)."""
    summary = MaintainedSummary(
        spark, output, REGION_RANGES, ORDERS.read(spark, orders)
    )
    return summary.read(_refresh_summary(summary, CHANGES.read(spark, changes), commit))


def _verify_total(summary: DataFrame, rows: DataFrame) -> None:
    signed_counts = union_all(
        [summary.select("total_orders"), rows.select(F.lit(-1).alias("total_orders"))]
    )
    if count_diff := signed_counts.agg(F.sum("total_orders")).first()[0]:
        raise RuntimeError(f"the summary's counts are off by {count_diff}")


def write_back_summary(
    spark: SparkSession, orders: str, output: str, name: str = "orders_summary"
) -> DataFrame:
    """Overwrite the region summary, register it in the catalog as ``name`` and read it back."""
    source_rows = ORDERS.read(spark, orders)
    table = Table.create(spark, output, SUMMARY_SCHEMA, or_replace=True)
    totals = source_rows.groupBy("region").agg(F.count(F.lit(1)), F.sum("amount"))
    snapshot = table.overwrite(totals, by_position=True)
    published_df = table.register(name)
    _verify_total(published_df, source_rows)
    log.info(
        "%s lies at %s: %s",
        name,
        snapshot.parts_of(ROWS)[0].path,
        published_df.inputFiles(),
    )
    return published_df


def run_end_to_end(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    name: str = "orders_monthly_summary",
) -> DataFrame:
    """Load the orders, capture and apply their changes, enrich them and publish a monthly summary.

    Each stage writes a table under ``output``. A restart skips stages that have already committed.
    """
    step = Step("end to end")
    orders_table = open_orders(spark, orders, f"{output}/orders")
    initial_orders = orders_table.read(as_of=0)
    net_changes = to_stream_rows(
        feed.build_changed_state_pairs(
            initial_orders, CHANGES.read(spark, changes), ORDER_COLUMNS
        )
    )
    changes_table = Table.create(spark, f"{output}/net_changes", net_changes.schema)
    if not changes_table.snapshot().done(step):
        if (audit := audit_lineage(initial_orders)).stream_mode != "DEFAULT":
            raise ValueError(f"the orders lack sound row ids: {audit}")
        changes_table.overwrite(net_changes, step=step)

    net_changes = changes_table.read()
    is_insert = F.col("change_action") == "INSERT"
    rows_to_insert = net_changes.filter(is_insert).select(*ORDER_ROW_COLUMNS)
    keys_to_delete = net_changes.filter(~is_insert).select("row_id")
    orders_table.replace_keys(
        keys_to_delete,
        rows_to_insert,
        count=changes_table.snapshot().count(ROWS),
        step=step,
    )

    current_orders = orders_table.read().select(
        *ORDER_COLUMNS, (F.col("commit_seq") > 0).alias("changed")
    )
    enriched_table = Table.create(
        spark, f"{output}/enriched", f"{ENRICHED_SCHEMA}, changed boolean"
    )
    enriched_table.overwrite(enrich(current_orders), step=step)

    monthly_totals = (
        enriched_table.read()
        .groupBy("region", "order_month")
        .agg(F.count(F.lit(1)), F.sum("amount"), F.count_if("changed"))
    )
    summary_table = Table.create(spark, f"{output}/summary", MONTHLY_SCHEMA)
    summary_table.overwrite(monthly_totals, by_position=True, step=step)
    _verify_total(summary_table.read(), current_orders)
    return summary_table.register(name)


def _aggregate_monthly_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("region", F.col("order_month").alias("period")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("amount").alias("total_revenue")
    )


def _aggregate_yearly_totals(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy(F.substring("period", 1, 4).alias("period")).agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
    )


# Queries in dependency order; each reads the output of the previous one.
REPORTING_CHAIN = {
    "enriched": enrich,
    "monthly": _aggregate_monthly_totals,
    "yearly": _aggregate_yearly_totals,
}


def sync_orders(
    spark: SparkSession,
    orders: str,
    changes: str,
    table: str,
    commit: int | None = None,
) -> LineageTable:
    """Sync the orders table up to ``commit`` (default: latest) in one commit that derived tables can consume."""
    orders_table = open_orders(spark, orders, table)
    progress = orders_table.snapshot().progress
    pending = backlog(CHANGES.read(spark, changes), progress, commit)
    if pending.step.position > progress.get(FEED, 0) or pending.revised is not None:
        rows_to_upsert = (
            feed.get_latest_versions(pending.changes(), ORDER_COLUMNS)
            .filter("present")
            .select(*ORDER_ROW_COLUMNS)
        )
        orders_table.replace_keys(
            pending.changes().select("row_id"), rows_to_upsert, step=pending.step
        )
        orders_table.tidy()
    return orders_table


def refresh_chain(
    spark: SparkSession,
    orders: str,
    changes: str,
    output: str,
    commit: int | None = None,
) -> dict[str, tuple[DerivedTable, RefreshResult]]:
    """Sync the orders up to ``commit`` (default: latest), then refresh each ``REPORTING_CHAIN`` table.

    Each derived table determines whether it can refresh incrementally, and on which key.
    """
    upstream = sync_orders(spark, orders, changes, f"{output}/orders", commit)
    results = {}
    for name, query in REPORTING_CHAIN.items():
        derived = DerivedTable(upstream, f"{output}/{name}", query)
        results[name], upstream = (derived, derived.refresh()), derived.table
        log.info("%s: %s", name, results[name][1])
    return results


def _get_locations(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return ORDERS.path(data_dir), CHANGES.path(data_dir), scratch_location(spark)


def enriched_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its month, after a full refresh."""
    return rebuild_enriched(
        spark, ORDERS.path(data_dir), scratch_location(spark)
    ).read()


def enriched_incremental_refresh(
    spark: SparkSession, data_dir: str, built_at: int = 80, refreshed_to: int = 120
) -> DataFrame:
    """Return the enriched table after an incremental refresh, with each row's refresh action."""
    locations = _get_locations(spark, data_dir)
    refresh_enriched(spark, *locations, built_at)
    table = refresh_enriched(spark, *locations, refreshed_to)
    return table.read().select(
        "row_id", *ENRICHED_COLUMNS, table.last_action().alias("refresh_action")
    )


def region_summary_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per region, read back from the catalog."""
    return write_back_summary(spark, ORDERS.path(data_dir), scratch_location(spark))


def region_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region summary at commit 0 and after an incremental refresh every 50 commits."""
    return refresh_region_summary(
        spark, *_get_locations(spark, data_dir), (50, 100, 150, 200)
    )


def customer_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, revenue, max amount and last order date, refreshed incrementally."""
    return refresh_customer_totals(spark, *_get_locations(spark, data_dir))


def region_ranges_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's min/max amount, first and last order date, and distinct customer and
    product counts, after two refreshes whose updates and deletes retract such values.
    """
    locations = _get_locations(spark, data_dir)
    refresh_region_ranges(spark, *locations, commit=100)
    return refresh_region_ranges(spark, *locations)


def orders_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return order count, revenue and changed orders per region and month."""
    return run_end_to_end(spark, *_get_locations(spark, data_dir))


def any_query_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting chain's monthly and yearly totals, with each table's refresh mode."""
    locations = _get_locations(spark, data_dir)
    refresh_chain(spark, *locations, commit=0)
    results = refresh_chain(spark, *locations)
    totals = union_all(
        derived.read().withColumns(
            {"table_name": F.lit(name), "refresh_mode": F.lit(result.mode)}
        )
        for name, (derived, result) in results.items()
        if name != "enriched"
    )
    return totals.select(
        "table_name",
        "refresh_mode",
        "region",
        "period",
        "total_orders",
        "total_revenue",
    )
