"""Jobs that sync a downstream copy of the orders table, keyed by ``order_id`` rather than row id."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import feed
from rowtide.operators.diff import reconcile
from rowtide.operators.evolution import RUN_TIME_EXPR, SchemaChange, write_timestamp
from rowtide.operators.merge import find_merge_hazards, build_cdc_merge_clauses
from rowtide.operators.pairs import to_stream_rows
from rowtide.operators.rows import has_non_null_key, get_latest_per_key
from rowtide.operators.skew import apply_join_hint, join_lookup
from rowtide.plans.orders import NOMINAL_RUN_TIME
from rowtide.session import run_in_parallel
from rowtide.sources.inputs import CHANGES, ORDER_COLUMNS, ORDERS, TARGET
from rowtide.sources.scratch import materialize_with_metrics, scratch_location
from rowtide.tables.backlog import Backlog, backlog
from rowtide.tables.change_stream import ChangeStream
from rowtide.tables.keyed_sync import OFFSETS_FOLDER, KeyedSync
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import KEY_COLUMNS, ROW_LINEAGE, ROWS, Step

KEY = ("order_id",)
VALUES = ("product_name", "amount", "region")
TARGET_COLUMNS = (*KEY, *VALUES, "last_updated")


def open_target(
    spark: SparkSession, initial: str, location: str, upper_case: bool = False
) -> LineageTable:
    """Open the target table at ``location``, loading it from ``initial`` on first use.

    The key is declared but not enforced, and ``last_updated`` defaults to the write timestamp.
    ``upper_case`` uppercases the column names, as in engines that fold unquoted identifiers.
    """
    apply_case = str.upper if upper_case else str
    target = LineageTable.create(
        spark,
        location,
        apply_case(TARGET.schema),
        defaults={apply_case("last_updated"): RUN_TIME_EXPR},
        properties={KEY_COLUMNS: apply_case(",".join(KEY)), ROW_LINEAGE: "false"},
    )
    target.append(TARGET.read(spark, initial), step=Step("load"))
    return target


def _open_with_backlog(
    spark: SparkSession,
    changes: str,
    initial: str,
    target: str,
    commit: int | None = None,
) -> list[LineageTable | Backlog]:
    table = LineageTable(spark, target)
    progress = table.snapshot().progress if table.exists() else {}
    compute_backlog = partial(backlog, CHANGES.read(spark, changes), progress, commit)
    return run_in_parallel(
        spark, partial(open_target, spark, initial, target), compute_backlog
    )


def _net_changes(changes: DataFrame) -> DataFrame:
    net_df = to_stream_rows(feed.net_pairs(changes, ORDER_COLUMNS))
    return net_df.select(
        "row_id", "commit_seq", "change_action", "is_update", *KEY, *VALUES
    )


def _catch_up_changes(pending: Backlog) -> DataFrame:
    """Return the net changes of new commits, plus the latest state of rows with late-arriving changes.

    The target's version of a row with a late change is unknown, so the row is upserted or deleted.
    """
    if pending.revised is None:
        return _net_changes(pending.fresh)
    join_revised_ids = partial(
        join_lookup, lookup=pending.revised.select("row_id").distinct(), on="row_id"
    )
    history_df = pending.revised.union(join_revised_ids(pending.fresh, how="left_semi"))
    latest_df = get_latest_per_key(
        history_df.drop("arrived_at"), ["row_id"], ["commit_seq", "change_type"]
    )
    corrections_df = latest_df.select(
        "row_id", "commit_seq", "change_type", feed.is_insert(), *KEY, *VALUES
    )
    return _net_changes(join_revised_ids(pending.fresh, how="left_anti")).union(
        corrections_df
    )


def merge_stream(
    spark: SparkSession,
    changes: str,
    initial: str,
    target: str,
    run_time: datetime | None = None,
    commit: int | None = None,
) -> LineageTable:
    """Merge unconsumed net changes into the target, then advance its stream offset.

    Consumes the feed up to ``commit``, or to the end, including late-arriving changes for earlier
    commits. Changes with a null key and multiple changes that act on the same key are quarantined.
    A key update orphans the old row; use ``merge_hazard_report`` to detect such keys beforehand.
    """
    table, pending = _open_with_backlog(spark, changes, initial, target, commit)
    clauses = build_cdc_merge_clauses(
        VALUES, {"last_updated": write_timestamp(run_time)}
    )
    table.merge(
        _catch_up_changes(pending),
        KEY,
        clauses,
        quarantine=True,
        step=pending.step,
        run_time=run_time,
    )
    # Progress recorded in the target makes reruns idempotent; the stream only exposes the offset to other readers.
    ChangeStream(spark, f"{target}/{OFFSETS_FOLDER}", "merge").register().consume(
        pending.step.position, lambda *_: None
    )
    table.tidy()
    return table


def replace_by_key(
    spark: SparkSession,
    changes: str,
    initial: str,
    target: str,
    run_time: datetime | None = None,
) -> LineageTable:
    """Delete every key in the net changes, then insert the latest row for each key.

    Unlike a merge, this handles updated and reused keys. Each run processes only the changes added
    since the previous run, so rerunning on an unchanged feed is a no-op.
    """
    table = open_target(spark, initial, target)
    KeyedSync(CHANGES.read(spark, changes), table, KEY).run(run_time=run_time)
    return table


def _schema_changes_by_commit(
    schema_log_df: DataFrame, changes: DataFrame
) -> dict[int, list[SchemaChange]]:
    """Group schema changes by commit. Added columns use ``column_type``, falling back to the feed's type."""
    feed_types = {name.lower(): data_type for name, data_type in changes.dtypes}
    by_commit = {}
    for row in schema_log_df.orderBy("after_commit", "change_no").toLocalIterator():
        data_type = row.asDict().get("column_type") or feed_types.get(
            row.column_name.lower(), "string"
        )
        change = SchemaChange(row.change_kind, row.column_name, row.new_name, data_type)
        by_commit.setdefault(row.after_commit, []).append(change)
    return by_commit


def sync_by_key(
    spark: SparkSession,
    changes: str,
    target: str,
    key: Sequence[str],
    run_time: datetime | None = None,
    source_rows: str | None = None,
    commit: int | None = None,
    schema_changes: str | None = None,
) -> int:
    """Sync any keyed table with a change feed by replacing the changed keys, and return the new offset.

    ``source_rows`` is a snapshot of the source from before the feed began. It is read once and lets
    a key fall back to a pre-existing row with that key. Column matching is case-insensitive.

    ``schema_changes`` is the source's log of added, dropped and renamed columns to apply to the target.
    Its columns are change_no, after_commit, change_kind, column_name, new_name and optionally column_type.
    """
    initial = None if source_rows is None else spark.read.parquet(source_rows)
    changes_df = spark.read.option("mergeSchema", True).parquet(changes)
    ddl_by_commit = (
        None
        if schema_changes is None
        else _schema_changes_by_commit(spark.read.parquet(schema_changes), changes_df)
    )
    return KeyedSync(
        changes_df, LineageTable.open(spark, target), key, initial, ddl_by_commit
    ).run(commit, run_time)


def backfill(
    spark: SparkSession,
    orders: str,
    initial: str,
    target: str,
    run_time: datetime | None = None,
) -> LineageTable:
    """Append orders whose key is missing from the target, keeping the highest row id per key."""
    table = open_target(spark, initial, target)
    source_df = (
        ORDERS.read(spark, orders)
        .filter(has_non_null_key(KEY))
        .select("row_id", *KEY, *VALUES)
    )
    existing_keys_df = apply_join_hint(
        table.read().select(*KEY).distinct(), table.snapshot().count(ROWS)
    )
    missing_df = get_latest_per_key(source_df, KEY, ["row_id"]).join(
        existing_keys_df, list(KEY), "left_anti"
    )
    table.append(missing_df.drop("row_id"), run_time=run_time)
    return table


def resync(
    spark: SparkSession,
    orders: str,
    initial: str,
    target: str,
    run_time: datetime | None = None,
) -> LineageTable:
    """Rewrite only the keys that ``target_reconciliation`` would report as mismatched.

    Use this to repair a target that has drifted or whose stream has gone stale.
    """
    table = open_target(spark, initial, target)
    source_df = ORDERS.read(spark, orders)
    mismatches_df = reconcile(source_df, table.read(), "order_id", VALUES, "amount")
    keys_df, metrics = materialize_with_metrics(mismatches_df.select(*KEY))
    replacements_df = join_lookup(
        source_df.select(*KEY, *VALUES),
        keys_df,
        KEY,
        "left_semi",
        count=metrics["rows"],
    )
    table.replace_keys(
        keys_df, replacements_df, count=metrics["rows"], run_time=run_time
    )
    return table


def _run_target_job(
    job: Callable[..., LineageTable],
    spark: SparkSession,
    source_path: str,
    data_dir: str,
) -> DataFrame:
    table = job(
        spark,
        source_path,
        TARGET.path(data_dir),
        scratch_location(spark),
        NOMINAL_RUN_TIME,
    )
    return table.read().select(*TARGET_COLUMNS)


def cdc_merge_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after a single merge of the entire change stream."""
    return _run_target_job(merge_stream, spark, CHANGES.path(data_dir), data_dir)


def apply_changes_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after replacing every changed key."""
    return _run_target_job(replace_by_key, spark, CHANGES.path(data_dir), data_dir)


def recurring_keyed_merge(
    spark: SparkSession, data_dir: str, commits: Sequence[int] = (50, 100, 150)
) -> DataFrame:
    """Sync a target with uppercase column names hourly, to each of ``commits`` and then to the end of the feed."""
    target = open_target(
        spark, TARGET.path(data_dir), scratch_location(spark), upper_case=True
    )
    sync = KeyedSync(
        CHANGES.load(spark, data_dir), target, KEY, ORDERS.load(spark, data_dir)
    )
    for hours, commit in enumerate([*commits, None], 1):
        sync.run(commit, NOMINAL_RUN_TIME + timedelta(hours=hours))
    return target.read().select(
        *(F.col(name.upper()).alias(name) for name in TARGET_COLUMNS)
    )


def target_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after backfilling missing orders."""
    return _run_target_job(backfill, spark, ORDERS.path(data_dir), data_dir)


def target_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after resyncing it to match the source orders on every key."""
    return _run_target_job(resync, spark, ORDERS.path(data_dir), data_dir)


def target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that are missing, extra or different in the target."""
    source_df = ORDERS.load(spark, data_dir)
    target_df = TARGET.load(spark, data_dir)
    return reconcile(source_df, target_df, "order_id", VALUES, "amount")


def merge_hazard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that a merge on ``order_id`` would lose, orphan or match more than once."""
    return find_merge_hazards(
        feed.net_pairs(CHANGES.load(spark, data_dir), ORDER_COLUMNS), "order_id"
    )
