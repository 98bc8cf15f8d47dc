"""Tests for streaming jobs with out-of-order input, multiple micro-batches, restarts and batch replay."""

import random
import time
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowtide.operators.records import SchemaHistory
from rowtide.operators.rows import union_all
from rowtide.plans.orders import ORDER_ROW_COLUMNS
from rowtide.plans.orders_sql import ORDER_COLUMNS_SQL, VALID_ARRIVALS
from rowtide.plans.targets import TARGET_COLUMNS
from rowtide.sources.inputs import (
    ARRIVALS,
    BATCHES,
    CHANGES,
    ORDERS,
    SCHEMA_CHANGES,
    TARGET,
)
from rowtide.streaming import (
    deliveries,
    deliveries_sql,
    replicas,
    replicas_sql,
    schema_sync,
    schema_sync_sql,
)
from rowtide.streaming.runner import Pace
from rowtide.tables import replica as replica_module
from rowtide.tables.replica import PENDING, SETTLED, Replica
from rowtide.tables.snapshot import QUARANTINE, ROWS
from tests.lakehouses import write, write_lakehouse
from tests.support import assert_matches_sql, to_multiset, fetch, to_tuples

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


class StreamHarness:
    """Feeds one edge-case dataset to a streaming job as four files of randomly ordered rows."""

    def __init__(self, spark, tables: dict, data_dir: str, work_dir: Path):
        self.spark = spark
        self.tables = tables
        self.data_dir = data_dir
        self.feed, self.table, self.checkpoint = (
            str(work_dir / name) for name in ("feed", "table", "checkpoint")
        )
        self.folder = work_dir
        self.orders = ORDERS.path(data_dir)

    def run(self, dataset, job, between=lambda first_result: None):
        """Run the job on two files, delete the last checkpoint commit to simulate a crash, then add the rest and rerun."""
        rows = list(self.tables[dataset])
        random.Random(4).shuffle(rows)
        for file_index in (0, 1):
            write(dataset, rows[file_index::4], f"{self.feed}/{file_index}.parquet")
        between(job())
        for commit_file in self.folder.rglob("commits/1"):
            commit_file.unlink()
            commit_file.with_name(".1.crc").unlink()
        for file_index in (2, 3):
            write(dataset, rows[file_index::4], f"{self.feed}/{file_index}.parquet")
        return job()

    def check(self, result_df, sql: str) -> None:
        assert_matches_sql(result_df, self.data_dir, sql)

    def count(self, sql: str) -> int:
        return to_tuples(fetch(self.data_dir, f"SELECT count(*) FROM ({sql})"))[0][0]


def mirror(rig: StreamHarness) -> None:
    paths = (rig.orders, rig.feed, rig.table, rig.checkpoint)
    replica = rig.run(
        CHANGES, lambda: replicas.mirror_orders(rig.spark, *paths, ONE_FILE_PER_BATCH)
    )
    rig.check(
        replica.read().withColumnRenamed("commit_seq", "last_commit"),
        replicas_sql.LINKED_MIRROR_SYNC,
    )
    assert replica.snapshot().commit_seq == 4
    assert replica.snapshot().parts_of(SETTLED)


def enriched(rig: StreamHarness) -> None:
    paths = (rig.orders, rig.feed, rig.table, rig.checkpoint)
    table = rig.run(
        CHANGES, lambda: replicas.follow_enriched(rig.spark, *paths, files_per_batch=1)
    )
    rig.check(table.read().drop("commit_seq"), replicas_sql.STREAM_ENRICHED_REFRESH)
    refreshes = replicas.refresh_log(table).collect()
    assert [refresh.batch_id for refresh in refreshes] == [0, 1, 2, 3]
    assert max(refresh.source_commit for refresh in refreshes) == 250


def keyed_target(rig: StreamHarness) -> None:
    paths = (rig.feed, TARGET.path(rig.data_dir), rig.table, rig.checkpoint)
    target = rig.run(
        CHANGES,
        lambda: replicas.stream_into_target(rig.spark, *paths, ONE_FILE_PER_BATCH),
    )
    rig.check(target.read().select(*TARGET_COLUMNS), replicas_sql.STREAM_MERGE_TARGET)
    null_key_sql = "SELECT DISTINCT *, 'NULL_KEY' AS reason FROM order_changes WHERE order_id IS NULL"
    rig.check(target.read_beside(QUARANTINE), null_key_sql)


def region_summary(rig: StreamHarness) -> None:
    paths = (rig.orders, rig.feed, rig.table, rig.checkpoint)
    summary = rig.run(
        CHANGES,
        lambda: replicas.maintain_region_summary(rig.spark, *paths, ONE_FILE_PER_BATCH),
    )
    rig.check(summary.read(), replicas_sql.STREAM_REGION_SUMMARY)


def governed_replicas(rig: StreamHarness) -> None:
    paths = (rig.orders, rig.feed, rig.table, rig.checkpoint)
    role_replicas = rig.run(
        CHANGES,
        lambda: replicas.maintain_role_replicas(
            rig.spark, *paths, pace=ONE_FILE_PER_BATCH
        ),
    )
    role_dfs = (
        replica.read().select(F.lit(role).alias("role_name"), *ORDER_ROW_COLUMNS)
        for role, replica in role_replicas.items()
    )
    rig.check(union_all(role_dfs), replicas_sql.STREAM_GOVERNED_REPLICAS)
    stored_values_sql = (
        f"SELECT DISTINCT amount, region FROM '{rig.table}/US_ANALYST/*/*/*.parquet'"
    )
    assert set(to_tuples(fetch(rig.data_dir, stored_values_sql))) == {
        (-1, "US"),
        (None, None),
    }


def consumers(rig: StreamHarness) -> None:
    paths = (rig.feed, rig.table)
    inboxes = rig.run(
        CHANGES,
        lambda: deliveries.deliver_to_consumers(
            rig.spark, *paths, pace=ONE_FILE_PER_BATCH
        ),
    )
    inbox_dfs = (
        deliveries.read_inbox(inbox).select(F.lit(name).alias("consumer"), "*")
        for name, inbox in inboxes.items()
    )
    rig.check(union_all(inbox_dfs), deliveries_sql.STREAM_CONSUMER_OFFSETS)
    assert inboxes["audit"].snapshot().count(ROWS) == rig.count(
        "SELECT DISTINCT * FROM order_changes"
    )


def change_rates(rig: StreamHarness) -> None:
    paths = (rig.feed, rig.table, rig.checkpoint)
    rates = rig.run(
        CHANGES,
        lambda: deliveries.maintain_change_rates(
            rig.spark, *paths, pace=ONE_FILE_PER_BATCH
        ),
    )
    rig.check(rates.read(), deliveries_sql.STREAM_CHANGE_RATES)


def ingest(rig: StreamHarness) -> None:
    first_run_ids = []
    table = rig.run(
        ARRIVALS,
        lambda: deliveries.follow_arrivals(
            rig.spark, rig.feed, rig.table, rig.checkpoint, ONE_FILE_PER_BATCH
        ),
        between=lambda first_result: first_run_ids.append(
            to_multiset(first_result.read(), "arrival_id", "row_id")
        ),
    )
    valid_sql = f"SELECT arrival_id, {ORDER_COLUMNS_SQL} FROM {VALID_ARRIVALS}"
    rig.check(table.read().select("arrival_id", *ORDER_ROW_COLUMNS[1:]), valid_sql)
    ids = to_multiset(table.read(), "arrival_id", "row_id")
    assert sorted(row_id for _, row_id in ids) == list(range(len(ids)))
    assert first_run_ids[0] <= ids
    quarantined_count = table.read_beside(QUARANTINE).count()
    assert len(ids) + quarantined_count == rig.count(
        "SELECT DISTINCT arrival_id FROM order_arrivals"
    )


def records(rig: StreamHarness) -> None:
    schema_changes_path = SCHEMA_CHANGES.path(rig.data_dir)
    history = SchemaHistory.read(SCHEMA_CHANGES.read(rig.spark, schema_changes_path))
    sorted_records = sorted(rig.tables[BATCHES], key=lambda record: record[1])
    for file_index, rows in enumerate(
        [
            sorted_records[10:40],
            sorted_records[70:],
            sorted_records[:10] + sorted_records[40:70],
        ]
    ):
        write(BATCHES, rows, f"{rig.feed}/{file_index}.parquet")
        replica = schema_sync.replicate_records(
            rig.spark, rig.feed, schema_changes_path, rig.table, rig.checkpoint
        )
        latest_commit = sorted_records[39 if file_index == 0 else -1][1]
        assert [f.id for f in replica.snapshot().fields] == [
            f.id for f in history.fields(latest_commit)
        ]
    rig.check(replica.as_lists(history), schema_sync_sql.STREAM_SCHEMA_SYNC)


SCENARIOS = [
    mirror,
    enriched,
    keyed_target,
    region_summary,
    governed_replicas,
    consumers,
    change_rates,
    ingest,
    records,
]


@pytest.fixture(scope="module")
def outcomes(
    spark, awkward_tables, awkward_dir, tmp_path_factory
) -> dict[object, Future]:
    """Run all scenarios concurrently, with a low threshold so replicas compact their pending batches early."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(replica_module, "PENDING_PARTS", 3)
        return {
            scenario: pool.submit(
                scenario,
                StreamHarness(
                    spark,
                    awkward_tables,
                    awkward_dir,
                    tmp_path_factory.mktemp("stream"),
                ),
            )
            for scenario in SCENARIOS
        }


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_results_are_independent_of_ordering_batching_and_restarts(outcomes, scenario):
    outcomes[scenario].result()


def test_keeps_records_committed_before_first_column_is_added(spark, tmp_path):
    tables = {
        BATCHES: [(1, 3, None, None)],
        SCHEMA_CHANGES: [(1, 3, "ADD", "later", None)],
    }
    replica_df = schema_sync.stream_schema_sync(
        spark, write_lakehouse(tmp_path, tables)
    )
    assert [tuple(row) for row in replica_df.collect()] == [(1, 3, [], [])]


def test_failing_consumer_does_not_block_other_consumers(spark, awkward_dir, tmp_path):
    (tmp_path / "billing" / "inbox").mkdir(parents=True)
    (tmp_path / "billing" / "inbox" / "in the way").touch()
    with pytest.raises(FileExistsError):
        deliveries.deliver_to_consumers(spark, CHANGES.path(awkward_dir), str(tmp_path))
    assert [path.parts[-4] for path in sorted(tmp_path.rglob("commits/0"))] == [
        "audit",
        "search",
    ]


def test_continuous_refresh_picks_up_new_files(
    spark, awkward_tables, awkward_dir, tmp_path
):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "table")
    paths = (
        ORDERS.path(awkward_dir),
        feed_dir,
        output_dir,
        str(tmp_path / "checkpoint"),
    )
    changes = awkward_tables[CHANGES]
    write(CHANGES, changes[::2], f"{feed_dir}/0.parquet")

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / "checkpoint" / "commits" / str(batch_id)).exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            replicas.follow_enriched, spark, *paths, True, timedelta(seconds=1)
        )
        try:
            wait_for_batch(0)
            Path(write(CHANGES, changes[1::2], tmp_path / "next.parquet")).rename(
                f"{feed_dir}/1.parquet"
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    result_df = future.result().read().drop("commit_seq")
    assert_matches_sql(result_df, awkward_dir, replicas_sql.STREAM_ENRICHED_REFRESH)


def test_small_batches_are_compacted_without_rewriting_base_table(
    spark, home, monkeypatch
):
    monkeypatch.setattr(replica_module, "PENDING_PARTS", 2)
    replica = Replica.seeded(spark, home, spark.range(100), ["id"], "test")
    base_parts = replica.snapshot().parts_of(ROWS)
    for commit, present in [(5, False), (3, True)]:
        replica.apply(
            spark.range(2).withColumns(
                {"commit_seq": F.lit(commit), "present": F.lit(present)}
            )
        )
    snapshot = replica.snapshot()
    assert (snapshot.parts_of(ROWS), len(snapshot.parts_of(PENDING))) == (base_parts, 1)
    assert to_multiset(replica.read(), "id") == to_multiset((n,) for n in range(2, 100))
