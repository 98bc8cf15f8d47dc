"""Scalability tests covering data skew, task retries and physical plans."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rowtide.operators import bloom, feed, skew
from rowtide.operators.graph import connected_components
from rowtide.operators.inspection import get_broadcast_threshold, estimated_bytes
from rowtide.operators.marks import live_rows, compute_deleted_ranges
from rowtide.operators.merge import (
    Merge,
    source,
    when_matched_delete,
    when_matched_update,
    when_not_matched_insert,
)
from rowtide.operators.numbering import add_row_numbers, with_running_offset
from rowtide.plans import audits, capture, everyday, governance, merge_on_read, schemas
from rowtide.sources.inputs import DELETE_MARKS, ORDERS
from rowtide.sources.literals import create_local_df
from rowtide.sources.parquet import write_parquet
from rowtide.sources.scratch import materialize, scratch_location, scratch_root
from rowtide.tables.lineage import LineageTable
from rowtide.tables.replica import PENDING, Replica
from tests.support import to_multiset, get_physical_plan

ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def wide(unforgiving):
    """Return a session with 16 shuffle partitions and AQE disabled, so partition sizes can be measured."""
    session = unforgiving.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_once, df.schema)


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(wide, monkeypatch):
    """Return a skewed DataFrame and its lookup table. A third of the rows have key 7 and a sixth a null key."""
    monkeypatch.setattr(skew, "MIN_SKEWED_BYTES", 0)
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 7).when(id_col % 6 != 1, id_col % 5000)
    df = wide.range(ROW_COUNT, numPartitions=32).select(key.alias("k"))
    lookup_df = wide.range(4000).select(
        F.col("id").cast("int").alias("k"), (id_col * 2).alias("v")
    )
    return df, lookup_df.union(create_local_df(wide, [(None, -1)], "k int, v bigint"))


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how, null_safe):
    df, lookup_df = skewed
    join_condition = df.k.eqNullSafe(lookup_df.k) if null_safe else df.k == lookup_df.k
    unsalted_df = df.join(lookup_df, join_condition, how).drop(lookup_df.k)
    salted_df = skew.join_lookup(df, lookup_df, "k", how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df.groupBy(salted_df.columns).count()) == to_multiset(
        unsalted_df.groupBy(unsalted_df.columns).count()
    )


def test_salted_join_distributes_hot_keys(skewed):
    df, lookup_df = skewed
    assert max_partition_rows(df.join(lookup_df, "k", "left")) > ROW_COUNT / 3
    assert (
        max_partition_rows(skew.join_lookup(df, lookup_df, "k", "left")) < ROW_COUNT / 6
    )


def test_salted_join_distributes_hot_key_from_single_partition(wide, skewed):
    _, lookup_df = skewed
    id_col = F.col("id")
    df = wide.range(ROW_COUNT, numPartitions=1).withColumn(
        "k", F.when(id_col % 3 == 0, 7).otherwise(id_col % 5000)
    )
    joined_df = skew.join_lookup(df, lookup_df, "k", "left")
    assert max_partition_rows(joined_df) < ROW_COUNT / 6
    assert joined_df.count() == ROW_COUNT


def test_broadcasts_only_lookups_within_size_limit(spark):
    df = spark.range(10**9)
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.join_lookup(df, spark.range(10), "id")
    )
    assert not skew.can_broadcast(spark.range(10**8))


def test_bulk_delete_is_not_broadcast_despite_small_file_size(spark, home, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100_000)
    replica = Replica.seeded(spark, home, spark.range(200_005), ["id"], "test")
    replica.apply(
        spark.range(200_000).withColumns(
            {"commit_seq": F.lit(1), "present": F.lit(False)}
        )
    )
    deleted_df = replica.versions(replica.snapshot(), PENDING)
    assert estimated_bytes(deleted_df) < get_broadcast_threshold(spark)
    assert not skew.can_broadcast(deleted_df)
    assert "BroadcastHashJoin" not in get_physical_plan(replica.read())
    assert replica.read().count() == 5


def test_lookup_with_unknown_row_count_is_counted_before_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100_000)
    arrays_df = materialize(
        spark.range(50_000).withColumn("names", F.sequence(F.lit(1), F.lit(3)))
    )
    exploded_df = arrays_df.select("id", F.explode("names").alias("name"))
    df = spark.range(10**5).withColumn("name", F.lit(1))
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.join_lookup(df, arrays_df, "id", "left")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        skew.join_lookup(df, exploded_df, ["id", "name"], "left")
    )


def test_repeat_rows_distributes_large_counts_across_tasks(wide):
    counts_df = create_local_df(
        wide, [("hot", 500_001), ("cold", 1), (None, 10_000)], "k string, n bigint"
    )
    repeated_df = skew.repeat_rows(counts_df, "n")
    assert to_multiset(repeated_df.groupBy("k").count()) == to_multiset(counts_df)
    assert max_partition_rows(repeated_df) < 150_000


def test_row_ids_are_consecutive_and_ordered_after_task_retries(spark):
    shuffled_df = spark.range(5000, numPartitions=4).select(
        (F.col("id") * 7919 % 5000).alias("k")
    )
    numbered_df = add_row_numbers(
        fail_first_attempt(shuffled_df), first=-10, order_by=["k"]
    )
    assert to_multiset(numbered_df, "k", "row_id") == to_multiset(
        (k, k - 10) for k in range(5000)
    )


def test_row_ids_are_independent_of_partition_count(wide):
    numbered_df = add_row_numbers(
        wide.range(999, -1, -1, numPartitions=7), order_by=["id"]
    )
    assert to_multiset(numbered_df, "id", "row_id") == to_multiset(
        (n, n) for n in range(1000)
    )


def test_running_offsets_are_contiguous_for_single_large_group(wide):
    df = wide.range(30_000).select(
        "id", F.lit(1).alias("owner"), (F.col("id") % 3).alias("size")
    )
    offsets_df = with_running_offset(df, "owner", "id", "size")
    assert max_partition_rows(offsets_df) < 5000
    expected_offset = 0
    for offset, size in sorted(to_multiset(offsets_df, "offset", "size").elements()):
        assert offset == expected_offset
        expected_offset += size


def test_deleted_ranges_are_merged_across_blocks(spark):
    stored_df = spark.range(200_000).select(
        F.lit(1).alias("file_id"), F.col("id").alias("row_pos")
    )
    deletes_df = stored_df.filter("row_pos NOT IN (9, 131072)").withColumn(
        "commit_seq", F.col("row_pos")
    )
    assert to_multiset(
        compute_deleted_ranges(stored_df, deletes_df),
        "first_pos",
        "last_pos",
        "last_commit",
    ) == to_multiset([(0, 8, 8), (10, 131071, 131071), (131073, 199999, 199999)])


def test_small_merge_avoids_shuffle_and_pushes_down_key_range(spark, sample_dir):
    source_df = create_local_df(spark, [(40,), (44,)], "row_id bigint")
    merge = Merge(
        ORDERS.load(spark, sample_dir), source_df, ["row_id"], [when_matched_delete()]
    )
    plan = get_physical_plan(merge.joined())
    assert "Exchange hashpartitioning" not in plan
    assert "GreaterThanOrEqual(row_id,40), LessThanOrEqual(row_id,44)" in plan


def test_large_merge_bloom_filters_target_before_shuffle_and_joins_once(
    unforgiving, home
):
    unforgiving.range(100_000).selectExpr("int(id) AS k", "id AS v").write.parquet(home)
    source_df = unforgiving.range(0, 110_000, 50).selectExpr("id AS K", "-id AS v")
    values = {"V": source("v")}
    is_even = source("K") % 100 == 0
    clauses = [
        when_matched_delete(is_even),
        when_matched_update(values),
        when_not_matched_insert(values),
    ]
    merge = Merge(unforgiving.read.parquet(home), source_df, ["K"], clauses)
    plan_above_scan, _ = get_physical_plan(merge.joined()).split(home)
    assert plan_above_scan.index("Exchange hashpartitioning") < plan_above_scan.index(
        "_bloom_words"
    )
    result_dfs = [
        merge.deleted(),
        merge.updated().filter("v = -k"),
        merge.inserted(),
        merge.rejected(),
    ]
    assert [df.count() for df in result_dfs] == [1000, 1000, 200, 0]
    assert not any(home in get_physical_plan(df) for df in result_dfs)


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark, monkeypatch
):
    df = spark.range(200_000).selectExpr("id", "nullif(string(id % 7), '0') AS s")
    keys_df = df.filter("id % 20 = 0").withColumn(
        "id", F.col("id").cast("decimal(9,0)")
    )
    bloom_filter = bloom.key_filter(df, keys_df, ["id", "s"], 10_000)
    assert (
        10_000 <= bloom_filter.passed(df).count() < 12_000
        and bloom_filter.stopped(df).filter("id % 20 = 0").isEmpty()
    )
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 8000)
    assert (
        bloom.key_filter(df, keys_df, ["id"], 10_000)
        .pages.agg(F.sum(F.size("_bloom_words")))
        .first()[0]
        == 1000
    )
    assert bloom.key_filter(df, keys_df, ["id"], 40_000) is None
    assert bloom.key_filter(df, keys_df.withColumn("s", F.lit(1)), ["s"], 1) is None


def test_bloom_filter_is_sized_by_key_selectivity(spark):
    df = spark.range(200_000)
    keys_df = df.filter("id % 4 = 0")
    bloom_filter = bloom.key_filter(df, keys_df, ["id"], 50_000, among=200_000)
    assert (
        bloom_filter.pages.agg(F.sum(F.size("_bloom_words"))).first()[0] * 8
        <= 200_000 / 3
    )
    assert (
        bloom_filter.passed(df).count() < 62_500
        and bloom_filter.stopped(keys_df).isEmpty()
    )
    assert (
        bloom.key_filter(df, df.filter("id % 4 > 0"), ["id"], 150_000, among=200_000)
        is None
    )


@pytest.mark.parametrize("origin", ["files", "range"])
def test_unordered_load_skips_materialization_and_keeps_row_ids_on_retry(
    spark, home, origin
):
    session = spark.newSession()
    df = session.range(30_000, numPartitions=3).selectExpr("md5(string(id)) AS k")
    if origin == "files":
        df.write.option("parquet.block.size", 50_000).parquet(home)
        df = session.read.parquet(home).select(F.upper("k").alias("k"))
    with mock.patch(
        "rowtide.operators.numbering.materialize",
        side_effect=AssertionError("stored twice"),
    ):
        numbered_df = add_row_numbers(df, first=5)
    first_result = to_multiset(numbered_df)
    session.conf.set("spark.sql.files.maxPartitionBytes", "60k")
    assert to_multiset(fail_first_attempt(numbered_df)) == first_result
    assert sorted(row_id for _, row_id in first_result) == list(range(5, 30_005))


def test_row_ids_are_consecutive_for_duplicate_files_and_formats_without_row_index(
    spark, home
):
    spark.range(50).coalesce(1).write.parquet(home)
    spark.range(100).write.json(f"{home}-json")
    for df in (
        spark.read.parquet(*spark.read.parquet(home).inputFiles() * 2),
        spark.read.json(f"{home}-json"),
    ):
        assert to_multiset(add_row_numbers(df), "row_id") == to_multiset(
            (n,) for n in range(df.count())
        )


def test_only_parts_with_delete_marks_are_anti_joined(spark, home):
    table = LineageTable.create(spark, home, "k bigint")
    old_part, new_part = (
        table.append(spark.range(n, n + 10).toDF("k")).parts[-1] for n in (0, 10)
    )
    table.delete(F.col("k") == 15)
    scan_plan, join_plan = get_physical_plan(table.read()).split("LeftAnti")
    assert (
        old_part.path in scan_plan
        and old_part.path not in join_plan
        and new_part.path in join_plan
    )
    assert table.read().count() == 19


def test_scratch_tables_are_written_to_session_directory(spark):
    assert scratch_location(spark).startswith(scratch_root(spark))
    assert (
        scratch_root(spark).removeprefix("file:")
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_cluster_requires_shared_scratch_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (capture.collapse_changes, 1),
        (capture.changelog_view, 1),
        (capture.insert_only_changes, 0),
        (governance.governed_change_feed, 1),
        (governance.governed_schema_evolution, 0),
        (schemas.schema_sync_read, 0),
        (schemas.normalize_identifiers, 0),
        (merge_on_read.live_rows_scan, 0),
        (audits.revenue_restatement, 2),
    ],
)
def test_queries_have_expected_shuffle_count(spark, sample_dir, query, shuffles):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not any(node in plan for node in ("EvalPython", "Cartesian", "NestedLoop"))


def test_row_policy_is_pushed_down_and_masked_column_is_pruned(spark, sample_dir):
    scan = get_physical_plan(everyday.orders_for_role(spark, sample_dir)).split(
        "FileScan"
    )[1]
    assert "EqualTo(region,US)" in scan
    assert "amount" not in scan
    assert "GreaterThan(commit_seq,50)" in get_physical_plan(
        capture.collapse_changes(spark, sample_dir)
    )


def test_no_broadcast_for_high_row_count_or_disabled_threshold(
    spark, unforgiving, home
):
    write_parquet(spark.range(12_000_000, numPartitions=1).toDF("row_id"), home)
    ids_df = spark.read.parquet(home)
    assert estimated_bytes(ids_df) < get_broadcast_threshold(
        spark
    ) and not skew.can_broadcast(ids_df)
    assert not skew.can_broadcast(unforgiving.range(1))


def test_files_without_delete_marks_are_never_shuffled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    columns = "id DIV 20000 AS file_id", "id % 20000 AS row_pos", "0L AS commit_seq"
    stored_df = materialize(spark.range(40_000).selectExpr(*columns))
    dense_df, sparse_df = (
        stored_df.filter(f"file_id = 0 AND {predicate}")
        for predicate in ("row_pos < 3000", "row_pos % 50 = 0")
    )
    assert "SortMergeJoin" not in get_physical_plan(live_rows(stored_df, dense_df))
    live_df = live_rows(stored_df, sparse_df)
    unaffected_plan, affected_plan = get_physical_plan(live_df).split("SortMergeJoin")
    assert (
        "LeftAnti" in unaffected_plan
        and "hashpartitioning" not in unaffected_plan
        and "LeftSemi" in affected_plan
    )
    assert live_df.count() == 39_600


def test_compaction_splits_large_file_across_tasks(spark, home):
    table = LineageTable.create(spark, home, "k bigint")
    table.append(spark.range(200_000, numPartitions=1).toDF("k"))
    table.compact()
    assert table.read().select("file_id").distinct().count() == 8


def test_file_has_one_deletion_vector_regardless_of_delete_positions(spark, tmp_path):
    positions_df = create_local_df(
        spark,
        [(7, n, 1) for n in (5, 2**20 - 1, 2**20, 1_200_000)],
        DELETE_MARKS.schema,
    )
    positions_df.write.parquet(positions_dir := str(tmp_path / "positions"))
    vectors_df = merge_on_read.write_deletion_vectors(
        spark, positions_dir, positions_dir, str(tmp_path / "vectors")
    ).read()
    assert to_multiset(vectors_df) == to_multiset(
        [(7, 5, 5, 1), (7, 2**20 - 1, 2**20, 1), (7, 1_200_000, 1_200_000, 1)]
    )


def test_connected_components_cleans_up_intermediate_scratch_tables(
    spark, monkeypatch, tmp_path
):
    # Use an isolated directory because other sessions may be writing to the configured one.
    monkeypatch.setattr("rowtide.sources.scratch.scratch_root", lambda _: str(tmp_path))
    labels_df = connected_components(
        spark.range(50).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(list((tmp_path / "rowtide").iterdir())) == 1 and labels_df.count() == 51


@pytest.mark.parametrize(
    ("most", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_bulk_dml_preimages_are_resolved_with_bitmaps(
    spark, home, monkeypatch, most, join
):
    table = LineageTable.create(spark, home, "k bigint")
    table.append(spark.range(6000, numPartitions=2).toDF("k"))
    table.update(F.col("k") % 3 == 0, {"k": -F.col("k")})
    table.delete(F.col("k") % 3 == 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most)
    preimages_df = table.changes(after=0).filter("change_type = 'DELETE'")
    assert "_bits" in get_physical_plan(preimages_df) and join in get_physical_plan(
        preimages_df
    )
    assert to_multiset(preimages_df, "k", "commit_seq") == to_multiset(
        (k, k % 3 + 1) for k in range(6000) if k % 3 < 2
    )


def test_replace_keys_samples_hot_keys_without_applying_key_filter_or_delete_marks(
    wide, home, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_SKEWED_BYTES", 0)
    table = LineageTable.create(
        wide, home, "k bigint", properties={"row-lineage": "false"}
    )
    table.append(wide.range(1_000_000).selectExpr("if(id % 100 = 0, 7, id) AS k"))
    table.delete(F.col("k") == 1)
    original_hot_key_salts = skew.hot_key_salts
    calls = []

    def spy_hot_key_salts(df, *args):
        calls.append((get_physical_plan(df), original_hot_key_salts(df, *args)))
        return calls[-1][1]

    monkeypatch.setattr(skew, "hot_key_salts", spy_hot_key_salts)
    table.replace_keys(wide.range(10_000).toDF("k"), count=10_000)
    ((plan, salts),) = calls
    assert "Join" not in plan and len(salts) == 1 and 16 <= max(salts.values()) <= 64
    assert to_multiset(table.read().agg(F.count("k"), F.min("k"))) == to_multiset(
        [(980_100, 10_001)]
    )


def updates(session, row_count: int):
    """Build a two-partition change feed whose five commits update ``v`` in even rows and leave odd rows unchanged."""
    return session.range(2 * row_count, numPartitions=2).selectExpr(
        "id DIV 2 AS row_id",
        "id DIV 2 % 5 + 1 AS commit_seq",
        "if(id % 2 = 0, 'DELETE', 'INSERT') AS change_type",
        "if(id % 4 = 1, 'new', nullif(string(id DIV 2 % 3), '0')) AS v",
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "MIN_SKEWED_BYTES", 0)
    monkeypatch.setattr(skew, "SORTED_ROWS_PER_TASK", 2000)


@pytest.mark.parametrize("rows", [30_000, 90_000])
def test_commit_pairing_scales_task_count_and_does_not_sort_before_shuffle(
    wide, small_tasks, rows
):
    pairs_df = feed.build_commit_pairs(updates(wide, rows), ["v"])
    _, pre_shuffle_plan = get_physical_plan(pairs_df).split("Exchange")
    assert "Sort" not in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    assert max_partition_rows(pairs_df) < 1500
    old_values = [str(n % 3) if n % 3 else None for n in range(rows)]
    assert to_multiset(pairs_df, "row_id", "old.v", "new.v") == to_multiset(
        (n, v, v if n % 2 else "new") for n, v in enumerate(old_values)
    )


@pytest.mark.parametrize("row_id", [4, None])
def test_heavily_duplicated_change_does_not_skew_partitions(
    wide, small_tasks, monkeypatch, row_id
):
    other_changes_df = updates(wide, 10_000).filter("row_id != 4")
    duplicates_df = wide.range(60_000).select(
        F.lit(row_id).cast("long"), F.lit(1), F.lit("INSERT"), F.lit("again")
    )
    original_in_small_tasks = skew.in_small_tasks
    max_partition_sizes = []

    def spy_in_small_tasks(*args):
        max_partition_sizes.append(
            max_partition_rows(repartitioned_df := original_in_small_tasks(*args))
        )
        return repartitioned_df

    monkeypatch.setattr(skew, "in_small_tasks", spy_in_small_tasks)
    pairs_df = feed.changed_pairs(other_changes_df.union(duplicates_df), ["v"])
    assert len(max_partition_sizes) == 1 and max_partition_sizes[0] < 2000
    assert to_multiset(
        pairs_df.filter("old IS NULL"), "row_id", "new.v"
    ) == to_multiset([(row_id, "again")])
    assert pairs_df.count() == 5000


def test_small_change_feed_is_paired_without_sampling(spark, home):
    table = LineageTable.create(spark, home, "k bigint")
    table.append(spark.range(6000).toDF("k"))
    table.update(F.col("k") > 0, {"k": -F.col("k")})
    with mock.patch.object(
        skew, "_sampled_keys", side_effect=AssertionError("sampled")
    ):
        assert feed.changed_pairs(table.changes(after=0), ["k"]).count() == 5999


def test_bulk_update_of_large_file_is_sorted_and_written_in_parallel(spark, home):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = LineageTable.create(session, home, "k bigint")
    table.append(session.range(600_000, numPartitions=1).toDF("k"))
    for part in table.update(F.col("k") >= 0, {"k": F.col("k") + 1}).changelog:
        file_counts_df = table.scan([part]).groupBy("_metadata.file_path").count()
        assert (
            part.rows == 600_000
            and file_counts_df.agg(F.max("count")).first()[0] < 300_000
        )
    assert to_multiset(
        table.read().agg(F.count("k"), F.count_if(F.col("k") != F.col("row_id") + 1))
    ) == to_multiset([(600_000, 0)])


def test_shuffled_preimages_are_sorted_in_small_partitions(wide, home, small_tasks):
    table = LineageTable.create(wide, home, "k bigint")
    table.append(wide.range(ROW_COUNT, numPartitions=2).toDF("k"))
    table.delete(F.col("k") % 4 > 0)
    preimages_df = table.changes(after=0)
    assert (
        "SortMergeJoin" in get_physical_plan(preimages_df)
        and max_partition_rows(preimages_df) < 3000
    )
    assert to_multiset(preimages_df, "k", "commit_seq") == to_multiset(
        (k, 1) for k in range(ROW_COUNT) if k % 4
    )
