"""Tests for error bounds and invariants of approximate and nondeterministic results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.operators import note_model, sketches
from rowtide.plans import everyday, inventory, merge_on_read, profiling, sensitive
from rowtide.plans.loading import synthetic_orders_generate
from rowtide.plans.orders_sql import DEDUPLICATED_FEED, ORDER_COLUMNS_SQL, live
from rowtide.sources import synthetic
from rowtide.sources.inputs import BATCHES, DELETE_MARKS, ORDERS
from rowtide.sources.literals import create_local_df
from tests.lakehouses import write_lakehouse
from tests.support import assert_matches_sql, to_multiset, fetch, to_tuples

MIB = 1 << 20


def assert_near(estimate: int, expected: int) -> None:
    assert abs(estimate - expected) <= max(3, 0.05 * expected)


def assert_quantile(estimate, values, quantile: float, tolerance: float) -> None:
    if not values:
        assert estimate is None
        return
    sorted_values = sorted(values)
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate) / len(sorted_values)
        <= quantile + tolerance
    )
    assert (
        bisect_right(sorted_values, estimate) / len(sorted_values)
        >= quantile - tolerance
    )


def keyed(rows, num_key_columns: int) -> dict:
    values_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_change_reach(unforgiving, data_dir):
    exact_sql = """
        SELECT CAST(arrived_at AS DATE) AS day, grouping(region) = 1, region,
               count(DISTINCT row_id), count(DISTINCT customer_id)
        FROM order_changes GROUP BY GROUPING SETS ((day, region), (day))"""
    expected = keyed(to_tuples(fetch(data_dir, exact_sql)), 3)
    estimates = keyed(profiling.approx_change_reach(unforgiving, data_dir).collect(), 3)
    assert estimates.keys() == expected.keys()
    for group, counts in expected.items():
        for estimate, count in zip(estimates[group], counts, strict=True):
            assert_near(estimate, count)


def test_lag_percentiles(unforgiving, data_dir):
    exact_sql = f"""
        SELECT writer_name, list(floor((epoch_us(arrived_at) - epoch_us(committed_at)) / 1e6))
        FROM {DEDUPLICATED_FEED} JOIN commit_log USING (commit_seq) GROUP BY writer_name"""
    lags = dict(to_tuples(fetch(data_dir, exact_sql)))
    estimates = keyed(
        profiling.approx_lag_percentiles(unforgiving, data_dir).collect(), 1
    )
    assert len(estimates) == len(lags)
    for (writer,), (row_count, max_lag, *quantile_estimates) in estimates.items():
        assert (row_count, max_lag) == (len(lags[writer]), max(lags[writer]))
        for estimate, quantile in zip(
            quantile_estimates, (0.5, 0.95, 0.99), strict=True
        ):
            assert_quantile(estimate, lags[writer], quantile, 0.005)


def assert_heavy_hitters(estimates: dict, counts: Counter, row_count: int) -> None:
    assert {
        key for key, count in counts.items() if count >= 0.005 * row_count
    } <= estimates.keys()
    for key, (estimate,) in estimates.items():
        assert counts[key] >= 0.0025 * row_count
        assert abs(estimate - counts[key]) <= 0.0025 * row_count


def test_hot_keys(spark, data_dir):
    changes = fetch(data_dir, "FROM order_changes")
    counts = Counter(
        (column, key)
        for column in ("order_id", "customer_id")
        for key in changes[column].to_pylist()
        if key is not None
    )
    assert_heavy_hitters(
        keyed(profiling.approx_hot_keys(spark, data_dir).collect(), 2),
        counts,
        len(changes),
    )


def test_hot_keys_at_threshold_with_long_tail(spark):
    n = F.col("id")
    key = F.when(n % 200 < 100, n % 200).otherwise(n + 1000)
    df = spark.range(400_000, numPartitions=9).select(key.alias("k"))
    counts = Counter({("k", key): 2000 for key in range(100)})
    assert_heavy_hitters(
        keyed(sketches.find_heavy_hitters(df, ["k"], 0.005).collect(), 2),
        counts,
        400_000,
    )


def test_column_profile(spark, data_dir):
    exact_sql = f"""
        SELECT region, count(*), count(DISTINCT order_id), count(DISTINCT product_name),
               list(amount) FILTER (amount IS NOT NULL)
        FROM {live()} GROUP BY region"""
    expected = keyed(to_tuples(fetch(data_dir, exact_sql)), 1)
    estimates = keyed(profiling.approx_column_profile(spark, data_dir).collect(), 1)
    assert estimates.keys() == expected.keys()
    for region, (
        row_count,
        distinct_orders,
        distinct_products,
        amounts,
    ) in expected.items():
        assert estimates[region][0] == row_count
        assert_near(estimates[region][1], distinct_orders)
        assert_near(estimates[region][2], distinct_products)
        assert_quantile(estimates[region][3], amounts, 0.5, 0.01)
        assert_quantile(estimates[region][4], amounts, 0.95, 0.01)


def test_compaction_groups_respect_size_bounds(spark, unforgiving, data_dir):
    plan = inventory.small_file_compaction_plan(spark, data_dir)
    small_files_sql = f"""
        SELECT file_id, object_id, file_size FROM table_files
        WHERE ends_with(file_name, '.parquet') AND object_id IS NOT NULL
          AND file_size >= 0 AND file_size < {32 * MIB}
        QUALIFY count(*) OVER (PARTITION BY object_id) > 1"""
    assert_matches_sql(plan.drop("group_no"), data_dir, small_files_sql)
    sizes_by_object = defaultdict(Counter)
    for _, object_id, size, group_no in plan.collect():
        sizes_by_object[object_id][group_no] += size
    for group_sizes in sizes_by_object.values():
        assert min(group_sizes) >= 0
        assert max(group_sizes.values()) <= 128 * MIB
        assert sum(size < 64 * MIB for size in group_sizes.values()) <= 1
    assert to_multiset(plan) == to_multiset(
        inventory.small_file_compaction_plan(unforgiving, data_dir)
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, data_dir):
    compacted = merge_on_read.compact_table(spark, data_dir)
    expected_sql = f"SELECT row_id, commit_seq, {ORDER_COLUMNS_SQL} FROM {live()}"
    assert_matches_sql(compacted.drop("new_file"), data_dir, expected_sql)
    ((old_file_count,),) = to_tuples(
        fetch(data_dir, "SELECT count(DISTINCT file_id) FROM stored_rows")
    )
    new_files = {name for (name,) in to_multiset(compacted, "new_file")}
    assert len(new_files) <= max(1, old_file_count - 1)
    assert all(name.endswith(".parquet") for name in new_files)


def test_compaction_drops_orphaned_delete_markers(spark, tmp_path):
    data_dir = write_lakehouse(tmp_path, {DELETE_MARKS: [(1, 0, 5)]})
    assert merge_on_read.compact_table(spark, data_dir).collect() == []


def test_file_listing_counts_all_written_rows(spark, data_dir):
    listing = inventory.written_files_listing(spark, data_dir)
    expected_sql = """SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS row_count
               FROM customer_orders GROUP BY 1"""
    assert_matches_sql(
        listing.select("order_year", "row_count"), data_dir, expected_sql
    )
    assert listing.filter("file_count < 1 OR total_bytes < 1").isEmpty()


def test_synthetic_orders_match_expected_distributions(spark, sample_dir):
    rows = synthetic_orders_generate(spark, sample_dir).collect()
    ((row_count,),) = to_tuples(fetch(sample_dir, "SELECT count(*) FROM orders"))
    assert sorted((row.order_id, row.product_name) for row in rows) == [
        (n, f"Product-{n % 500}") for n in range(row_count)
    ]
    uniform_shares = dict.fromkeys(range(5), 0.2)
    region_shares = {
        "US-EAST": 0.25,
        "US-WEST": 0.375,
        "EU-WEST": 0.28125,
        "AP-SOUTH": 0.09375,
    }
    for values, shares in [
        ([row.customer_id // 20_000 for row in rows], uniform_shares),
        (
            [(row.order_date - date(2024, 1, 1)).days // 73 for row in rows],
            uniform_shares,
        ),
        (
            [math.floor((row.amount - 10) / Decimal("200.01")) for row in rows],
            uniform_shares,
        ),
        ([row.region for row in rows], region_shares),
    ]:
        counts = Counter(values)
        assert counts.keys() == shares.keys()
        assert all(
            abs(counts[v] / row_count - share) < 3 / math.sqrt(row_count)
            for v, share in shares.items()
        )


def test_synthetic_orders_depend_on_seed_not_partitioning(spark, monkeypatch):
    baseline = to_multiset(synthetic.generate_orders(spark, 300))
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 10)
    assert to_multiset(synthetic.generate_orders(spark, 300)) == baseline
    assert to_multiset(synthetic.generate_orders(spark, 300, seed=7)) != baseline


def test_audit_lots_are_balanced_and_read_time_is_constant(spark, sample_dir):
    row_count = ORDERS.load(spark, sample_dir).count()
    lot_sizes = to_multiset(everyday.audit_lots(spark, sample_dir), "lot")
    assert sorted(lot_sizes) == [(lot,) for lot in range(10)]
    assert all(abs(count / row_count - 0.1) < 0.02 for count in lot_sizes.values())
    assert list(
        to_multiset(
            everyday.orders_with_read_time(spark, sample_dir), "read_at"
        ).values()
    ) == [row_count]


class TestNoteModel:
    def test_detects_held_out_pii_without_label_leakage(
        self, spark, sample_dir, tmp_path
    ):
        batches_path = BATCHES.path(sample_dir)
        model_path = str(tmp_path / "model")
        scored = sensitive.train_note_model(spark, batches_path, model_path)
        records = BATCHES.load(spark, sample_dir)
        labelled = scored.filter("held_out").join(records, "record_id")
        held_out = labelled.select("score", "steward_flag").collect()
        positives, negatives = (
            [score for score, label in held_out if label is target]
            for target in (True, False)
        )
        assert (
            sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
            / len(positives)
            / len(negatives)
            > 0.9
        )

        flipped = F.when(F.col("commit_seq") > 150, ~F.col("steward_flag")).otherwise(
            F.col("steward_flag")
        )
        records.withColumn("steward_flag", flipped).write.parquet(
            str(tmp_path / "flipped")
        )
        rescored = sensitive.train_note_model(
            spark, str(tmp_path / "flipped"), str(tmp_path / "other")
        )
        assert to_multiset(rescored) == to_multiset(scored)
        assert to_multiset(
            sensitive.score_notes(spark, batches_path, model_path)
        ) == to_multiset(scored.drop("held_out"))

    @pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
    def test_scores_every_record(self, spark, request, data):
        data_dir = request.getfixturevalue(data)
        scored = sensitive.learned_sensitive_records(spark, data_dir)
        expected_sql = """SELECT record_id, steward_flag IS NOT NULL AND commit_seq > 150 AS held_out
                      FROM order_batches"""
        assert_matches_sql(
            scored.select("record_id", "held_out"), data_dir, expected_sql
        )
        assert all(
            0 <= row.score <= 1 and row.flagged == (row.score >= 0.5)
            for row in scored.collect()
        )

    def test_evaluation_metrics(self, spark):
        rows = [(0.9, True), (0.6, False), (0.6, True), (0.1, False), (0.1, False)]
        metrics = note_model.evaluate(
            create_local_df(spark, rows, "score double, label boolean"), 0.5
        )
        assert metrics == note_model.EvaluationMetrics(5, 5.5 / 6, 2 / 3, 1.0)
