"""Operational tests for the jobs: reruns, restarts, side outputs and the CLI."""

import logging
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.operators.evolution import declare_fields, drop_column, apply_schema_change
from rowtide.operators.policies import ROW_ACCESS, Governance, Policy
from rowtide.plans import (
    capture,
    governance,
    loading,
    loading_sql,
    merge_on_read,
    refresh,
    refresh_sql,
    sensitive,
    statements,
    targets,
)
from rowtide.plans.orders import NOMINAL_RUN_TIME, ORDER_ROW_COLUMNS, validate_arrivals
from rowtide.plans.orders_sql import (
    NEXT_ROW_ID,
    PRICE_IN_RANGE,
    ORDER_COLUMNS_SQL,
    VALID_ARRIVALS,
    live,
    net_changes,
    repriced_columns,
)
from rowtide.sources.inputs import (
    ARRIVALS,
    BATCHES,
    CHANGES,
    DELETE_MARKS,
    ORDERS,
    STORED_ROWS,
    TARGET,
)
from rowtide.sources.literals import create_local_df
from rowtide.tables.change_stream import ChangeStream
from rowtide.tables.lineage import LineageTable
from rowtide.tables.snapshot import QUARANTINE, ROWS
from rowtide.tables.table import Table
from tests.lakehouses import write
from tests.support import (
    assert_matches_sql,
    to_multiset,
    fetch,
    read_file_contents,
    to_tuples,
)


@pytest.fixture
def paths(awkward_dir):
    return lambda *datasets: [dataset.path(awkward_dir) for dataset in datasets]


def test_invalid_arrivals_list_rejection_reasons(spark):
    raw_rows = [
        ("2024-02-29", "-0.5", 1),
        ("2025-02-29", "1\n", 1),
        (None, None, None),
        ("2024-1-1", None, 1),
    ]
    arrivals = create_local_df(
        spark, raw_rows * 2, "order_date string, amount string, order_id bigint"
    )
    valid_df, invalid_df = validate_arrivals(arrivals, "order_id")
    assert to_multiset(valid_df, "amount") == to_multiset([(Decimal("-0.50"),)])
    reasons = sorted(row.reason for row in invalid_df.collect())
    assert reasons == ["BAD_ORDER_DATE", "BAD_ORDER_DATE,BAD_AMOUNT", "NULL_ORDER_ID"]


def test_second_load_appends_only_new_arrivals(
    spark, awkward_tables, awkward_dir, paths, home, tmp_path
):
    first_batch = [row for row in awkward_tables[ARRIVALS] if row[0] < 40]
    loading.load_orders(
        spark, write(ARRIVALS, first_batch, tmp_path / "early.parquet"), home
    )
    table = loading.load_orders(spark, *paths(ARRIVALS), home)
    loaded_df = table.read().select("arrival_id", *ORDER_ROW_COLUMNS)
    assert_matches_sql(loaded_df, awkward_dir, loading_sql.ORDERS_TABLE_LOAD)
    snapshot = table.snapshot()
    assert snapshot.next_row_id == snapshot.count(ROWS)
    assert snapshot.count(ROWS, QUARANTINE) == len(set(awkward_tables[ARRIVALS]))


def test_restart_skips_completed_statements(spark, paths, home, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(LineageTable, "delete", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            statements.run_daily_changes(spark, *paths(ORDERS, ARRIVALS), home)
    table = statements.run_daily_changes(spark, *paths(ORDERS, ARRIVALS), home)
    assert table.snapshot().commit_seq == 3
    assert table.read().filter(F.col("product_name").endswith("Pro Pro")).isEmpty()
    assert to_multiset(table.read(as_of=0), *ORDER_ROW_COLUMNS) == to_multiset(
        ORDERS.read(spark, *paths(ORDERS))
    )
    assert set(to_multiset(table.changes(after=0), "commit_seq", "change_type")) == {
        (1, "INSERT"),
        (2, "DELETE"),
        (2, "INSERT"),
        (3, "DELETE"),
    }


def test_reload_and_reprice_is_idempotent(spark, paths, home):
    first_result = to_multiset(
        loading.reload_and_reprice(spark, *paths(ORDERS), home).read(),
        *ORDER_ROW_COLUMNS,
    )
    assert (
        to_multiset(
            loading.reload_and_reprice(spark, *paths(ORDERS), home).read(),
            *ORDER_ROW_COLUMNS,
        )
        == first_result
    )


def test_delete_writes_changelog_and_does_not_free_row_ids(
    spark, awkward_tables, paths, home
):
    table = statements.delete_listed_orders(spark, *paths(ORDERS, ARRIVALS), home)
    deleted_df = table.changes(after=0).filter("change_type = 'DELETE'")
    assert to_multiset(deleted_df, *ORDER_ROW_COLUMNS) + to_multiset(
        table.read(), *ORDER_ROW_COLUMNS
    ) == to_multiset(awkward_tables[ORDERS])
    assert (
        table.snapshot().next_row_id
        == max(row[0] for row in awkward_tables[ORDERS]) + 1
    )


def test_concurrent_writers_match_serial_execution(spark, awkward_dir):
    result = statements.two_writer_commits(spark, awkward_dir)
    expected_sql = f"""
        SELECT * FROM (
            SELECT {repriced_columns(f'year(day) = 2024 AND {PRICE_IN_RANGE}')}
            FROM (SELECT * EXCLUDE (order_date), order_date AS day,
                         CAST(if(year(order_date) = 2024, date_trunc('month', order_date), order_date)
                              AS DATE) AS order_date
                  FROM customer_orders)
            UNION ALL SELECT {ORDER_COLUMNS_SQL} FROM {VALID_ARRIVALS})
        WHERE amount IS NULL OR amount >= 0"""
    assert_matches_sql(result.drop("row_id"), awkward_dir, expected_sql)
    ((first_new_id,),) = to_tuples(fetch(awkward_dir, f"SELECT {NEXT_ROW_ID}"))
    id_counts = to_multiset(result, "row_id")
    assert set(id_counts.values()) == {1} and max(id_counts) >= (first_new_id,)


def test_merge_quarantines_invalid_changes_and_rerun_is_noop(
    spark, awkward_dir, paths, home
):
    table = targets.merge_stream(spark, *paths(CHANGES, TARGET), home, NOMINAL_RUN_TIME)
    null_key_sql = (
        f"SELECT row_id, change_action FROM {net_changes()} WHERE order_id IS NULL"
    )
    quarantine_df = table.read_beside(QUARANTINE)
    null_key_df = quarantine_df.filter("reason = 'NULL_KEY'").select(
        "row_id", "change_action"
    )
    assert_matches_sql(null_key_df, awkward_dir, null_key_sql)
    assert (
        min(
            to_multiset(
                quarantine_df.filter("reason = 'CONFLICT'"), "order_id"
            ).values()
        )
        >= 2
    )
    snapshot_before = table.snapshot()
    assert (
        targets.merge_stream(spark, *paths(CHANGES, TARGET), home).snapshot()
        == snapshot_before
    )


def test_merge_consumes_only_up_to_given_commit(spark, paths, home):
    for commit, expected_offset in [(100, 100), (50, 100)]:
        table = targets.merge_stream(
            spark, *paths(CHANGES, TARGET), home, commit=commit
        )
        assert (
            ChangeStream(spark, f"{home}/{targets.OFFSETS_FOLDER}", "merge").offset
            == expected_offset
        )
    assert table.snapshot().commit_seq == 1
    assert table.read_beside(QUARANTINE).agg(F.max("commit_seq")).first()[0] <= 100


@pytest.mark.parametrize(
    ("job", "source"), [(targets.replace_by_key, CHANGES), (targets.backfill, ORDERS)]
)
def test_target_jobs_are_idempotent(spark, paths, home, job, source):
    results = [
        to_multiset(
            job(spark, *paths(source, TARGET), home, NOMINAL_RUN_TIME).read(),
            *targets.TARGET_COLUMNS,
        )
        for _ in range(2)
    ]
    assert results[0] == results[1]


def test_upsert_is_idempotent_for_rows_and_quarantine(spark, paths, home):
    def run_upsert():
        table = statements.upsert_orders(spark, *paths(ORDERS, ARRIVALS), home)
        return to_multiset(table.read(), *ORDER_ROW_COLUMNS), to_multiset(
            table.read_beside(QUARANTINE)
        )

    assert run_upsert() == run_upsert()


def test_updating_adopted_table_preserves_source_files_and_row_count(
    spark, awkward_dir, paths, home
):
    files_before = read_file_contents(awkward_dir)
    table = merge_on_read.raise_region_prices(
        spark, *paths(STORED_ROWS, DELETE_MARKS), home
    )
    expected_sql = f"SELECT row_id, region FROM {live()}"
    assert_matches_sql(
        table.read().select("row_id", "region"), awkward_dir, expected_sql
    )
    assert read_file_contents(awkward_dir) == files_before


@pytest.mark.parametrize("commit", [120, 160, 300])
def test_expiry_keeps_later_delete_marks_on_correct_rows(
    spark, awkward_dir, paths, home, commit
):
    merge_on_read.expire(spark, *paths(STORED_ROWS, DELETE_MARKS), home)
    df = (
        LineageTable(spark, home)
        .read(as_of=commit)
        .select("commit_seq", *ORDER_ROW_COLUMNS)
    )
    assert_matches_sql(
        df,
        awkward_dir,
        f"SELECT commit_seq, row_id, {ORDER_COLUMNS_SQL} FROM {live(commit)}",
    )


def test_reading_stream_does_not_advance_offset(spark, paths, home):
    capture.read_stream(spark, *paths(ORDERS, CHANGES), home, "full").count()
    stream = ChangeStream(spark, home, "full")
    assert (stream.offset, stream.mode) == (0, "DEFAULT")


def test_stream_with_duplicate_row_ids_falls_back_to_insert_only(
    spark, awkward_tables, paths, home, tmp_path
):
    duplicates_path = write(
        ORDERS, awkward_tables[ORDERS] * 2, tmp_path / "twice.parquet"
    )
    fallback_df = capture.read_stream(
        spark, duplicates_path, *paths(CHANGES), home, "fallback"
    )
    assert set(to_multiset(fallback_df, "change_action", "is_update")) == {
        ("INSERT", False)
    }


def test_incremental_refresh_reads_only_new_commits(
    spark, awkward_tables, awkward_dir, paths, home, tmp_path
):
    refresh.refresh_region_summary(spark, *paths(ORDERS, CHANGES), home, [50, 100])
    new_changes_path = write(
        CHANGES,
        [c for c in awkward_tables[CHANGES] if c[1] > 100],
        tmp_path / "later.parquet",
    )
    empty_orders_path = write(ORDERS, [], tmp_path / "none.parquet")
    summaries = refresh.refresh_region_summary(
        spark, empty_orders_path, new_changes_path, home, [100, 150, 200]
    )
    assert_matches_sql(summaries, awkward_dir, refresh_sql.REGION_SUMMARY_INCREMENTAL)


def test_end_to_end_pipeline_skips_completed_stages_on_resume(
    spark, awkward_dir, paths, home, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "enrich", lambda df: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.run_end_to_end(spark, *paths(ORDERS, CHANGES), home)
    files_before = read_file_contents(f"{home}/orders") | read_file_contents(
        f"{home}/net_changes"
    )
    summary = refresh.run_end_to_end(spark, *paths(ORDERS, CHANGES), home)
    assert (
        read_file_contents(f"{home}/orders") | read_file_contents(f"{home}/net_changes")
        == files_before
    )
    assert_matches_sql(summary, awkward_dir, refresh_sql.ORDERS_END_TO_END)


def test_write_back_overwrites_previous_summary(spark, awkward_dir, paths, home):
    for _ in range(2):
        refresh.write_back_summary(spark, *paths(ORDERS), home, "summary_twice")
    assert_matches_sql(
        spark.table("summary_twice"), awkward_dir, refresh_sql.REGION_SUMMARY_WRITEBACK
    )


def test_sensitive_columns_are_tagged(spark, sample_dir, home):
    detections = sensitive.propose_tags(spark, BATCHES.path(sample_dir), home)
    tags = to_multiset(Table(spark, home).read(), "column_name", "detector")
    assert tags == to_multiset(detections.filter("proposed"), "column_name", "detector")
    assert ("contact", "EMAIL") in tags


class TestGovernance:
    def test_bind_rejects_column_type_mismatch(self, spark):
        with pytest.raises(TypeError, match="amount_mask"):
            Governance(declare_fields(ORDERS.schema)).bind(
                governance.AMOUNT_MASK, "region"
            )

    def test_row_policy_on_dropped_column_hides_all_rows(self, spark, paths):
        rules = governance.build_orders_governance()
        fields = apply_schema_change(rules.fields, drop_column("region"), new_id=99)
        rules_after_drop = Governance.from_record(fields, rules.to_record())
        assert [rule.status for rule in rules_after_drop.rules()] == [
            "ACTIVE",
            "NO_COLUMN",
            "ACTIVE",
        ]
        assert rules_after_drop.view(
            ORDERS.read(spark, *paths(ORDERS)), "US_ANALYST"
        ).isEmpty()

    def test_row_policy_can_query_grants_table(self, spark, paths):
        grants = [("pacific", "JP"), ("pacific", "US"), ("other", "EU")]
        create_local_df(
            spark, grants, "grantee string, granted string"
        ).createOrReplaceTempView("grants")
        predicate = (
            "EXISTS (SELECT 1 FROM grants WHERE grantee = {role} AND granted = {value})"
        )
        rules = Governance(declare_fields(ORDERS.schema)).bind(
            Policy("p", ROW_ACCESS, "string", predicate), "region"
        )
        visible_df = rules.view(ORDERS.read(spark, *paths(ORDERS)), "pacific")
        assert set(to_multiset(visible_df, "region")) == {("JP",), ("US",)}

    def test_tags_can_be_set_changed_and_removed(self, spark):
        rules = (
            governance.build_orders_governance()
            .set_tag("OWNER", "a", "amount")
            .set_tag("OWNER", "b", "amount")
        )
        assert (rules.get_tag("OWNER", "amount"), rules.get_tag("OWNER")) == ("b", None)
        assert rules.set_tag("OWNER", None, "amount").get_tag("OWNER", "amount") is None

    def test_filter_on_role_view_does_not_leak_masked_amounts(self, spark, paths):
        view = governance.create_role_view(
            ORDERS.read(spark, *paths(ORDERS)), "US_ANALYST"
        )
        assert spark.sql(
            f"SELECT * FROM {view} WHERE amount <> -1 OR amount IS NULL"
        ).isEmpty()
        assert not spark.table(view).isEmpty()

    def test_roles_differing_in_case_get_separate_views(self, spark, paths):
        orders = ORDERS.read(spark, *paths(ORDERS))
        lower_view, upper_view = (
            governance.create_role_view(orders, r)
            for r in ("accountadmin", "ACCOUNTADMIN")
        )
        assert (spark.table(lower_view).count(), spark.table(upper_view).count()) == (
            0,
            orders.count(),
        )

    def test_rules_are_logged_with_current_column_names(
        self, spark, sample_dir, caplog
    ):
        with caplog.at_level(logging.INFO, "rowtide"):
            governance.governed_schema_evolution(spark, sample_dir)
        logged_columns = [record.args[0].column_name for record in caplog.records]
        assert logged_columns == ["order_total", "Market", "order_total"]
