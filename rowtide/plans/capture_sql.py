"""DuckDB reference queries for change data capture."""

from rowtide.plans.orders_sql import (
    CLASSIFIED_CHANGES,
    ROWS_WITH_MARKED_AT,
    ORDER_COLUMNS_SQL,
    diff_snapshots,
    live,
    net_changes,
    state,
)

CDC_STREAM_REPORT = f"""
    SELECT row_id, change_action, is_update, order_id, product_name, amount, region,
           lpad(hex(row_id), 16, '0') || ':' || row_id AS row_label
    FROM {diff_snapshots('customer_orders', state())}
    ORDER BY order_id NULLS LAST, change_action DESC, row_id"""

CHANGELOG_VIEW = f"""
    SELECT row_id, commit_seq,
           CASE WHEN kind <> 'UPDATE' THEN kind WHEN change_type = 'DELETE' THEN 'UPDATE_BEFORE'
                ELSE 'UPDATE_AFTER' END AS change_type, {ORDER_COLUMNS_SQL}
    FROM {CLASSIFIED_CHANGES} WHERE kind <> 'CARRY_OVER'"""

COLLAPSE_CHANGES = f"""
    SELECT * EXCLUDE (commit_seq) FROM {net_changes('commit_seq > 50 AND commit_seq <= 150')}"""

_AS_OF_COMMIT = """(SELECT coalesce(max(commit_seq), 0) FROM commit_log
             WHERE committed_at <= TIMESTAMPTZ '2026-02-03 12:00:00+00')"""

SNAPSHOT_AS_OF_TIME = f"SELECT row_id, {ORDER_COLUMNS_SQL}, {_AS_OF_COMMIT} AS as_of_commit FROM {state(_AS_OF_COMMIT)}"


def _latest_per_row_id(commit: int) -> str:
    return f"""(SELECT * FROM {live(commit)} WHERE row_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY commit_seq DESC, file_id DESC, row_pos DESC) = 1)"""


SNAPSHOT_DIFF_BY_LINEAGE = (
    f"SELECT * FROM {diff_snapshots(_latest_per_row_id(60), _latest_per_row_id(160))}"
)

DIFF_WITHOUT_LINEAGE = f"""
    SELECT 'INSERT' AS change_action, false AS is_update, *
    FROM (SELECT {ORDER_COLUMNS_SQL} FROM {live(160)} EXCEPT ALL SELECT {ORDER_COLUMNS_SQL} FROM {live(60)})
    UNION ALL
    SELECT 'DELETE', false, *
    FROM (SELECT {ORDER_COLUMNS_SQL} FROM {live(60)} EXCEPT ALL SELECT {ORDER_COLUMNS_SQL} FROM {live(160)})"""

INSERT_ONLY_CHANGES = f"""
    SELECT file_id, row_pos, commit_seq, 'INSERT' AS change_action, false AS is_update, {ORDER_COLUMNS_SQL}
    FROM stored_rows WHERE commit_seq > 100"""

CHANGELOG_FROM_FILES = f"""
    SELECT file_id, row_pos, 'INSERT' AS change_type, commit_seq, row_id, {ORDER_COLUMNS_SQL}
    FROM {ROWS_WITH_MARKED_AT} WHERE marked_at IS NULL OR marked_at > commit_seq
    UNION ALL
    SELECT file_id, row_pos, 'DELETE', marked_at, row_id, {ORDER_COLUMNS_SQL}
    FROM {ROWS_WITH_MARKED_AT} WHERE marked_at > commit_seq"""
