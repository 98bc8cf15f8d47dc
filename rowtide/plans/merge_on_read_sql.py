"""DuckDB SQL for the expected results of the merge-on-read queries."""

from rowtide.plans.orders_sql import (
    ROWS_WITH_MARKED_AT,
    PRICE_IN_RANGE,
    live,
    repriced_columns,
)

_NEXT_COMMIT = """(SELECT max(commit_seq) + 1 FROM (
    SELECT commit_seq FROM stored_rows UNION ALL SELECT commit_seq FROM delete_marks))"""

LIVE_ROWS_SCAN = f"SELECT * FROM {live()}"

SNAPSHOT_AS_OF_COMMIT = f"SELECT * FROM {live(100)}"

LINEAGE_READINESS_CHECK = f"""
    WITH shared AS (
        SELECT commit_seq FROM {live()} WHERE row_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY row_id) > 1
    ), commits AS (
        SELECT commit_seq, count(*) AS rows_written, count(*) - count(row_id) AS rows_without_id,
               max(row_id) AS highest
        FROM stored_rows GROUP BY commit_seq
    )
    SELECT commit_seq, rows_written, rows_without_id,
           (SELECT count(*) FROM shared s WHERE s.commit_seq = c.commit_seq) AS shared_id_rows,
           (SELECT max(highest) + 1 FROM commits e WHERE e.commit_seq <= c.commit_seq)
               AS next_row_id,
           CASE WHEN EXISTS (SELECT 1 FROM commits e
                             WHERE e.commit_seq <= c.commit_seq AND e.rows_without_id > 0)
                THEN 'INSERT_ONLY' ELSE 'DEFAULT' END AS stream_mode
    FROM commits c"""

ASSIGN_ROW_IDS = """
    SELECT file_id, row_pos, row_id, false AS assigned FROM stored_rows WHERE row_id IS NOT NULL
    UNION ALL
    SELECT file_id, row_pos,
           (SELECT coalesce(max(row_id) + 1, 0) FROM stored_rows)
               + (row_number() OVER (ORDER BY commit_seq, file_id, row_pos) - 1),
           true
    FROM stored_rows WHERE row_id IS NULL"""

MERGE_ON_READ_UPDATE = f"""
    SELECT file_id, row_pos, {_NEXT_COMMIT} AS commit_seq, row_id, {repriced_columns('true')}
    FROM (SELECT * FROM {live()} WHERE region = 'JP' AND {PRICE_IN_RANGE})"""

MERGE_ON_READ_DELETE = f"""
    SELECT file_id, row_pos, {_NEXT_COMMIT} AS commit_seq, row_id
    FROM {live()} WHERE order_date < DATE '2024-07-01'"""

COPY_ON_WRITE_UPDATE = f"""
    SELECT file_id, row_pos, row_id, {repriced_columns('updated')}, updated,
           bool_or(updated) OVER (PARTITION BY file_id) AS rewritten
    FROM (SELECT *, coalesce(year(order_date) = 2025 AND month(order_date) = 3 AND {PRICE_IN_RANGE},
                             false) AS updated
          FROM {live()})"""

EXPIRE_OLD_VERSIONS = f"""
    SELECT *, CASE WHEN kept_rows = 0 THEN 'DROP' WHEN expired_rows = 0 THEN 'KEEP'
                   ELSE 'REWRITE' END AS file_action
    FROM (SELECT file_id, count(*) FILTER (marked_at <= 120) AS expired_rows,
                 count(*) FILTER (marked_at IS NULL OR marked_at > 120) AS kept_rows
          FROM {ROWS_WITH_MARKED_AT} GROUP BY file_id)"""

CONSOLIDATE_DELETE_MARKS = f"""
    SELECT file_id, min(row_pos) AS first_pos, max(row_pos) AS last_pos,
           max(marked_at) AS last_commit
    FROM (SELECT *, row_pos - row_number() OVER (PARTITION BY file_id ORDER BY row_pos) AS run
          FROM {ROWS_WITH_MARKED_AT} WHERE marked_at IS NOT NULL)
    GROUP BY file_id, run"""

FILE_HEALTH_REPORT = """
    WITH counts AS (
        SELECT file_id,
               count(*) FILTER (held AND marked IS NULL) AS live_rows,
               count(*) FILTER (held AND marked) AS dead_rows,
               count(*) FILTER (held IS NULL) AS stray_marks,
               count(held) AS stored
        FROM (SELECT file_id, row_pos, true AS held FROM stored_rows)
        FULL JOIN (SELECT DISTINCT file_id, row_pos, true AS marked FROM delete_marks)
            USING (file_id, row_pos)
        GROUP BY file_id
    )
    SELECT c.file_id, live_rows, dead_rows, stray_marks, dead_rows / nullif(stored, 0) AS dead_share,
           CASE WHEN stored = 0 THEN 'NO_DATA' WHEN f.file_id IS NULL THEN 'UNLISTED'
                WHEN row_count = stored THEN 'OK' ELSE 'MISCOUNTED' END AS listing_status
    FROM counts c LEFT JOIN table_files f ON c.file_id = f.file_id"""

WRITE_AMPLIFICATION_REPORT = f"""
    WITH versions AS {ROWS_WITH_MARKED_AT}, touched AS (
        SELECT marked_at AS commit_seq, file_id, count(*) AS marked,
               (SELECT count(*) FROM versions o
                WHERE o.file_id = v.file_id AND o.commit_seq <= v.marked_at
                  AND (o.marked_at IS NULL OR o.marked_at > v.marked_at)) AS carried
        FROM versions v WHERE marked_at IS NOT NULL GROUP BY marked_at, file_id
    )
    SELECT commit_seq, CAST(sum(marked) AS BIGINT) AS marked_rows, count(*) AS touched_files,
           CAST(sum(carried) AS BIGINT) AS carried_rows,
           (sum(marked) + sum(carried)) / sum(marked) AS amplification
    FROM touched GROUP BY commit_seq"""
