"""DuckDB reference queries for the change feed reports."""

from rowtide.plans.orders_sql import (
    DEDUPLICATED_FEED,
    CLASSIFIED_CHANGES,
    MONTH,
    ORDER_COLUMNS_SQL,
    of,
    null_safe_equal,
    state,
)

# Each row's state after every commit that touched it, valid until next_commit.
_ROW_COMMITS = f"""(
    SELECT *, lead(commit_seq) OVER (PARTITION BY row_id ORDER BY commit_seq) AS next_commit
    FROM (SELECT row_id, 0 AS commit_seq, true AS present, {ORDER_COLUMNS_SQL} FROM customer_orders
          UNION ALL
          SELECT row_id, commit_seq, change_type = 'INSERT', {ORDER_COLUMNS_SQL} FROM {DEDUPLICATED_FEED}
          QUALIFY row_number() OVER (
              PARTITION BY row_id, commit_seq ORDER BY change_type DESC) = 1))"""

ROW_HISTORY_INTERVALS = f"""
    WITH steps AS {_ROW_COMMITS}, turns AS (
        SELECT s.* FROM steps s
        LEFT JOIN steps p ON p.row_id = s.row_id AND p.next_commit = s.commit_seq
        WHERE NOT coalesce(s.present AND p.present AND {null_safe_equal('s', 'p')}, false)
    )
    SELECT row_id, CAST(commit_seq AS BIGINT) AS valid_from,
           (SELECT min(commit_seq) FROM turns e
            WHERE e.row_id = t.row_id AND e.commit_seq > t.commit_seq) AS valid_to, {ORDER_COLUMNS_SQL}
    FROM turns t WHERE present"""

# Each row version is emitted at valid_from and retracted at valid_to.
REPAIRED_CHANGE_FEED = f"""
    WITH versions AS ({ROW_HISTORY_INTERVALS})
    SELECT v.row_id, v.valid_from AS commit_seq,
           CASE WHEN p.row_id IS NULL THEN 'INSERT' ELSE 'UPDATE_AFTER' END AS change_type, {of('v')}
    FROM versions v LEFT JOIN versions p ON p.row_id = v.row_id AND p.valid_to = v.valid_from
    WHERE v.valid_from > 0
    UNION ALL
    SELECT v.row_id, v.valid_to, CASE WHEN n.row_id IS NULL THEN 'DELETE' ELSE 'UPDATE_BEFORE' END, {of('v')}
    FROM versions v LEFT JOIN versions n ON n.row_id = v.row_id AND n.valid_from = v.valid_to
    WHERE v.valid_to IS NOT NULL"""

COLUMN_CHANGE_AUDIT = " UNION ALL ".join(
    f"""SELECT d.row_id, d.commit_seq, '{column}' AS column_name,
               CAST(d.{column} AS VARCHAR) AS old_value, CAST(i.{column} AS VARCHAR) AS new_value,
               writer_name
        FROM {DEDUPLICATED_FEED} d JOIN {DEDUPLICATED_FEED} i USING (row_id, commit_seq) LEFT JOIN commit_log USING (commit_seq)
        WHERE d.change_type = 'DELETE' AND i.change_type = 'INSERT'
          AND d.{column} IS DISTINCT FROM i.{column}"""
    for column in ORDER_COLUMNS_SQL.split(", ")
)

_CHANGE_COUNTS = f"""(
    SELECT commit_seq, count(*) FILTER (kind = 'INSERT') AS inserts,
           count(*) FILTER (kind = 'UPDATE') // 2 AS updates,
           count(*) FILTER (kind = 'DELETE') AS deletes,
           count(*) FILTER (kind = 'CARRY_OVER') // 2 AS carry_overs
    FROM {CLASSIFIED_CHANGES} GROUP BY commit_seq)"""

COMMIT_ACTIVITY = f"""
    WITH spans AS (
        SELECT commit_seq AS since, next_commit, count(*) AS n FROM {_ROW_COMMITS} WHERE present GROUP BY ALL
    ), commits AS (FROM {_CHANGE_COUNTS} FULL JOIN commit_log USING (commit_seq))
    SELECT commit_seq, committed_at, writer_name, coalesce(inserts, 0) AS inserts,
           coalesce(updates, 0) AS updates, coalesce(deletes, 0) AS deletes,
           coalesce(carry_overs, 0) AS carry_overs,
           (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM spans
            WHERE since <= greatest(c.commit_seq, 0)
              AND (next_commit IS NULL OR next_commit > c.commit_seq)) AS live_rows
    FROM commits c"""

CHANGE_BACKLOG = f"""
    SELECT object_id, object_name, consumed_commit,
           count(*) FILTER (inserts + updates + deletes > 0) AS pending_commits,
           CAST(coalesce(sum(inserts), 0) AS BIGINT) AS pending_inserts,
           CAST(coalesce(sum(updates), 0) AS BIGINT) AS pending_updates,
           CAST(coalesce(sum(deletes), 0) AS BIGINT) AS pending_deletes
    FROM catalog_objects LEFT JOIN {_CHANGE_COUNTS} k ON k.commit_seq > consumed_commit
    WHERE consumed_commit IS NOT NULL GROUP BY object_id, object_name, consumed_commit"""

REVENUE_RESTATEMENT = f"""
    SELECT *, CAST(revenue_after - revenue_before AS DECIMAL(20,2)) AS revenue_change FROM (
        SELECT region, {MONTH} AS order_month,
               count(*) FILTER (NOT later) AS orders_before, count(*) FILTER (later) AS orders_after,
               CAST(coalesce(sum(amount) FILTER (NOT later), 0) AS DECIMAL(20,2)) AS revenue_before,
               CAST(coalesce(sum(amount) FILTER (later), 0) AS DECIMAL(20,2)) AS revenue_after
        FROM (SELECT *, false AS later FROM {state(100)} UNION ALL SELECT *, true FROM {state(200)})
        GROUP BY region, order_month)
    WHERE orders_before <> orders_after OR revenue_before <> revenue_after"""

FEED_INTEGRITY_AUDIT = f"""
    SELECT * FROM (
        SELECT c.row_id, c.commit_seq,
               CASE WHEN c.change_type = 'DELETE' AND NOT coalesce(p.present, false)
                        THEN 'ORPHAN_DELETE'
                    WHEN c.change_type = 'DELETE' AND NOT {null_safe_equal('c', 'p')} THEN 'STALE_IMAGE'
                    WHEN c.change_type = 'INSERT' AND p.present THEN 'DOUBLE_INSERT'
                    WHEN c.change_type = 'INSERT' AND NOT p.present THEN 'REUSED_ID' END AS issue
        FROM (FROM {DEDUPLICATED_FEED} QUALIFY row_number() OVER (
                  PARTITION BY row_id, commit_seq ORDER BY change_type) = 1) c
        LEFT JOIN {_ROW_COMMITS} p ON p.row_id = c.row_id AND p.next_commit = c.commit_seq)
    WHERE issue IS NOT NULL"""

LINEAGE_BREAK_REPORT = f"""
    WITH changes AS {CLASSIFIED_CHANGES}, broken AS (
        SELECT commit_seq, count(*) AS broken_rows FROM (
            SELECT commit_seq, {ORDER_COLUMNS_SQL} FROM changes WHERE kind = 'DELETE'
            INTERSECT ALL
            SELECT commit_seq, {ORDER_COLUMNS_SQL} FROM changes WHERE kind = 'INSERT')
        GROUP BY commit_seq
    )
    SELECT commit_seq, writer_name, commit_kind, broken_rows,
           (SELECT count(DISTINCT row_id) FROM changes c
            WHERE c.commit_seq = b.commit_seq AND kind IN ('UPDATE', 'CARRY_OVER')) AS kept_ids
    FROM broken b LEFT JOIN commit_log USING (commit_seq)"""

TRACE_ROW_LINEAGE = f"""
    WITH changed AS (
        SELECT row_id, min(commit_seq) AS earliest,
               max(commit_seq) FILTER (kind <> 'CARRY_OVER') AS latest,
               count(*) FILTER (kind = 'UPDATE') // 2 AS updates
        FROM {CLASSIFIED_CHANGES} GROUP BY row_id
    ), traced AS (
        SELECT {of('s', 'row_id, order_id')},
               CASE WHEN o.row_id IS NULL THEN earliest ELSE 0 END AS first_commit,
               coalesce(latest, first_commit) AS last_commit, coalesce(updates, 0) AS update_count
        FROM {state()} s LEFT JOIN changed c ON s.row_id = c.row_id
        LEFT JOIN customer_orders o ON s.row_id = o.row_id
    )
    SELECT traced.*, writer_name AS last_writer
    FROM traced LEFT JOIN commit_log ON commit_seq = last_commit"""

REFRESH_LAG_REPORT = f"""
    WITH commits AS (
        SELECT commit_seq, committed_at, count(*) AS change_rows,
               count(*) FILTER (epoch_us(arrived_at) - epoch_us(committed_at) > 1200000000)
                   AS late_rows,
               max(arrived_at) AS complete_at
        FROM {DEDUPLICATED_FEED} LEFT JOIN commit_log USING (commit_seq) GROUP BY commit_seq, committed_at
    ), ready AS (
        SELECT *, (SELECT max(complete_at) FROM commits e WHERE e.commit_seq <= c.commit_seq)
                      AS ready_at
        FROM commits c WHERE committed_at IS NOT NULL
    )
    SELECT * EXCLUDE (committed_at),
           CAST(floor((epoch_us(ready_at) - epoch_us(committed_at)) / 1e6) AS BIGINT) AS lag_seconds,
           lag_seconds > 1200 AS missed_target
    FROM ready"""
