"""DuckDB reference SQL for the schema evolution queries."""

from rowtide.plans.orders_sql import (
    DEDUPLICATED_FEED,
    ORDER_COLUMNS_SQL,
    diff_snapshots,
    state,
)

_VERSIONS = f"""(
    SELECT row_id, CAST(0 AS BIGINT) AS commit_seq, {ORDER_COLUMNS_SQL} FROM customer_orders
    UNION ALL SELECT row_id, commit_seq, {ORDER_COLUMNS_SQL} FROM {DEDUPLICATED_FEED} WHERE change_type = 'INSERT')"""

RENAME_COLUMN_READ = f"""
    SELECT row_id, commit_seq, order_id, amount AS order_total, region AS market FROM {_VERSIONS}"""

DROP_COLUMN_READD = f"""
    SELECT row_id, commit_seq, order_id, amount,
           CASE WHEN commit_seq > 100 THEN product_name END AS product_name
    FROM {_VERSIONS}"""

CHANGES_ACROSS_SCHEMA_CHANGE = f"""
    SELECT row_id, change_action, is_update, order_id, product_name, amount AS net_amount, region,
           CAST(NULL AS VARCHAR) AS loyalty_tier
    FROM {diff_snapshots('customer_orders', state(), 'order_id, product_name, amount, region')}"""

# Shared CTEs. ``names``: each column's name after ``n`` DDL statements. ``written``: the number of
# statements applied when each record was written. ``cell_values``: each record's value per column at write time.
RECORD_TABLES = """
    WITH RECURSIVE statements AS (
        SELECT *, row_number() OVER (ORDER BY after_commit, change_no) AS n FROM schema_changes
    ), replay(n, ids, names) AS (
        SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[]), CAST([] AS VARCHAR[])
        UNION ALL
        SELECT s.n,
               CASE WHEN change_kind = 'ADD' AND list_position(names, column_name) IS NULL
                    THEN list_append(ids, change_no) ELSE ids END,
               CASE WHEN change_kind = 'ADD' AND list_position(names, column_name) IS NULL
                        THEN list_append(names, column_name)
                    WHEN change_kind = 'DROP'
                        THEN list_transform(names, lambda x: nullif(x, column_name))
                    WHEN change_kind = 'RENAME' AND new_name IS NOT NULL
                         AND list_position(names, new_name) IS NULL
                        THEN list_transform(names, lambda x: if(x = column_name, new_name, x))
                    ELSE names END
        FROM replay r JOIN statements s ON s.n = r.n + 1
    ), names AS (
        SELECT * FROM (SELECT n, unnest(ids) AS id, unnest(names) AS name,
                              generate_subscripts(ids, 1) AS place FROM replay)
        WHERE name IS NOT NULL
    ), written AS (
        SELECT *, (SELECT count(*) FROM statements WHERE after_commit < b.commit_seq) AS n
        FROM order_batches b
    ), cell_values AS (
        SELECT record_id, id,
               list_filter(cells, lambda c: c.column_name = name)[-1].cell_text AS cell_text
        FROM written JOIN names USING (n)
    )"""

SCHEMA_SYNC_READ = f"""{RECORD_TABLES}
    SELECT b.record_id, c.name AS column_name, cell_text
    FROM order_batches b JOIN names c ON c.n = (SELECT max(n) FROM written)
    LEFT JOIN cell_values v ON v.record_id = b.record_id AND v.id = c.id"""

SCHEMA_COLUMN_HISTORY = f"""{RECORD_TABLES}, lives AS (
        SELECT id, arg_min(name, n) AS first_name, arg_max(name, n) AS last_name,
               count(*) FILTER (name <> earlier) AS renames, max(n) AS last_n
        FROM (SELECT *, lag(name) OVER (PARTITION BY id ORDER BY n) AS earlier FROM names)
        GROUP BY id
    )
    SELECT id AS change_no, first_name, last_name, renames,
           (SELECT after_commit FROM statements WHERE n = last_n + 1) AS dropped_after,
           (SELECT count(cell_text) FROM cell_values v WHERE v.id = lives.id) AS filled_values
    FROM lives"""

SCHEMA_DRIFT_REPORT = f"""{RECORD_TABLES}, cells AS (
        SELECT record_id, commit_seq, n, cell.column_name
        FROM (SELECT record_id, commit_seq, n, unnest(cells) AS cell FROM written)
        WHERE cell IS NOT NULL
    )
    SELECT commit_seq, column_name, count(*) AS stray_cells,
           count(DISTINCT record_id) AS stray_records,
           bool_or(EXISTS (SELECT 1 FROM names WHERE names.n <= c.n AND name = c.column_name))
               AS former_name
    FROM cells c
    WHERE NOT EXISTS (SELECT 1 FROM names WHERE names.n = c.n AND name = c.column_name)
    GROUP BY commit_seq, column_name"""

NORMALIZE_IDENTIFIERS = """
    SELECT object_id, CAST(column_no AS INTEGER) AS column_no, column_name,
           translate(column_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS folded_name,
           NOT regexp_full_match(column_name, '[A-Z_][A-Z0-9_$]*') AS needs_quotes,
           count(*) OVER (PARTITION BY object_id, folded_name) > 1 AS collides
    FROM (SELECT object_id, unnest(column_names) AS column_name,
                 generate_subscripts(column_names, 1) AS column_no FROM catalog_objects)
    WHERE column_name IS NOT NULL"""
