"""DuckDB reference queries for the expected contents of the replicas after processing the full feed."""

from rowtide.plans.governance_sql import (
    MASKED_ORDER_COLUMNS_SQL,
    ROW_ACCESS_PREDICATE,
    cross_join_roles,
)
from rowtide.plans.orders_sql import MONTH, ORDER_COLUMNS_SQL, ORDER_AGGREGATES, state

LINKED_MIRROR_SYNC = f"SELECT row_id, {ORDER_COLUMNS_SQL}, last_commit FROM {state()}"

STREAM_ENRICHED_REFRESH = f"""
    SELECT row_id, order_id, product_name, amount, region, {MONTH} AS order_month FROM {state()}"""

STREAM_MERGE_TARGET = """
    SELECT * FROM orders_target ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT order_id, product_name, amount, region, arrived_at FROM order_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY commit_seq DESC, change_type DESC, row_id DESC) = 1
        AND change_type = 'INSERT'"""

STREAM_REGION_SUMMARY = (
    f"SELECT region, {ORDER_AGGREGATES} FROM {state()} GROUP BY region"
)

STREAM_GOVERNED_REPLICAS = f"""
    SELECT role_name, row_id, {MASKED_ORDER_COLUMNS_SQL}
    FROM {cross_join_roles(state(), 'US_ANALYST', 'EU_ANALYST')} WHERE {ROW_ACCESS_PREDICATE}"""

_ENRICHED = (
    f"struct_pack(order_id, product_name, amount, region, order_month := {MONTH})"
)

# Row counts for each daily refresh. Lag is omitted because it depends on wall-clock time.
DAILY_REFRESH_COUNTS = f"""
    WITH days AS (SELECT DISTINCT CAST(arrived_at AS DATE) AS feed_day FROM order_changes),
    versions AS (
        SELECT row_id, DATE '-infinity' AS day, 0 AS step, {_ENRICHED} AS image FROM customer_orders
        UNION ALL
        SELECT row_id, CAST(arrived_at AS DATE), 2 * commit_seq + CAST(change_type = 'INSERT' AS INT),
               CASE WHEN change_type = 'INSERT' THEN {_ENRICHED} END
        FROM order_changes
    ), states AS (
        SELECT feed_day, arg_max_null(image, step) FILTER (day < feed_day) AS old, arg_max_null(image, step) AS new
        FROM days JOIN versions ON day <= feed_day GROUP BY feed_day, row_id
    )
    SELECT feed_day, count(new) FILTER (old IS NULL) AS inserted_rows, count(old) FILTER (new IS NULL) AS deleted_rows,
           count(old) FILTER (new IS NOT NULL AND old IS DISTINCT FROM new) AS updated_rows, count(new) AS table_rows,
           CAST(if(feed_day = (SELECT max(feed_day) FROM days), 0, 1200) AS BIGINT) AS target_seconds
    FROM states GROUP BY feed_day"""
