"""DuckDB reference SQL for the DML statements on the orders table."""

from rowtide.plans.orders_sql import (
    NEXT_ROW_ID,
    ORDER_COLUMNS_SQL,
    VALID_ARRIVALS,
    diff_snapshots,
    of,
    null_safe_equal,
)

WITH_DELIVERIES = f"""(
    SELECT row_id, {ORDER_COLUMNS_SQL}, 0 AS written FROM customer_orders
    UNION ALL
    SELECT {NEXT_ROW_ID} + (row_number() OVER (ORDER BY arrival_id) - 1), {ORDER_COLUMNS_SQL}, 1
    FROM {VALID_ARRIVALS})"""

ORDERS_CHANGE_COMMITS = f"""
    WITH updated AS (
        SELECT row_id, order_id, customer_id, order_date,
               CASE WHEN region = 'EU' THEN product_name || ' Pro' ELSE product_name END
                   AS product_name,
               CAST(CASE WHEN region = 'EU' THEN 299.99 ELSE amount END AS DECIMAL(10,2)) AS amount,
               region, CAST(NULL AS VARCHAR) AS loyalty_tier,
               CAST(CASE WHEN region = 'EU' THEN 2 ELSE written END AS BIGINT) AS last_commit
        FROM {WITH_DELIVERIES}
    )
    SELECT * FROM updated WHERE amount IS NULL OR amount >= 0"""

DAILY_NET_CHANGES = "SELECT * FROM " + diff_snapshots(
    "customer_orders", f"({ORDERS_CHANGE_COMMITS})"
)

UPDATE_WHERE_CHANGELOG = f"""
    WITH discounted AS (
        SELECT row_id, order_id, customer_id, order_date, product_name,
               CAST(round(c.amount * 0.9, 2) AS DECIMAL(10,2)) AS amount,
               CASE WHEN c.amount > 500 THEN 'REVIEW' ELSE c.region END AS region
        FROM customer_orders c WHERE order_date < DATE '2025-01-01'
    )
    SELECT a.row_id, 'UPDATE_BEFORE' AS change_type, {of('a')}
    FROM customer_orders a JOIN discounted b USING (row_id) WHERE NOT {null_safe_equal('a', 'b')}
    UNION ALL
    SELECT a.row_id, 'UPDATE_AFTER', {of('b')}
    FROM customer_orders a JOIN discounted b USING (row_id) WHERE NOT {null_safe_equal('a', 'b')}"""

DELETE_BY_KEYS = f"""
    SELECT row_id, {ORDER_COLUMNS_SQL} FROM customer_orders c
    WHERE NOT EXISTS (SELECT 1 FROM order_arrivals a WHERE a.order_id = c.order_id)"""

UPSERT_ARRIVALS = f"""
    WITH winners AS (
        SELECT * FROM {VALID_ARRIVALS} WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY received_at DESC, arrival_id DESC) = 1
    )
    SELECT c.row_id, {of('w')}, 'UPDATED' AS merge_action
    FROM customer_orders c JOIN winners w USING (order_id)
    UNION ALL
    SELECT row_id, {ORDER_COLUMNS_SQL}, 'KEPT' FROM customer_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT {NEXT_ROW_ID} + (row_number() OVER (ORDER BY order_id) - 1), {ORDER_COLUMNS_SQL}, 'INSERTED'
    FROM winners ANTI JOIN customer_orders USING (order_id)"""
