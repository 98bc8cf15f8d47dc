"""DuckDB SQL for the expected contents of the derived tables and summaries, fully recomputed."""

from rowtide.plans.orders_sql import MONTH, ORDER_AGGREGATES, of, null_safe_equal, state

_ENRICHED_COLUMNS = "order_id, product_name, amount, region, order_month"


def _enrich_orders(relation: str) -> str:
    return f"(SELECT *, {MONTH} AS order_month FROM {relation})"


ENRICHED_ORDERS_TABLE = (
    f"SELECT {_ENRICHED_COLUMNS} FROM {_enrich_orders('customer_orders')}"
)

ENRICHED_INCREMENTAL_REFRESH = f"""
    SELECT n.row_id, {of('n', _ENRICHED_COLUMNS)},
           CASE WHEN o.row_id IS NULL THEN 'INSERTED' WHEN {null_safe_equal('n', 'o', _ENRICHED_COLUMNS)} THEN 'KEPT'
                ELSE 'UPDATED' END AS refresh_action
    FROM {_enrich_orders(state(120))} n LEFT JOIN {_enrich_orders(state(80))} o ON n.row_id = o.row_id"""

REGION_SUMMARY_WRITEBACK = (
    f"SELECT region, {ORDER_AGGREGATES} FROM customer_orders GROUP BY region"
)

REGION_SUMMARY_INCREMENTAL = " UNION ALL ".join(
    f"""SELECT CAST({commit} AS BIGINT) AS refresh_commit, region, {ORDER_AGGREGATES}
        FROM {state(commit)} GROUP BY region""" for commit in (0, 50, 100, 150, 200)
)

CUSTOMER_TOTALS_INCREMENTAL = f"""
    SELECT customer_id, {ORDER_AGGREGATES}, max(amount) AS max_amount, max(order_date) AS last_order_date
    FROM {state()} GROUP BY customer_id"""

REGION_RANGES_INCREMENTAL = f"""
    SELECT region, count(*) AS total_orders, max(amount) AS max_amount, max(order_date) AS last_order_date,
           min(amount) AS min_amount, min(order_date) AS first_order_date,
           count(DISTINCT customer_id) AS customers, count(DISTINCT product_name) AS products
    FROM {state()} GROUP BY region"""

ORDERS_END_TO_END = f"""
    SELECT region, order_month, {ORDER_AGGREGATES}, count(*) FILTER (changed) AS changed_orders
    FROM (SELECT n.*, o.row_id IS NULL OR NOT {null_safe_equal('n', 'o')} AS changed
          FROM {_enrich_orders(state())} n LEFT JOIN customer_orders o ON n.row_id = o.row_id)
    GROUP BY region, order_month"""

_HAS_CHANGES = "EXISTS (FROM order_changes)"

ANY_QUERY_INCREMENTAL_REFRESH = f"""
    SELECT 'monthly' AS table_name, if({_HAS_CHANGES}, 'INCREMENTAL', 'NO_CHANGES') AS refresh_mode, region,
           {MONTH} AS period, {ORDER_AGGREGATES}
    FROM {state()} GROUP BY region, period
    UNION ALL
    SELECT 'yearly', if({_HAS_CHANGES}, 'FULL', 'NO_CHANGES'), NULL, strftime(order_date, '%Y') AS period, {ORDER_AGGREGATES}
    FROM {state()} GROUP BY period"""
