"""DuckDB reference queries for the rows visible to each role as grants change."""

from rowtide.plans.orders_sql import ORDER_COLUMNS_SQL, state

GRANTED_ROW_ACCESS = """
    SELECT stage_no, role_name, row_id, order_id, customer_id, order_date, product_name,
           CASE WHEN role_name IN ('ACCOUNTADMIN', 'FINANCE_ADMIN') THEN amount ELSE -1.00 END AS amount, region
    FROM customer_orders JOIN (VALUES
        (1, 'ACCOUNTADMIN', NULL), (1, 'US_ANALYST', 'US'), (1, 'EU_ANALYST', 'EU'),
        (2, 'ACCOUNTADMIN', NULL), (2, 'US_ANALYST', 'US'), (2, 'US_ANALYST', 'EU'), (2, 'FINANCE_ADMIN', 'EU')
    ) AS sees (stage_no, role_name, only_region) ON only_region IS NULL OR only_region = region"""

GRANTED_STREAM_COPY = f"""
    SELECT 1 AS run_no, {ORDER_COLUMNS_SQL} FROM customer_orders WHERE region = 'US'
    UNION ALL SELECT 2, {ORDER_COLUMNS_SQL} FROM {state(100)} WHERE region IN ('US', 'EU')
    UNION ALL SELECT 3, {ORDER_COLUMNS_SQL} FROM {state()} WHERE region = 'EU'"""
