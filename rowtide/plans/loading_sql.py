"""DuckDB SQL for the expected results of the loading queries."""

from rowtide.plans.orders_sql import (
    PRICE_IN_RANGE,
    ORDER_COLUMNS_SQL,
    VALID_ARRIVALS,
    repriced_columns,
)

ORDERS_TABLE_LOAD = f"""
    SELECT arrival_id, row_number() OVER (ORDER BY arrival_id) - 1 AS row_id, {ORDER_COLUMNS_SQL}
    FROM {VALID_ARRIVALS}"""

ORDERS_BULK_REPRICE = f"""
    SELECT row_id, {repriced_columns('updated')}, updated
    FROM (SELECT *, coalesce(order_id BETWEEN 5000 AND 5999 AND {PRICE_IN_RANGE}, false) AS updated
          FROM customer_orders)"""
