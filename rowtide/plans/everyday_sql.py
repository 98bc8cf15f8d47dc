"""DuckDB reference SQL for the common order queries."""

from rowtide.plans.orders_sql import MONTH, diff_snapshots, live, state

ORDER_LINES = (
    "SELECT order_id, product_name AS product, amount AS price FROM customer_orders"
)

ORDERS_WITH_TAX = """
    SELECT * EXCLUDE (amount), CAST(round(amount * 0.19, 2) AS DECIMAL(10,2)) AS tax,
           CAST(amount + tax AS DECIMAL(11,2)) AS gross_amount
    FROM customer_orders"""

ORDERS_IN_REGION = "SELECT * FROM customer_orders WHERE region = 'EU'"

ORDERS_IN_PERIOD = """
    SELECT * FROM customer_orders WHERE year(order_date) = 2025 AND quarter(order_date) = 1"""

ORDERS_IN_AMERICAS = "SELECT * FROM customer_orders WHERE region IN ('US', 'CA', 'BR')"

DELETION_VECTOR_FILES = (
    "SELECT * FROM table_files WHERE ends_with(file_name, '-deletes.puffin')"
)

US_REFUNDS = "SELECT * FROM customer_orders WHERE region = 'US' AND amount < 0"

ORDERS_BY_REGION_AND_SIZE = """
    SELECT * FROM customer_orders ORDER BY region NULLS LAST, amount DESC NULLS LAST, row_id"""

LARGEST_ORDERS = (
    "SELECT * FROM customer_orders ORDER BY amount DESC NULLS LAST, row_id LIMIT 10"
)

LIVE_ROW_COUNT = f"SELECT count(*) AS live_rows FROM {live()}"

ARRIVAL_MATCHES = """
    SELECT DISTINCT arrival_id, order_id,
           (SELECT count(*) FROM orders_target t WHERE t.order_id = a.order_id) AS target_rows
    FROM order_arrivals a"""

NEVER_DELETED_ORDERS = """
    SELECT * FROM customer_orders
    WHERE row_id NOT IN (SELECT row_id FROM order_changes WHERE change_type = 'DELETE')"""

CHANGES_SINCE_LOAD = f"SELECT * FROM {diff_snapshots('customer_orders', state(100))}"

ORDERS_WITHOUT_REFUNDS = (
    "SELECT * FROM customer_orders WHERE amount IS NULL OR amount >= 0"
)

TARGET_WITH_SOURCE_VALUES = """
    WITH newest AS (
        FROM customer_orders WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC) = 1
    )
    SELECT * FROM orders_target ANTI JOIN newest USING (order_id)
    UNION ALL
    SELECT s.order_id, s.product_name, s.amount, s.region, t.last_updated
    FROM newest s LEFT JOIN orders_target t ON s.order_id = t.order_id
    WHERE s.amount IS NULL OR s.amount >= 0"""

ORDERS_WITH_LOYALTY_TIER = (
    "SELECT *, CAST(NULL AS VARCHAR) AS loyalty_tier FROM customer_orders"
)

ORDER_SIZE_CLASSES = """
    SELECT row_id, CASE WHEN amount IS NULL THEN 'UNKNOWN' WHEN amount >= 100 THEN 'LARGE'
                        WHEN amount >= 0 THEN 'SMALL' ELSE 'REFUND' END AS size_class
    FROM customer_orders"""

ORDER_CAPTIONS = (
    "SELECT row_id, region || ': ' || product_name AS caption FROM customer_orders"
)

AMOUNTS_IN_OTHER_TYPES = """
    SELECT row_id, CAST(trunc(amount) AS INTEGER) AS whole,
           CAST(round(amount, 1) AS DECIMAL(10,1)) AS tenths, CAST(amount AS VARCHAR) AS text
    FROM customer_orders"""

QUOTED_PRICES = """
    SELECT row_id, try_cast(round(amount * 1.1, 2) AS DECIMAL(10,2)) AS raised,
           CAST(amount + 4.90 AS DECIMAL(11,2)) AS with_fee,
           CAST(amount - trunc(amount) AS DECIMAL(10,2)) AS cents
    FROM customer_orders"""

PAYMENT_DUE_DATES = """
    SELECT row_id, order_date + if(amount > 500, 60, 30) AS due_date FROM customer_orders"""

ORDER_MONTHS = f"SELECT row_id, {MONTH} AS order_month FROM customer_orders"

ORDERS_WITH_FALLBACKS = """
    SELECT row_id, coalesce(customer_id, 0) AS customer_id,
           coalesce(order_date, DATE '1970-01-01') AS order_date,
           coalesce(amount, 0.00) AS amount, coalesce(region, 'UNKNOWN') AS region
    FROM customer_orders"""

ORDER_ROW_LABELS = """
    SELECT row_id, lpad(hex(row_id), 16, '0') || ':' || row_id AS row_label FROM customer_orders"""

ORDERS_FOR_ROLE = """
    SELECT 'US_ANALYST' AS role_name, row_id, CAST(-1.00 AS DECIMAL(10,2)) AS amount, region
    FROM customer_orders WHERE region = 'US'"""
