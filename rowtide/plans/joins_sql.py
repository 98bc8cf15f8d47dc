"""DuckDB reference SQL for the joined table, fully recomputed at every refresh."""

from rowtide.plans.orders_sql import live, null_safe_equal, state

_VALUE_COLUMNS = "order_id, customer_id, amount, other_orders, other_revenue"


def _joined_snapshot(orders: str, other_orders: str) -> str:
    return f"""(
        SELECT row_id, order_id, customer_id, amount, coalesce(other_orders, 0) AS other_orders, other_revenue
        FROM {orders} LEFT JOIN (
            SELECT customer_id, count(*) AS other_orders, CAST(sum(amount) AS DECIMAL(20,2)) AS other_revenue
            FROM {other_orders} GROUP BY customer_id) USING (customer_id))"""


def _when_changed_by_refresh(refresh_number: int) -> str:
    current = f"b{refresh_number}"
    previous = f"b{refresh_number - 1}"
    return f"WHEN {previous}.row_id IS NULL OR NOT {null_safe_equal(current, previous, _VALUE_COLUMNS)} THEN {refresh_number}"


JOINED_INCREMENTAL_REFRESH = f"""
    SELECT b3.*, CASE {_when_changed_by_refresh(3)} {_when_changed_by_refresh(2)} {_when_changed_by_refresh(1)} ELSE 0 END AS last_refresh
    FROM {_joined_snapshot(state(), live())} b3
    LEFT JOIN {_joined_snapshot(state(150), live(150))} b2 ON b2.row_id = b3.row_id
    LEFT JOIN {_joined_snapshot(state(150), live(50))} b1 ON b1.row_id = b3.row_id
    LEFT JOIN {_joined_snapshot(state(50), live(50))} b0 ON b0.row_id = b3.row_id"""
