"""DuckDB reference queries for the expected contents of the linked lakehouse replicas."""

from rowtide.plans.orders_sql import ORDER_COLUMNS_SQL, live, state

_RULE_COLUMNS = "object_id, column_name, rule_kind, rule_name"

LINKED_DATABASE_SYNC = f"""
    SELECT table_name, row_id, file_id, row_pos, {ORDER_COLUMNS_SQL}, {_RULE_COLUMNS}, tag_value FROM (
        SELECT 'ORDERS' AS table_name, row_id, {ORDER_COLUMNS_SQL} FROM {state()}
        UNION ALL BY NAME
        SELECT 'STORED' AS table_name, file_id, row_pos, row_id, {ORDER_COLUMNS_SQL} FROM {live()}
        UNION ALL BY NAME
        SELECT 'RULES' AS table_name, {_RULE_COLUMNS}, tag_value FROM governance_log
        QUALIFY row_number() OVER (PARTITION BY {_RULE_COLUMNS} ORDER BY logged_at DESC, event_id DESC) = 1 AND is_set)"""

SETTLED_REPLICA_QUERY = (
    f"SELECT row_id, {ORDER_COLUMNS_SQL} FROM {state()} WHERE region = 'US'"
)
