"""DuckDB reference SQL for the governed reads and the catalog's policy and tag reports."""

from rowtide.plans.orders_sql import MONTH, ORDER_AGGREGATES, net_changes
from rowtide.plans.schemas_sql import RECORD_TABLES

ROW_ACCESS_PREDICATE = """coalesce(CASE role_name WHEN 'ACCOUNTADMIN' THEN true WHEN 'US_ANALYST' THEN region = 'US'
                                     WHEN 'EU_ANALYST' THEN region = 'EU' END, false)"""
_UNMASKED_ROLE_PREDICATE = "role_name IN ('ACCOUNTADMIN', 'FINANCE_ADMIN')"
MASKED_ORDER_COLUMNS_SQL = f"""order_id, customer_id, order_date, product_name,
    CAST(CASE WHEN {_UNMASKED_ROLE_PREDICATE} THEN amount ELSE -1.00 END AS DECIMAL(10,2)) AS amount, region"""


def cross_join_roles(relation: str, *roles: str) -> str:
    return f"(SELECT unnest({list(roles)}) AS role_name, * FROM {relation})"


_ORDERS_PER_ROLE = cross_join_roles(
    "customer_orders",
    "ACCOUNTADMIN",
    "FINANCE_ADMIN",
    "US_ANALYST",
    "EU_ANALYST",
    "GUEST",
)

GOVERNED_ORDERS_PUBLISH = f"SELECT role_name, row_id, {MASKED_ORDER_COLUMNS_SQL} FROM {_ORDERS_PER_ROLE} WHERE {ROW_ACCESS_PREDICATE}"

MASK_AMOUNT_BY_ROLE = f"""
    SELECT role_name, row_id, {MASKED_ORDER_COLUMNS_SQL}
    FROM {cross_join_roles('customer_orders', 'FINANCE_ADMIN', 'US_ANALYST', 'finance_admin')}"""

POLICY_IMPACT_BY_ROLE = f"""
    SELECT role_name, region, count(*) FILTER ({ROW_ACCESS_PREDICATE}) AS visible_rows,
           count(*) FILTER (NOT {ROW_ACCESS_PREDICATE}) AS hidden_rows,
           count(*) FILTER ({ROW_ACCESS_PREDICATE} AND NOT {_UNMASKED_ROLE_PREDICATE}) AS masked_cells
    FROM {_ORDERS_PER_ROLE} GROUP BY role_name, region"""

GOVERNED_REGION_SUMMARY = f"""
    SELECT role_name, region, {MONTH} AS order_month, {ORDER_AGGREGATES},
           count(*) FILTER (amount > 100) AS large_orders
    FROM ({GOVERNED_ORDERS_PUBLISH}) GROUP BY role_name, region, order_month"""

GOVERNED_CHANGE_FEED = f"""
    SELECT role_name, row_id, change_action,
           count(*) OVER (PARTITION BY role_name, row_id) = 2 AS is_update, {MASKED_ORDER_COLUMNS_SQL}
    FROM {cross_join_roles(net_changes(), 'ACCOUNTADMIN', 'US_ANALYST', 'EU_ANALYST')} WHERE {ROW_ACCESS_PREDICATE}"""

GOVERNED_SCHEMA_EVOLUTION = f"""{RECORD_TABLES}, today AS (
        FROM names WHERE n = (SELECT max(n) FROM replay)
    ), firsts AS (
        SELECT name, arg_min(id, n) AS id
        FROM (SELECT id, arg_min(name, n) AS name, min(n) AS n FROM names GROUP BY id) GROUP BY name
    ), visible AS (
        SELECT record_id FROM cell_values SEMI JOIN today USING (id)
        WHERE id = (SELECT id FROM firsts WHERE name = 'region') AND cell_text = 'EU'
    )
    SELECT r.record_id, c.name AS column_name,
           CASE WHEN c.id = (SELECT id FROM firsts WHERE name = 'amount') THEN '-1.00'
                ELSE cell_text END AS cell_text
    FROM visible r JOIN today c ON true
    LEFT JOIN cell_values v ON v.record_id = r.record_id AND v.id = c.id"""

_LATEST_STATEMENTS = """(FROM governance_log QUALIFY row_number() OVER (
    PARTITION BY object_id, column_name, rule_kind, rule_name
    ORDER BY logged_at DESC, event_id DESC) = 1)"""

POLICY_REFERENCES = f"""
    SELECT d.object_id, column_name, rule_kind, rule_name, object_name, logged_at AS bound_at,
           CASE WHEN o.object_id IS NULL THEN 'NO_OBJECT'
                WHEN column_name IS NULL OR list_contains(column_names, column_name) THEN 'ACTIVE'
                ELSE 'NO_COLUMN' END AS status
    FROM {_LATEST_STATEMENTS} d LEFT JOIN catalog_objects o ON d.object_id = o.object_id
    WHERE is_set AND rule_kind IN ('MASK', 'ROW_ACCESS')"""

OBJECT_TAGS_CURRENT = f"""
    WITH tags AS (FROM {_LATEST_STATEMENTS} WHERE rule_kind = 'TAG')
    SELECT object_id, column_name, rule_name AS tag_name, object_name,
           CASE WHEN is_set THEN tag_value END AS tag_value, is_set AS in_force
    FROM tags JOIN catalog_objects USING (object_id)
    UNION ALL
    SELECT object_id, NULL, 'SEMANTIC_CATEGORY', object_name, NULL, false
    FROM catalog_objects ANTI JOIN (
        FROM tags WHERE column_name IS NULL AND rule_name = 'SEMANTIC_CATEGORY') USING (object_id)"""

UNPROTECTED_TAGGED_COLUMNS = f"""
    WITH rules AS (FROM {_LATEST_STATEMENTS} WHERE is_set)
    SELECT object_id, column_name, object_name, tag_value AS category,
           object_id IN (SELECT object_id FROM rules WHERE rule_kind = 'ROW_ACCESS') AS has_row_policy
    FROM rules JOIN catalog_objects USING (object_id)
    ANTI JOIN (FROM rules WHERE rule_kind = 'MASK') USING (object_id, column_name)
    WHERE rule_kind = 'TAG' AND rule_name = 'SEMANTIC_CATEGORY'
      AND tag_value IN ('FINANCIAL', 'PERSONAL') AND list_contains(column_names, column_name)"""

MASKS_LOST_DOWNSTREAM = f"""
    WITH masks AS (FROM {_LATEST_STATEMENTS} WHERE is_set AND rule_kind = 'MASK')
    SELECT DISTINCT o.object_id, m.column_name, o.source_id
    FROM catalog_objects o JOIN masks m ON m.object_id = o.source_id
    WHERE list_contains(o.column_names, m.column_name) AND NOT EXISTS (
        SELECT 1 FROM masks own WHERE own.object_id = o.object_id AND own.column_name = m.column_name)"""

TAG_PROPAGATION = f"""
    WITH RECURSIVE own AS (
        SELECT object_id, tag_value FROM {_LATEST_STATEMENTS} SEMI JOIN catalog_objects USING (object_id)
        WHERE rule_kind = 'TAG' AND rule_name = 'SEMANTIC_CATEGORY' AND column_name IS NULL
          AND is_set AND tag_value IS NOT NULL
    ), heirs(object_id, category, from_object_id, distance) AS (
        SELECT object_id, tag_value, object_id, CAST(0 AS BIGINT) FROM own
        UNION ALL
        SELECT o.object_id, category, from_object_id, distance + 1
        FROM heirs h JOIN catalog_objects o ON o.source_id = h.object_id
        WHERE o.object_id NOT IN (SELECT object_id FROM own)
    )
    SELECT object_id, category, from_object_id, distance
    FROM catalog_objects LEFT JOIN heirs USING (object_id)"""
