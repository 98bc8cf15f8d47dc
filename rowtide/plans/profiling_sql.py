"""DuckDB SQL for the expected results of the exact data quality checks."""

_EMPTY_OR_UNTRIMMED = "{0} = '' OR {0} LIKE ' %' OR {0} LIKE '% '"
_VIOLATION_PREDICATES = {
    "order_id": "order_id < 1",
    "customer_id": "customer_id < 1",
    "order_date": "year(order_date) NOT BETWEEN 2024 AND 2026",
    "product_name": _EMPTY_OR_UNTRIMMED.format("product_name"),
    "amount": "amount < 0",
    "region": _EMPTY_OR_UNTRIMMED.format("region"),
}

QUALITY_METRICS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count({column}) AS null_values, count(DISTINCT {column}) AS distinct_values,
               count({column}) - count(DISTINCT {column}) AS repeated_values,
               count(*) FILTER ({predicate}) AS violations
        FROM customer_orders""" for column, predicate in _VIOLATION_PREDICATES.items()
)

CHECK_PRIMARY_KEY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, order_id,
               if(order_id IS NULL, 'NULL_KEY', 'DUPLICATE_KEY') AS violation, count(*) AS key_rows,
               count(DISTINCT row(product_name, amount, region)) AS distinct_versions
        FROM {table} GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1"""
    for table in ("customer_orders", "orders_target")
)
