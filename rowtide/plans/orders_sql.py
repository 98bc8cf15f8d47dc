"""Shared DuckDB SQL fragments for computing expected query results.

They favor direct definitions over scalability, so that they stay independent of the Spark
implementation they verify.
"""

ORDER_COLUMNS_SQL = "order_id, customer_id, order_date, product_name, amount, region"
MONTH = "strftime(order_date, '%Y-%m')"
RUN_TIME = "TIMESTAMPTZ '2026-02-06 00:00:00+00'"


def null_safe_equal(left: str, right: str, columns: str = ORDER_COLUMNS_SQL) -> str:
    """Build a null-safe equality predicate on ``columns`` for aliases ``left`` and ``right``."""
    return (
        "("
        + " AND ".join(
            f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
        )
        + ")"
    )


def of(alias: str, columns: str = ORDER_COLUMNS_SQL) -> str:
    return ", ".join(f"{alias}.{column}" for column in columns.split(", "))


DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM order_changes)"


def state(commit: str | int = "9223372036854775807") -> str:
    """Build a subquery for the orders as of ``commit``, including each row's ``last_commit``."""
    return f"""(
        SELECT row_id, {ORDER_COLUMNS_SQL}, commit_seq AS last_commit FROM (
            SELECT row_id, 0 AS commit_seq, 'INSERT' AS change_type, {ORDER_COLUMNS_SQL} FROM customer_orders
            UNION ALL
            SELECT row_id, commit_seq, change_type, {ORDER_COLUMNS_SQL} FROM order_changes
            WHERE commit_seq <= {commit}
            ) QUALIFY row_number() OVER (
                PARTITION BY row_id ORDER BY commit_seq DESC, change_type DESC) = 1
            AND change_type = 'INSERT')"""


def diff_snapshots(
    old: str, new: str, columns: str = ORDER_COLUMNS_SQL, extra: str = ""
) -> str:
    """Build a subquery for the net changes between two snapshots, each unique on ``row_id``."""
    union_branches = (("DELETE", old, new), ("INSERT", new, old))
    return (
        "("
        + " UNION ALL ".join(
            f"""SELECT a.row_id, '{action}' AS change_action, b.row_id IS NOT NULL AS is_update,
                   {of('a', columns)}{extra}
            FROM {left} a LEFT JOIN {right} b ON a.row_id = b.row_id
            WHERE b.row_id IS NULL OR NOT {null_safe_equal('a', 'b', columns)}"""
            for action, left, right in union_branches
        )
        + ")"
    )


def net_changes(where: str = "true") -> str:
    """Build a subquery for the change feed's net changes, each with its row image's ``commit_seq``."""

    def select_boundary_images(direction: str, change_type: str) -> str:
        return f"""(SELECT * FROM {DEDUPLICATED_FEED} WHERE {where} QUALIFY row_number() OVER (
            PARTITION BY row_id ORDER BY commit_seq {direction}, change_type {direction}) = 1
            AND change_type = '{change_type}')"""

    return diff_snapshots(
        select_boundary_images("ASC", "DELETE"),
        select_boundary_images("DESC", "INSERT"),
        extra=", a.commit_seq",
    )


# Deduplicated changes with a ``kind``: CARRY_OVER or UPDATE if paired, otherwise the change type.
CLASSIFIED_CHANGES = f"""(
    SELECT a.*, CASE WHEN b.row_id IS NULL THEN a.change_type
                     WHEN {null_safe_equal('a', 'b')} THEN 'CARRY_OVER' ELSE 'UPDATE' END AS kind
    FROM {DEDUPLICATED_FEED} a LEFT JOIN {DEDUPLICATED_FEED} b
      ON a.row_id = b.row_id AND a.commit_seq = b.commit_seq AND a.change_type <> b.change_type)"""

VALID_ARRIVALS = r"""(
    SELECT DISTINCT arrival_id, received_at, order_id, customer_id,
           try_cast(order_date AS DATE) AS order_date, product_name,
           try_cast(amount AS DECIMAL(10,2)) AS amount, region
    FROM order_arrivals a
    WHERE (a.order_date IS NULL
           OR (regexp_full_match(a.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND year(try_cast(a.order_date AS DATE)) >= 1))
      AND (a.amount IS NULL OR regexp_full_match(a.amount, '-?[0-9]{1,8}(\.[0-9]{1,2})?')))"""

NEXT_ROW_ID = "(SELECT coalesce(max(row_id) + 1, 0) FROM customer_orders)"
PRICE_IN_RANGE = "(amount IS NULL OR abs(round(amount * 1.1, 2)) < 100000000)"


def repriced_columns(condition: str) -> str:
    """Build the order column select list, with a price increase for rows matching ``condition``."""
    return f"""order_id, customer_id, order_date,
        CASE WHEN {condition} THEN product_name || '-UPDATED' ELSE product_name END AS product_name,
        CAST(CASE WHEN {condition} THEN round(amount * 1.1, 2) ELSE amount END AS DECIMAL(10,2))
            AS amount,
        region"""


def live(commit: int | None = None) -> str:
    """Build a subquery for the stored rows that are live as of ``commit`` (default: latest)."""
    commit_filter = "true" if commit is None else f"commit_seq <= {commit}"
    return f"""(SELECT * FROM stored_rows s WHERE {commit_filter} AND NOT EXISTS (
        SELECT 1 FROM (SELECT * FROM delete_marks WHERE {commit_filter}) m
        WHERE m.file_id = s.file_id AND m.row_pos = s.row_pos))"""


ROWS_WITH_MARKED_AT = """(SELECT s.*, (SELECT min(m.commit_seq) FROM delete_marks m
                          WHERE m.file_id = s.file_id AND m.row_pos = s.row_pos) AS marked_at
             FROM stored_rows s)"""

ORDER_AGGREGATES = (
    "count(*) AS total_orders, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue"
)
