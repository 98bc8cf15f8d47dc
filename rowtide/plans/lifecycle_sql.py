"""DuckDB reference SQL for publishing, scheduled consumption and retention cleanup."""

from rowtide.plans.orders_sql import (
    MONTH,
    ORDER_COLUMNS_SQL,
    of,
    null_safe_equal,
    state,
)


def _enrich_orders(relation: str) -> str:
    return f"(SELECT row_id, order_id, product_name, amount, region, {MONTH} AS order_month FROM {relation})"


_PUBLISHED_SNAPSHOTS = [
    _enrich_orders(snapshot) for snapshot in (state(0), state(100), state(199), state())
]
_REWRITTEN_PARTITIONS = " UNION ALL ".join(
    f"SELECT order_month, {publication_number} AS number FROM ((FROM {old} EXCEPT FROM {new}) UNION (FROM {new} EXCEPT FROM {old}))"
    for publication_number, (old, new) in enumerate(
        zip(_PUBLISHED_SNAPSHOTS, _PUBLISHED_SNAPSHOTS[1:], strict=False), 2
    )
)

OPEN_TABLE_PUBLISH = f"""
    SELECT e.*, coalesce(w.number, 1) AS publication_no FROM {_PUBLISHED_SNAPSHOTS[-1]} e
    LEFT JOIN (SELECT order_month, max(number) AS number FROM ({_REWRITTEN_PARTITIONS}) GROUP BY order_month) w
      ON e.order_month IS NOT DISTINCT FROM w.order_month"""


def _known(cutoff: str) -> str:
    """Build SQL for each row's latest change that arrived before ``cutoff``, or else its base row, per run."""
    return f"""(
        SELECT * FROM (
            SELECT run_at, row_id, 0 AS commit_seq, 'INSERT' AS change_type, {ORDER_COLUMNS_SQL} FROM runs, customer_orders
            UNION ALL
            SELECT run_at, row_id, commit_seq, change_type, {ORDER_COLUMNS_SQL} FROM runs JOIN order_changes ON arrived_at < {cutoff})
        QUALIFY row_number() OVER (PARTITION BY run_at, row_id ORDER BY commit_seq DESC, change_type DESC) = 1)"""


def _images(action: str, image_alias: str, other_alias: str) -> str:
    return f"""
        SELECT n.run_at, n.row_id, '{action}' AS change_action,
               coalesce({other_alias}.change_type = 'INSERT', false) AS is_update,
               coalesce(n.commit_seq <= r.known_commit, false) AS late, {of(image_alias)}
        FROM now n LEFT JOIN earlier e USING (run_at, row_id) JOIN runs r USING (run_at)
        WHERE {image_alias}.change_type = 'INSERT'
          AND ({other_alias}.change_type IS DISTINCT FROM 'INSERT' OR NOT {null_safe_equal('n', 'e')})"""


SCHEDULED_STREAM_CONSUMPTION = f"""
    WITH runs AS (
        SELECT run_at, (SELECT max(commit_seq) FROM order_changes WHERE arrived_at < run_at - INTERVAL 6 HOUR)
                   AS known_commit
        FROM (SELECT DISTINCT CAST(time_bucket(INTERVAL 6 HOUR, arrived_at) + INTERVAL 6 HOUR AS TIMESTAMPTZ) AS run_at
              FROM order_changes)
    ), now AS {_known('run_at')}, earlier AS {_known('run_at - INTERVAL 6 HOUR')}
    {_images('INSERT', 'n', 'e')} UNION ALL {_images('DELETE', 'e', 'n')}"""

_RETENTION_HORIZON = "(SELECT coalesce(min(consumed_commit), 120) FROM catalog_objects WHERE consumed_commit >= 120)"

STREAM_RETENTION_CLEANUP = f"""
    SELECT row_id, CAST({_RETENTION_HORIZON} AS BIGINT) AS commit_seq, 'BASE' AS change_type, {ORDER_COLUMNS_SQL} FROM {state(_RETENTION_HORIZON)}
    UNION ALL
    SELECT DISTINCT row_id, commit_seq, change_type, {ORDER_COLUMNS_SQL} FROM order_changes WHERE commit_seq > {_RETENTION_HORIZON}"""
