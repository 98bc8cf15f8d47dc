"""DuckDB SQL for the expected results of the keyed target queries."""

from itertools import pairwise

from rowtide.plans.orders_sql import RUN_TIME, diff_snapshots, net_changes, state

_ORDER_COLUMNS = "order_id, product_name, amount, region"


def merged_target(changes: str) -> str:
    """Build the query that returns the target after merging the net ``changes``."""
    return f"""
    WITH images AS (
        SELECT *, order_id IN (SELECT order_id FROM orders_target) AS matched
        FROM {changes} WHERE order_id IS NOT NULL
    ), acting AS (
        SELECT * FROM images
        WHERE CASE WHEN matched THEN is_update = (change_action = 'INSERT')
                   ELSE change_action = 'INSERT' END
        QUALIFY count(*) OVER (PARTITION BY order_id) = 1
    )
    SELECT * FROM orders_target ANTI JOIN acting USING (order_id)
    UNION ALL
    SELECT a.order_id, a.product_name, a.amount, a.region, {RUN_TIME}
    FROM acting a LEFT JOIN orders_target t ON a.order_id = t.order_id
    WHERE change_action = 'INSERT'"""


CDC_MERGE_TARGET = merged_target(net_changes())

APPLY_CHANGES_BY_KEY = f"""
    WITH images AS (SELECT * FROM {net_changes()} WHERE order_id IS NOT NULL)
    SELECT * FROM orders_target ANTI JOIN images USING (order_id)
    UNION ALL
    SELECT {_ORDER_COLUMNS}, {RUN_TIME} FROM images WHERE change_action = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY commit_seq DESC, row_id DESC) = 1"""

_CHANGED_KEYS = " UNION ALL ".join(
    f"SELECT {run} AS run, order_id FROM {diff_snapshots(*snapshots)}"
    for run, snapshots in enumerate(
        pairwise([*map(state, (0, 50, 100, 150)), state()]), 1
    )
)

RECURRING_KEYED_MERGE = f"""
    WITH touched AS (SELECT order_id, max(run) AS run FROM ({_CHANGED_KEYS}) GROUP BY order_id)
    SELECT * FROM orders_target ANTI JOIN touched USING (order_id)
    UNION ALL
    SELECT {_ORDER_COLUMNS}, {RUN_TIME} + to_hours(run) FROM {state()} JOIN touched USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC) = 1"""

TARGET_BACKFILL = f"""
    SELECT * FROM orders_target
    UNION ALL
    SELECT {_ORDER_COLUMNS}, {RUN_TIME} FROM customer_orders ANTI JOIN orders_target USING (order_id)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC) = 1"""

TARGET_RECONCILIATION = f"""
    WITH s AS (SELECT {_ORDER_COLUMNS} FROM customer_orders WHERE order_id IS NOT NULL),
         t AS (SELECT {_ORDER_COLUMNS} FROM orders_target),
         unequal AS (SELECT order_id FROM (FROM s EXCEPT ALL FROM t)
                     UNION SELECT order_id FROM (FROM t EXCEPT ALL FROM s))
    SELECT order_id,
           CASE WHEN b.n IS NULL THEN 'MISSING' WHEN a.n IS NULL THEN 'EXTRA'
                ELSE 'DIFFERENT' END AS status,
           coalesce(a.n, 0) AS source_rows, coalesce(b.n, 0) AS target_rows,
           CAST(a.total AS DECIMAL(20,2)) AS source_amount,
           CAST(b.total AS DECIMAL(20,2)) AS target_amount
    FROM unequal
    LEFT JOIN (SELECT order_id, count(*) AS n, sum(amount) AS total FROM s GROUP BY 1) a
        USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS n, sum(amount) AS total FROM t GROUP BY 1) b
        USING (order_id)"""

MERGE_HAZARD_REPORT = f"""
    WITH images AS {net_changes()},
         gone AS (FROM images WHERE change_action = 'DELETE'),
         written AS (FROM images WHERE change_action = 'INSERT'),
         hazards AS (
             SELECT g.order_id, 'KEY_CHANGED' AS hazard FROM gone g JOIN written w USING (row_id)
             WHERE g.order_id IS DISTINCT FROM w.order_id
             UNION
             SELECT order_id, 'KEY_REUSED' FROM gone SEMI JOIN written USING (order_id)
             WHERE NOT is_update
             UNION
             SELECT order_id, 'SEVERAL_SOURCES' FROM written GROUP BY order_id HAVING count(*) > 1
         )
    SELECT order_id, hazard,
           (SELECT count(*) FROM gone g WHERE g.order_id = h.order_id) AS old_images,
           (SELECT count(*) FROM written w WHERE w.order_id = h.order_id) AS new_images
    FROM hazards h WHERE order_id IS NOT NULL"""

TARGET_RESYNC = f"""
    WITH unequal AS ({TARGET_RECONCILIATION})
    SELECT * FROM orders_target ANTI JOIN unequal USING (order_id)
    UNION ALL
    SELECT {_ORDER_COLUMNS}, {RUN_TIME} FROM customer_orders SEMI JOIN unequal USING (order_id)"""
