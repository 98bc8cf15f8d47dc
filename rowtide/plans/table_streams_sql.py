"""DuckDB reference SQL for the table stream queries."""

from itertools import pairwise

from rowtide.plans.orders_sql import ORDER_COLUMNS_SQL, live
from rowtide.plans.statements_sql import DAILY_NET_CHANGES
from rowtide.plans.targets_sql import merged_target


def _is_delete_insert_pair(key: str, condition: str) -> str:
    """Build a predicate for rows matching ``condition`` that form exactly one DELETE/INSERT pair on a non-null ``key``."""
    window = f"OVER (PARTITION BY {key}, {condition})"
    return f"({condition} AND {key} IS NOT NULL AND count(*) {window} = 2 AND count(DISTINCT change_action) {window} = 2)"


TARGET_AFTER_DAILY_CHANGES = merged_target(
    f"(SELECT * REPLACE (is_update OR {_is_delete_insert_pair('order_id', 'NOT is_update')} AS is_update) FROM ({DAILY_NET_CHANGES}))"
)


def _captured(run_no: int, before: str, after: str) -> str:
    return f"""(
    WITH changes AS (
        SELECT *, 'DELETE' AS change_action FROM {before} ANTI JOIN {after} USING (file_id, row_pos)
        UNION ALL
        SELECT *, 'INSERT' FROM {after} ANTI JOIN {before} USING (file_id, row_pos)
    ), by_id AS (SELECT *, {_is_delete_insert_pair('row_id', '1 = 1')} AS by_id FROM changes
    ), paired AS (
        SELECT *, CASE WHEN by_id THEN 'id' || row_id
                       WHEN {_is_delete_insert_pair('order_id', 'NOT by_id')} THEN 'key' || order_id END AS pair
        FROM by_id
    )
    SELECT {run_no} AS run_no,
           (SELECT if(count(DISTINCT row_id) < count(*), 'INSERT_ONLY', 'DEFAULT') FROM {after}) AS stream_mode,
           file_id, row_pos, row_id, change_action, pair IS NOT NULL AS is_update, {ORDER_COLUMNS_SQL}
    FROM paired QUALIFY pair IS NULL OR count(*) OVER (PARTITION BY pair, {ORDER_COLUMNS_SQL}) = 1)"""


LINEAGE_LOSS_CAPTURE = " UNION ALL ".join(
    _captured(run_no, *snapshots)
    for run_no, snapshots in enumerate(
        pairwise(["(FROM stored_rows LIMIT 0)", *map(live, (1, 20, 100, None))]), 1
    )
)
