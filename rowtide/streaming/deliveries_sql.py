"""DuckDB SQL for the expected consumer inboxes and change rates after processing the entire feed."""

from rowtide.plans.orders_sql import (
    DEDUPLICATED_FEED,
    CLASSIFIED_CHANGES,
    ORDER_COLUMNS_SQL,
)

STREAM_CONSUMER_OFFSETS = f"""
    SELECT consumer, row_id, commit_seq, change_type AS change_action, kind = 'UPDATE' AS is_update,
           {ORDER_COLUMNS_SQL}
    FROM {CLASSIFIED_CHANGES}
    JOIN (VALUES ('audit', 0), ('billing', 100), ('search', 180)) AS consumers(consumer, start)
        ON commit_seq > start
    WHERE kind <> 'CARRY_OVER'"""

STREAM_CHANGE_RATES = f"""
    SELECT to_timestamp(floor(epoch_us(arrived_at) / 1200e6) * 1200) AS window_start, region,
           count(*) FILTER (change_type = 'INSERT') AS insert_rows,
           count(*) FILTER (change_type = 'DELETE') AS delete_rows,
           CAST(sum(coalesce(if(change_type = 'INSERT', amount, -amount), 0)) AS DECIMAL(20,2))
               AS net_amount
    FROM {DEDUPLICATED_FEED} GROUP BY window_start, region"""
