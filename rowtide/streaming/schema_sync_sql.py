"""DuckDB reference query for the expected contents of the record replica after processing the full stream."""

from rowtide.plans.schemas_sql import RECORD_TABLES

STREAM_SCHEMA_SYNC = f"""{RECORD_TABLES}
    SELECT b.record_id, b.commit_seq,
           coalesce(list(c.name ORDER BY place) FILTER (c.id IS NOT NULL), []) AS column_names,
           coalesce(list(cell_text ORDER BY place) FILTER (c.id IS NOT NULL), []) AS cell_texts
    FROM order_batches b LEFT JOIN names c ON c.n = (SELECT max(n) FROM written)
    LEFT JOIN cell_values v ON v.record_id = b.record_id AND v.id = c.id
    GROUP BY b.record_id, b.commit_seq"""
