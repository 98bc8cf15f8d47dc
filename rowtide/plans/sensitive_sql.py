"""DuckDB reference SQL for pattern-based PII classification and masking."""

from rowtide.plans.schemas_sql import RECORD_TABLES

_CELLS = """(
    SELECT record_id, CAST(cell_no AS INTEGER) AS cell_no, cell.column_name, cell.cell_text
    FROM (SELECT record_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS cell_no
          FROM order_batches)
    WHERE cell.column_name IS NOT NULL)"""

_DETECTORS = r"""(VALUES
    ('EMAIL', '[A-Za-z0-9._-]+@[A-Za-z0-9-]+\.[A-Za-z]{2,}'),
    ('PHONE', '[0-9]{3}[- ][0-9]{3}[- ][0-9]{4}'),
    ('IPV4', '([0-9]{1,3}\.){3}[0-9]{1,3}')) AS detectors(detector, pattern)"""

CLASSIFY_SENSITIVE_COLUMNS = f"""
    SELECT column_name, detector, count(*) AS values_seen,
           count(*) FILTER (regexp_matches(cell_text, pattern)) AS matches,
           2 * matches >= values_seen AS proposed
    FROM {_CELLS} JOIN {_DETECTORS} ON cell_text IS NOT NULL GROUP BY column_name, detector"""

CLASSIFY_THEN_MASK = f"""
    SELECT record_id, cell_no, column_name, if(masked, '***', cell_text) AS cell_text, masked
    FROM (SELECT *, column_name IN (SELECT column_name FROM ({CLASSIFY_SENSITIVE_COLUMNS})
                                    WHERE proposed) AS masked
          FROM {_CELLS})"""

CLASSIFIED_TABLE_EVOLUTION = f"""{RECORD_TABLES}, scanned AS (
        SELECT scan, id, name FROM (VALUES (80), (160)) AS scans(scan)
        JOIN names ON n = (SELECT count(*) FROM statements WHERE after_commit < scan)
    ), found AS (
        SELECT id, scan, name
        FROM scanned JOIN cell_values USING (id) JOIN order_batches USING (record_id), {_DETECTORS}
        WHERE commit_seq <= scan AND cell_text IS NOT NULL
        GROUP BY id, scan, name, detector HAVING 2 * count(*) FILTER (regexp_matches(cell_text, pattern)) >= count(*)
    )
    SELECT b.record_id, c.name AS column_name, tagged_as, if(tagged_as IS NULL, cell_text, '***') AS cell_text
    FROM order_batches b JOIN names c ON c.n = (SELECT count(*) FROM statements)
    LEFT JOIN (SELECT id, arg_min(name, scan) AS tagged_as FROM found GROUP BY id) t ON t.id = c.id
    LEFT JOIN cell_values v ON v.record_id = b.record_id AND v.id = c.id"""
