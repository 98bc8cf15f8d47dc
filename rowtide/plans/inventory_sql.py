"""DuckDB reference SQL for the catalog and file reports."""

_FILES_WITH_TYPE = """(SELECT *, CASE WHEN ends_with(file_name, '-deletes.puffin') THEN 'DELETION_VECTOR'
                            WHEN ends_with(file_name, '.parquet') THEN 'DATA_FILE'
                            ELSE 'OTHER' END AS file_type FROM table_files)"""

TABLE_FILE_REPORT = f"""
    SELECT file_id, object_id, object_name, file_name, file_type, file_size, row_count
    FROM {_FILES_WITH_TYPE} LEFT JOIN catalog_objects USING (object_id) ORDER BY file_type, file_name, file_id"""

STORAGE_SUMMARY = f"""
    WITH types AS (
        SELECT object_id, file_type, count(*) AS file_count,
               CAST(sum(file_size) AS BIGINT) AS total_bytes, avg(file_size) AS mean_bytes
        FROM {_FILES_WITH_TYPE} GROUP BY object_id, file_type
    )
    SELECT t.*, d.mean_bytes / nullif(t.mean_bytes, 0) AS data_to_vector_ratio
    FROM types t LEFT JOIN types d ON t.object_id IS NOT DISTINCT FROM d.object_id
        AND t.file_type = 'DELETION_VECTOR' AND d.file_type = 'DATA_FILE'"""

TABLE_INVENTORY = f"""
    SELECT object_id, object_name, format_version, count(file_id) AS file_count,
           CAST(coalesce(sum(file_size), 0) AS BIGINT) AS total_bytes,
           CAST(coalesce(sum(row_count) FILTER (file_type = 'DATA_FILE'), 0) AS BIGINT) AS data_rows,
           CAST(coalesce(sum(row_count) FILTER (file_type = 'DELETION_VECTOR'), 0) AS BIGINT)
               AS deleted_rows,
           if(format_version = 3 AND next_row_id IS NOT NULL, 'DEFAULT', 'INSERT_ONLY') AS stream_mode
    FROM catalog_objects LEFT JOIN {_FILES_WITH_TYPE} USING (object_id)
    WHERE object_kind IN ('TABLE', 'DYNAMIC_TABLE')
    GROUP BY object_id, object_name, format_version, next_row_id"""

TABLE_LINEAGE_ROOTS = """
    WITH RECURSIVE downstream(object_id, root_id, depth, total_lag_minutes) AS (
        SELECT object_id, if(source_id IS NULL, object_id, NULL), CAST(0 AS BIGINT),
               CAST(coalesce(target_lag_minutes, 0) AS BIGINT)
        FROM catalog_objects
        WHERE source_id IS NULL OR source_id NOT IN (SELECT object_id FROM catalog_objects)
        UNION ALL
        SELECT o.object_id, root_id, depth + 1, total_lag_minutes + coalesce(target_lag_minutes, 0)
        FROM downstream d JOIN catalog_objects o ON o.source_id = d.object_id
    )
    SELECT o.object_id,
           CASE WHEN d.object_id IS NULL THEN 'CYCLE' WHEN root_id IS NULL THEN 'BROKEN'
                ELSE 'OK' END AS status,
           root_id, if(root_id IS NULL, NULL, depth) AS depth,
           if(root_id IS NULL, NULL, total_lag_minutes) AS total_lag_minutes
    FROM catalog_objects o LEFT JOIN downstream d ON o.object_id = d.object_id"""
