-- The first argument check that each request fails.
WITH components AS (
    SELECT request_id, fid_pattern, unnest(range(1, n_components + 1))::INT AS pc_id
    FROM reduction_requests JOIN ts_lists USING (list_id)
    WHERE n_components >= 1 AND n_components < len(entries)
),
names AS (
    SELECT request_id, pc_id, replace(CASE
        WHEN fid_pattern IS NULL THEN 'PC{pc_id}'
        WHEN contains(fid_pattern, '{pc_id}') THEN fid_pattern
        ELSE fid_pattern || '_PC{pc_id}'
    END, '{pc_id}', pc_id::VARCHAR) AS func_id
    FROM components
),
judged AS (
    SELECT request_id, CASE
        WHEN entries IS NULL THEN 'no_list'
        WHEN len(entries) = 0 THEN 'empty_list'
        WHEN len(list_filter(entries, lambda entry: entry.tsuid IS NULL)) > 0 THEN 'no_tsuid'
        WHEN n_components IS NULL THEN 'count_missing'
        WHEN n_components < 1 THEN 'count_low'
        WHEN n_components >= len(entries) THEN 'count_high'
        WHEN table_name IS NULL THEN 'table_missing'
        WHEN NOT regexp_full_match(table_name, '[a-zA-Z0-9_-]+') THEN 'table_malformed'
        WHEN table_name IN (SELECT table_name FROM stored_tables) THEN 'table_exists'
        WHEN nb_points_by_chunk < 1 THEN 'chunk_invalid'
        WHEN request_id IN (SELECT request_id FROM names JOIN ts_catalog USING (func_id)) THEN 'name_taken'
        ELSE 'ok'
    END AS status
    FROM reduction_requests LEFT JOIN ts_lists USING (list_id)
)
SELECT request_id, status, CASE
    WHEN status IN ('no_list', 'count_missing', 'table_missing', 'chunk_invalid') THEN 'TypeError'
    WHEN status = 'name_taken' THEN 'NameError'
    WHEN status != 'ok' THEN 'ValueError'
END AS error_class
FROM judged
