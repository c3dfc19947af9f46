-- Every requested output name, its present holder and the number of requests that want it.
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
)
SELECT
    request_id,
    pc_id,
    func_id,
    (SELECT min(tsuid) FROM ts_catalog WHERE ts_catalog.func_id = names.func_id) AS taken_by,
    count(*) OVER (PARTITION BY func_id) AS n_requests
FROM names
