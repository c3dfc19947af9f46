-- The current, finite value of each point and the number of its writes.
WITH winners AS (
    SELECT
        tsuid, ts,
        max(write_id) AS write_id, arg_max_null(val, write_id) AS val, count(DISTINCT write_id) AS n_writes
    FROM ts_points
    GROUP BY tsuid, ts
)
SELECT * FROM winners WHERE isfinite(val)
