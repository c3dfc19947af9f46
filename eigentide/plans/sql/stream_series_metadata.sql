-- Each series' number of points, extent and highest write id.
WITH winners AS (
    SELECT tsuid, ts, max(write_id) AS write_id, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
)
SELECT
    tsuid,
    count(*) FILTER (isfinite(val)) AS nb_points,
    min(ts) FILTER (isfinite(val)) AS start_ts,
    max(ts) FILTER (isfinite(val)) AS end_ts,
    max(write_id) AS last_write_id
FROM winners
GROUP BY tsuid
