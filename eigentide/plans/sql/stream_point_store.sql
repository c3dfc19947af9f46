-- The current write of every point, with null for a value that is not finite.
WITH winners AS (
    SELECT tsuid, ts, max(write_id) AS write_id, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
)
SELECT tsuid, ts, write_id, if(isfinite(val), val, NULL) AS val FROM winners
