-- Each series as time-ordered arrays of at most 50000 points.
WITH points AS (
    SELECT tsuid, ts, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
    HAVING isfinite(arg_max_null(val, write_id))
),
numbered AS (
    SELECT *, ((row_number() OVER (PARTITION BY tsuid ORDER BY ts) - 1) // 50000)::INT AS piece_no FROM points
)
SELECT
    tsuid, func_id, piece_no,
    count(*)::INT AS nb_points, list(ts ORDER BY ts) AS times, list(val ORDER BY ts) AS vals
FROM numbered LEFT JOIN ts_catalog USING (tsuid)
GROUP BY tsuid, func_id, piece_no
