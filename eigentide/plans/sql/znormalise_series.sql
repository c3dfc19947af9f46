-- Every point in population deviations from the mean of its series.
WITH points AS (
    SELECT tsuid, ts, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
    HAVING isfinite(arg_max_null(val, write_id))
),
scales AS (
    SELECT tsuid, avg(val) AS mean, stddev_pop(val) AS deviation, min(val) = max(val) AS flat FROM points GROUP BY tsuid
)
SELECT tsuid, ts, if(flat, 0, (val - mean) / deviation) AS z FROM points JOIN scales USING (tsuid)
