-- Timestamps, complete timestamps and silent entries per list and hour.
WITH points AS (
    SELECT tsuid, ts, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
    HAVING isfinite(arg_max_null(val, write_id))
),
entries AS (
    SELECT list_id, len(entries) AS width, generate_subscripts(entries, 1)::INT AS pos, unnest(entries).tsuid AS tsuid
    FROM ts_lists
),
cells AS (
    SELECT
        *,
        ts - (ts % 3600000 + 3600000) % 3600000 AS hour_ts,
        count(*) OVER (PARTITION BY list_id, ts) = width AS complete
    FROM entries JOIN points USING (tsuid)
)
SELECT
    list_id,
    hour_ts,
    count(DISTINCT ts) AS n_timestamps,
    count(DISTINCT ts) FILTER (complete) AS n_complete,
    (width - count(DISTINCT pos))::INT AS n_silent
FROM cells
GROUP BY list_id, hour_ts, width
