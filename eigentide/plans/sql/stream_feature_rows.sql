-- One feature vector, null where values are missing, per list and time with any value.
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
times AS (
    SELECT DISTINCT list_id, ts FROM entries JOIN points USING (tsuid)
)
SELECT list_id, ts, list(val ORDER BY pos) AS features, (count(*) - count(val))::INT AS n_missing
FROM times JOIN entries USING (list_id) LEFT JOIN points USING (tsuid, ts)
GROUP BY list_id, ts
