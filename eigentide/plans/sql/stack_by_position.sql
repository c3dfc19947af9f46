-- The n-th points of all entries, for lists whose entries are equally long.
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
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tsuid ORDER BY ts) AS row_no FROM points
),
even_lists AS (
    SELECT list_id
    FROM entries JOIN (SELECT tsuid, count(*) AS n FROM points GROUP BY tsuid) USING (tsuid)
    GROUP BY list_id, width, n
    HAVING count(*) = width
)
SELECT list_id, row_no, arg_min(ts, pos) AS ts, list(val ORDER BY pos) AS features, max(ts) - min(ts) AS spread_ms
FROM even_lists JOIN entries USING (list_id) JOIN numbered USING (tsuid)
GROUP BY list_id, row_no
