-- Each list's complete rows and constant columns.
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
    SELECT *, count(*) OVER (PARTITION BY list_id, ts) = width AS complete FROM entries JOIN points USING (tsuid)
),
times AS (
    SELECT list_id, count(DISTINCT ts) AS seen, count(DISTINCT ts) FILTER (complete) AS filled
    FROM cells
    GROUP BY list_id
),
constants AS (
    SELECT list_id, count(*) AS flat
    FROM (SELECT list_id FROM cells WHERE complete GROUP BY list_id, pos HAVING min(val) = max(val))
    GROUP BY list_id
)
SELECT
    list_id,
    len(entries)::INT AS n_entries,
    coalesce(seen, 0) AS n_timestamps,
    coalesce(filled, 0) AS n_rows,
    coalesce(flat, 0)::INT AS n_constant,
    CASE
        WHEN n_entries < 2 THEN 'too_few_entries'
        WHEN n_rows < 2 THEN 'too_few_rows'
        WHEN n_constant = n_entries THEN 'no_variance'
        ELSE 'ready'
    END AS status
FROM ts_lists LEFT JOIN times USING (list_id) LEFT JOIN constants USING (list_id)
