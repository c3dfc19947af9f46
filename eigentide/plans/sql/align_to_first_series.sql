-- Every entry's latest value at each time of its list's first entry.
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
probes AS (
    SELECT *
    FROM (SELECT list_id, ts FROM entries JOIN points USING (tsuid) WHERE pos = 1) JOIN entries USING (list_id)
)
SELECT list_id, probes.ts, list(val ORDER BY pos) AS features, probes.ts - min(points.ts) AS max_age_ms
FROM probes ASOF JOIN points ON probes.tsuid = points.tsuid AND probes.ts >= points.ts
GROUP BY list_id, probes.ts, width
HAVING count(*) = width
