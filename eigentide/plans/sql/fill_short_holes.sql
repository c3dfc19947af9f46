-- All points, and interpolated ones in gaps of at most six periods.
WITH points AS (
    SELECT tsuid, ts, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
    HAVING isfinite(arg_max_null(val, write_id))
),
periods AS (
    SELECT tsuid, TRY_CAST(trunc(TRY_CAST(md_value AS DOUBLE)) AS BIGINT) AS period_ms
    FROM ts_metadata
    WHERE md_name = 'qual_ref_period'
        AND regexp_full_match(md_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND period_ms > 0
),
gaps AS (
    SELECT tsuid, ts, val, lead(ts) OVER series - ts AS step, lead(val) OVER series - val AS rise
    FROM points
    WINDOW series AS (PARTITION BY tsuid ORDER BY ts)
),
offsets AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) * period_ms::HUGEINT AS distance
    FROM gaps JOIN periods USING (tsuid)
    WHERE step <= 6 * period_ms::HUGEINT
)
SELECT tsuid, ts, val, false AS filled FROM points
UNION ALL
SELECT tsuid, (ts + distance)::BIGINT, val + rise * distance / step, true
FROM offsets
WHERE 2 * (step - distance) > period_ms
