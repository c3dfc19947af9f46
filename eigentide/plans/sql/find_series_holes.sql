-- Gaps of more than one and a half periods.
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
    SELECT tsuid, lag(ts) OVER (PARTITION BY tsuid ORDER BY ts) AS before_ts, ts AS after_ts FROM points
)
SELECT *, floor((after_ts - before_ts) / period_ms + 0.5)::BIGINT - 1 AS n_missing
FROM gaps JOIN periods USING (tsuid)
WHERE after_ts - before_ts > 1.5::DOUBLE * period_ms
