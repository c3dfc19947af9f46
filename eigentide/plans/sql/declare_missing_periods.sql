-- The most frequent step of each registered series without a usable declared period.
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
steps AS (
    SELECT tsuid, step, count(*) AS uses
    FROM (SELECT tsuid, ts - lag(ts) OVER (PARTITION BY tsuid ORDER BY ts) AS step FROM points)
    WHERE step IS NOT NULL
    GROUP BY tsuid, step
),
rhythms AS (
    SELECT tsuid, min(step) AS min_step, max(step) AS max_step, first(step ORDER BY uses DESC, step) AS usual_step
    FROM steps
    GROUP BY tsuid
)
SELECT tsuid, usual_step AS period_ms, min_step = max_step AS regular
FROM ts_catalog JOIN rhythms USING (tsuid) ANTI JOIN periods USING (tsuid)
