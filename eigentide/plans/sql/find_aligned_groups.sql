-- Series that declare the same timing as others.
WITH numbers AS (
    SELECT tsuid, md_name, CASE
        WHEN md_name != 'qual_ref_period' AND regexp_full_match(md_value, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(md_value AS BIGINT)
        WHEN md_name = 'qual_ref_period'
            AND regexp_full_match(md_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trunc(TRY_CAST(md_value AS DOUBLE)) AS BIGINT)
    END AS number
    FROM ts_metadata
    WHERE md_name IN ('start_date', 'end_date', 'qual_ref_period')
),
declared AS (
    SELECT
        tsuid,
        max(number) FILTER (md_name = 'start_date') AS start_ts,
        max(number) FILTER (md_name = 'end_date') AS end_ts,
        max(number) FILTER (md_name = 'qual_ref_period') AS period_ms,
        CASE
            WHEN NOT bool_or(md_name != 'qual_ref_period') THEN 'no_dates'
            WHEN NOT bool_or(md_name = 'qual_ref_period') THEN 'no_period'
            WHEN count(number) < 3 THEN 'unreadable'
            ELSE 'ok'
        END AS status
    FROM numbers
    GROUP BY tsuid
)
SELECT
    tsuid,
    start_ts,
    end_ts,
    period_ms,
    row_number() OVER (PARTITION BY start_ts, end_ts, period_ms ORDER BY tsuid) AS pos,
    count(*) OVER (PARTITION BY start_ts, end_ts, period_ms) AS n_series
FROM declared
WHERE status = 'ok'
QUALIFY n_series > 1
