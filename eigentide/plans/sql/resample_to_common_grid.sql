-- Each entry's mean per bucket of its list's common range and coarsest period.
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
numbers AS (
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
),
grids AS (
    SELECT list_id, max(start_ts) AS low, min(end_ts) AS high, max(period_ms) AS step
    FROM entries JOIN declared USING (tsuid)
    WHERE status = 'ok' AND period_ms > 0 AND width >= 2
    GROUP BY list_id, width
    HAVING count(*) = width
),
placed AS (
    SELECT list_id, pos, (low + (ts::HUGEINT - low) // step * step)::BIGINT AS edge, val
    FROM grids JOIN entries USING (list_id) JOIN points USING (tsuid)
    WHERE ts BETWEEN low AND high
)
SELECT list_id, pos, edge AS ts, avg(val) AS val, count(*) AS nb_points FROM placed GROUP BY list_id, pos, edge
