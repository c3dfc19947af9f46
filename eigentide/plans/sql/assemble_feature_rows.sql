-- One feature vector per aligned list and complete timestamp.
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
aligned AS (
    SELECT list_id, start_ts, end_ts, period_ms
    FROM entries JOIN declared USING (tsuid)
    WHERE status = 'ok'
    GROUP BY list_id, width, start_ts, end_ts, period_ms
    HAVING count(*) = width
)
SELECT
    list_id,
    if(period_ms > 0, (ts::HUGEINT - start_ts) // (period_ms::HUGEINT * 50000), NULL)::BIGINT AS chunk_index,
    ts,
    list(val ORDER BY pos) AS features
FROM aligned JOIN entries USING (list_id) JOIN points USING (tsuid)
WHERE ts BETWEEN start_ts AND end_ts
GROUP BY list_id, ts, start_ts, period_ms, width
HAVING count(*) = width
