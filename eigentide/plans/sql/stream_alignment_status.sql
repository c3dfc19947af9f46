-- Each list's declared alignment before and after all metadata changes.
WITH entries AS (
    SELECT list_id, len(entries) AS width, generate_subscripts(entries, 1)::INT AS pos, unnest(entries).tsuid AS tsuid
    FROM ts_lists
),
candidates AS (
    SELECT tsuid, md_name, md_value, md_type, NULL::BIGINT AS change_id, 1 AS tier FROM ts_metadata
    UNION ALL
    SELECT tsuid, md_name, md_value, md_type, change_id, if(force_update, 2, 0) FROM metadata_changes
),
merged AS (
    SELECT * EXCLUDE (tier)
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY tsuid, md_name ORDER BY tier DESC, if(tier = 2, -change_id, change_id)) = 1
),
stages AS (
    SELECT 'before' AS stage, tsuid, md_name, md_value FROM ts_metadata
    UNION ALL
    SELECT 'after', tsuid, md_name, md_value FROM merged
),
numbers AS (
    SELECT stage, tsuid, md_name, CASE
        WHEN md_name != 'qual_ref_period' AND regexp_full_match(md_value, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(md_value AS BIGINT)
        WHEN md_name = 'qual_ref_period'
            AND regexp_full_match(md_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trunc(TRY_CAST(md_value AS DOUBLE)) AS BIGINT)
    END AS number
    FROM stages
    WHERE md_name IN ('start_date', 'end_date', 'qual_ref_period')
),
declared AS (
    SELECT
        stage, tsuid,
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
    GROUP BY stage, tsuid
),
aligned AS (
    SELECT stage, list_id
    FROM entries JOIN declared USING (tsuid)
    WHERE status = 'ok'
    GROUP BY stage, list_id, width, start_ts, end_ts, period_ms
    HAVING count(*) = width
)
SELECT
    list_id,
    list_id IN (SELECT list_id FROM aligned WHERE stage = 'before') AS was_aligned,
    list_id IN (SELECT list_id FROM aligned WHERE stage = 'after') AS is_aligned
FROM ts_lists
