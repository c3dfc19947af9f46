-- Each list's declared alignment, or its first failing entry.
WITH entries AS (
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
),
compared AS (
    SELECT
        list_id,
        pos,
        tsuid,
        coalesce(status, 'no_dates') AS own_status,
        [start_ts, end_ts, period_ms] AS own,
        first_value(own) OVER (PARTITION BY list_id ORDER BY pos) AS head,
        CASE
            WHEN own_status != 'ok' THEN NULL
            WHEN own[1] != head[1] THEN 1
            WHEN own[2] != head[2] THEN 2
            WHEN own[3] != head[3] THEN 3
        END AS item
    FROM entries LEFT JOIN declared USING (tsuid)
),
culprits AS (
    SELECT *, coalesce(['start_differs', 'end_differs', 'period_differs'][item], own_status) AS failure
    FROM compared
    WHERE own_status != 'ok' OR item IS NOT NULL
    QUALIFY pos = min(pos) OVER (PARTITION BY list_id)
)
SELECT
    list_id,
    coalesce(failure, if(len(entries) = 0, 'empty', 'aligned')) AS status,
    pos,
    tsuid,
    own[item] AS found,
    head[item] AS expected,
    start_ts,
    end_ts,
    period_ms
FROM ts_lists LEFT JOIN culprits USING (list_id) LEFT JOIN aligned USING (list_id)
