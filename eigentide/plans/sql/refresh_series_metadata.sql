-- Each series' measured start, end and number of points against the declared ones.
WITH points AS (
    SELECT tsuid, ts, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
    HAVING isfinite(arg_max_null(val, write_id))
),
figures AS (
    SELECT
        tsuid,
        unnest(['start_date', 'end_date', 'qual_nb_points']) AS md_name,
        unnest([min(ts), max(ts), count(*)]) AS measured
    FROM points
    GROUP BY tsuid
)
SELECT tsuid, md_name, measured, md_value AS declared, CASE
    WHEN ts_metadata.tsuid IS NULL THEN 'created'
    WHEN trim(md_value, ' ') = measured::VARCHAR THEN 'confirmed'
    ELSE 'corrected'
END AS outcome
FROM figures LEFT JOIN ts_metadata USING (tsuid, md_name)
