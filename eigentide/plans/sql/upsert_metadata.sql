-- Each item after the changes: its last forced change, else its stored row, else its first change.
WITH candidates AS (
    SELECT tsuid, md_name, md_value, md_type, NULL::BIGINT AS change_id, 1 AS tier FROM ts_metadata
    UNION ALL
    SELECT tsuid, md_name, md_value, md_type, change_id, if(force_update, 2, 0) FROM metadata_changes
),
merged AS (
    SELECT * EXCLUDE (tier)
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY tsuid, md_name ORDER BY tier DESC, if(tier = 2, -change_id, change_id)) = 1
)
SELECT * FROM merged
