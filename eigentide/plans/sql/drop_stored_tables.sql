WITH asked AS (
    SELECT table_name, count(*) AS n_deletions FROM table_deletions WHERE table_name IS NOT NULL GROUP BY table_name
)
SELECT
    coalesce(stored.table_name, asked.table_name) AS table_name,
    CASE
        WHEN asked.table_name IS NULL THEN 'kept'
        WHEN stored.table_name IS NULL THEN 'not_found'
        ELSE 'dropped'
    END AS status,
    coalesce(n_deletions, 0) AS n_deletions,
    CASE WHEN asked.table_name IS NULL THEN doc_json END AS doc_json
FROM stored_tables stored FULL JOIN asked ON stored.table_name = asked.table_name
