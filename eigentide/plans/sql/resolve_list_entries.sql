-- Each list entry's id against the one registered under its name.
WITH entries AS (
    SELECT list_id, generate_subscripts(entries, 1)::INT AS pos, unnest(entries) AS entry FROM ts_lists
),
registered AS (
    SELECT func_id AS name, min(tsuid) AS resolved_tsuid FROM ts_catalog GROUP BY func_id
)
SELECT list_id, pos, entry.tsuid AS tsuid, entry.func_id AS func_id, resolved_tsuid, CASE
    WHEN entry.func_id IS NULL THEN 'no_name'
    WHEN resolved_tsuid IS NULL THEN 'unknown_name'
    WHEN entry.tsuid IS NULL THEN 'recovered'
    WHEN entry.tsuid != resolved_tsuid THEN 'mismatch'
    ELSE 'match'
END AS status
FROM entries LEFT JOIN registered ON name = entry.func_id
