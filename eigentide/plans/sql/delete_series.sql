-- The series that remain after the deletions.
WITH writes AS (
    SELECT tsuid, count(DISTINCT write_id) AS n_writes FROM ts_points GROUP BY tsuid
),
items AS (
    SELECT tsuid, count(*) AS n_items FROM ts_metadata GROUP BY tsuid
),
series AS (
    SELECT tsuid, func_id, coalesce(n_writes, 0) AS n_writes, coalesce(n_items, 0) AS n_items
    FROM ts_catalog FULL JOIN writes USING (tsuid) FULL JOIN items USING (tsuid)
)
SELECT * FROM series ANTI JOIN ts_deletions USING (tsuid)
