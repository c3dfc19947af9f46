-- The points of every uploaded series after the merge with the store.
WITH points AS (
    SELECT tsuid, ts, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
    HAVING isfinite(arg_max_null(val, write_id))
),
series AS (
    SELECT func_id, min(tsuid) AS tsuid
    FROM ts_uploads LEFT JOIN ts_catalog USING (func_id)
    WHERE func_id IS NOT NULL
    GROUP BY func_id
),
elements AS (
    SELECT upload_id, func_id, generate_subscripts(points, 1) AS element_no, unnest(points) AS point FROM ts_uploads
),
uploaded AS (
    SELECT func_id, point.ts AS ts, point.val AS new_val
    FROM elements
    WHERE func_id IS NOT NULL AND point.ts IS NOT NULL AND isfinite(point.val)
    QUALIFY row_number() OVER (PARTITION BY func_id, point.ts ORDER BY upload_id DESC, element_no DESC) = 1
),
held AS (
    SELECT func_id, ts, val AS old_val FROM series JOIN points USING (tsuid)
),
merged AS (
    SELECT * FROM uploaded FULL JOIN held USING (func_id, ts)
)
SELECT
    func_id,
    ts,
    coalesce(new_val, old_val) AS val,
    CASE WHEN new_val IS NULL THEN 'kept' WHEN old_val IS NULL THEN 'inserted' ELSE 'replaced' END AS origin,
    tsuid IS NULL AS is_new
FROM merged JOIN series USING (func_id)
