-- Each series' usable and unusable values, level and spread.
WITH winners AS (
    SELECT tsuid, ts, max(write_id) AS write_id, arg_max_null(val, write_id) AS val
    FROM ts_points
    GROUP BY tsuid, ts
),
usable AS (
    SELECT tsuid, val, if(isfinite(val), val, NULL) AS finite FROM winners
)
SELECT
    tsuid,
    count(finite) AS nb_points,
    count(*) - count(val) AS n_null,
    count(val) - count(finite) AS n_nonfinite,
    min(finite) AS min_val,
    max(finite) AS max_val,
    avg(finite) AS mean_val,
    stddev_pop(finite) AS std_val,
    min(finite) = max(finite) AS is_constant
FROM usable
GROUP BY tsuid
