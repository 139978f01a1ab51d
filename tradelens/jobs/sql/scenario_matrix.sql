WITH s AS ({{scenarios}}),
long AS (
    SELECT scenario_code, industry, 30 AS horizon_days, hits_wall_30day AS stored, typical_inventory_days AS d FROM s
    UNION ALL SELECT scenario_code, industry, 60, hits_wall_60day, typical_inventory_days FROM s
    UNION ALL SELECT scenario_code, industry, 90, hits_wall_90day, typical_inventory_days FROM s
    UNION ALL SELECT scenario_code, industry, 180, hits_wall_180day, typical_inventory_days FROM s
),
flags AS (
    SELECT scenario_code, industry, horizon_days, lower(trim(stored)) AS stored_flag,
           CASE WHEN d < horizon_days THEN 'yes' WHEN d >= horizon_days THEN 'no' END AS derived_flag
    FROM long
)
SELECT scenario_code, industry, CAST(horizon_days AS INTEGER) AS horizon_days, stored_flag, derived_flag,
       CASE WHEN stored_flag IS NOT NULL AND derived_flag IS NOT NULL THEN stored_flag = derived_flag END AS agrees
FROM flags
