WITH s AS ({{scenarios}})
SELECT scenario_code, industry, typical_inventory_days,
       CASE WHEN typical_inventory_days < 30 THEN 'yes' WHEN typical_inventory_days >= 30 THEN 'no' END AS wall_30,
       CASE WHEN typical_inventory_days < 60 THEN 'yes' WHEN typical_inventory_days >= 60 THEN 'no' END AS wall_60,
       CASE WHEN typical_inventory_days < 90 THEN 'yes' WHEN typical_inventory_days >= 90 THEN 'no' END AS wall_90,
       CASE WHEN typical_inventory_days < 180 THEN 'yes' WHEN typical_inventory_days >= 180 THEN 'no' END AS wall_180
FROM s
