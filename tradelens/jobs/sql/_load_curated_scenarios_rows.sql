WITH s AS ({{scenarios}})
SELECT scenario_code, industry, scenario, foundry_dependency_pct, materials_dependency_pct, typical_inventory_days,
       CASE WHEN lower(trim(hits_wall_30day)) IN ('yes', 'no') THEN lower(trim(hits_wall_30day)) END AS hits_wall_30day,
       CASE WHEN lower(trim(hits_wall_60day)) IN ('yes', 'no') THEN lower(trim(hits_wall_60day)) END AS hits_wall_60day,
       CASE WHEN lower(trim(hits_wall_90day)) IN ('yes', 'no') THEN lower(trim(hits_wall_90day)) END AS hits_wall_90day,
       CASE WHEN lower(trim(hits_wall_180day)) IN ('yes', 'no') THEN lower(trim(hits_wall_180day)) END
           AS hits_wall_180day,
       annual_chip_spend_b, gdp_impact_b_if_prolonged, domestic_coverage_pct_2030,
       lower(trim(scenario_already_active)) AS scenario_already_active,
       CASE WHEN coalesce(foundry_dependency_pct NOT BETWEEN 0 AND 100, FALSE)
                 OR coalesce(materials_dependency_pct NOT BETWEEN 0 AND 100, FALSE)
                 OR coalesce(domestic_coverage_pct_2030 NOT BETWEEN 0 AND 100, FALSE) THEN 'pct_out_of_range'
            WHEN coalesce(typical_inventory_days < 0, FALSE) THEN 'negative_inventory'
            WHEN coalesce(lower(trim(scenario_already_active)) NOT IN ('yes', 'no', 'partial'), FALSE)
                THEN 'unknown_active_state'
       END AS reason
FROM s
