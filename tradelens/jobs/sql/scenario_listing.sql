SELECT scenario_code, industry, foundry_dependency_pct, typical_inventory_days, hits_wall_60day, hits_wall_90day,
       domestic_coverage_pct_2030, scenario_already_active
FROM disruption_scenarios
