WITH s AS ({{scenarios}})
SELECT scenario_code, COUNT(*) AS industries,
       CAST(SUM(CAST(gdp_impact_b_if_prolonged AS DECIMAL(28, 6))) AS DOUBLE) AS gdp_impact_b,
       COUNT(*) FILTER (WHERE lower(trim(hits_wall_30day)) = 'yes') AS out_30,
       COUNT(*) FILTER (WHERE lower(trim(hits_wall_60day)) = 'yes') AS out_60,
       COUNT(*) FILTER (WHERE lower(trim(hits_wall_90day)) = 'yes') AS out_90,
       COUNT(*) FILTER (WHERE lower(trim(hits_wall_180day)) = 'yes') AS out_180,
       CAST(SUM(CAST(annual_chip_spend_b AS DECIMAL(28, 6)) * foundry_dependency_pct)
                FILTER (WHERE annual_chip_spend_b IS NOT NULL AND foundry_dependency_pct IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(SUM(CAST(annual_chip_spend_b AS DECIMAL(28, 6)))
                FILTER (WHERE annual_chip_spend_b IS NOT NULL AND foundry_dependency_pct IS NOT NULL) AS DOUBLE), 0)
           AS weighted_dependency_pct,
       CAST(SUM(CAST(annual_chip_spend_b AS DECIMAL(28, 6)) * domestic_coverage_pct_2030)
                FILTER (WHERE annual_chip_spend_b IS NOT NULL AND domestic_coverage_pct_2030 IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(SUM(CAST(annual_chip_spend_b AS DECIMAL(28, 6)))
                FILTER (WHERE annual_chip_spend_b IS NOT NULL AND domestic_coverage_pct_2030 IS NOT NULL) AS DOUBLE), 0)
           AS weighted_coverage_pct
FROM s GROUP BY scenario_code
