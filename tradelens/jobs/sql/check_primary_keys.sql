WITH counts AS (
    SELECT 'countries' AS target, country_code IS NULL AS any_null, COUNT(*) AS n FROM countries GROUP BY country_code
    UNION ALL SELECT 'hs_products', hs6_code IS NULL, COUNT(*) FROM hs_products GROUP BY hs6_code
    UNION ALL SELECT 'companies', ticker IS NULL, COUNT(*) FROM companies GROUP BY ticker
    UNION ALL SELECT 'subsidy_awards', award_id IS NULL, COUNT(*) FROM subsidy_awards GROUP BY award_id
    UNION ALL SELECT 'disruption_scenarios', scenario_code IS NULL OR industry IS NULL, COUNT(*)
              FROM disruption_scenarios GROUP BY scenario_code, industry
    UNION ALL SELECT 'source_registry', source_id IS NULL, COUNT(*) FROM source_registry GROUP BY source_id
),
per_table AS (
    SELECT target, COUNT(*) FILTER (WHERE NOT any_null AND n > 1) AS d,
           coalesce(SUM(n) FILTER (WHERE any_null), 0) AS nulls
    FROM counts GROUP BY target
)
SELECT 'primary_key' AS "check", target,
       'duplicates=' || CAST(d AS VARCHAR) || ';nulls=' || CAST(nulls AS VARCHAR) AS observed,
       'duplicates=0;nulls=0' AS expected, d = 0 AND nulls = 0 AS passed
FROM per_table
