WITH awards AS ({{awards}})
SELECT 'announced_non_proposed_b' AS metric,
       CAST(coalesce(SUM(CAST(announced_amount_b AS DECIMAL(28, 6))) FILTER (WHERE status <> 'proposed'), 0)
            AS DOUBLE) AS value,
       39.0 AS total
FROM awards
UNION ALL
SELECT 'finalized_b', CAST(coalesce(SUM(CAST(finalized_amount_b AS DECIMAL(28, 6))), 0) AS DOUBLE), 39.0
FROM awards
UNION ALL
SELECT 'active_scenarios',
       CAST(COUNT(DISTINCT CASE WHEN lower(trim(scenario_already_active)) IN ('yes', 'partial')
                                THEN scenario_code END) AS DOUBLE),
       CAST(COUNT(DISTINCT scenario_code) AS DOUBLE)
FROM disruption_scenarios
