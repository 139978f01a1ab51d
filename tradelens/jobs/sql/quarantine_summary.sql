WITH awards AS ({{load_curated_awards_rows}}),
scen AS ({{load_curated_scenarios_rows}})
SELECT 'subsidy_awards' AS table_name, reason, COUNT(*) AS rows FROM awards GROUP BY reason
UNION ALL
SELECT 'disruption_scenarios', reason, COUNT(*) FROM scen GROUP BY reason
