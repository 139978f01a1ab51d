WITH flags AS ({{recipients}}),
fin AS ({{financials}}),
award_rows AS (SELECT * FROM ({{load_curated_awards_rows}}) AS a WHERE reason IS NULL),
scenario_rows AS (SELECT * FROM ({{load_curated_scenarios_rows}}) AS s WHERE reason IS NULL)
SELECT 'dim_company' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST((SELECT COUNT(*) FROM (SELECT ticker FROM flags GROUP BY ALL HAVING COUNT(*) > 1)) AS BIGINT)
           AS duplicate_keys,
       CAST(count_if(is_recipient) AS DOUBLE) AS control_total
FROM flags
UNION ALL
SELECT 'company_financials', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT ticker, fiscal_year FROM fin GROUP BY ALL HAVING COUNT(*) > 1)),
       coalesce(CAST(SUM(CAST(revenue_b AS DECIMAL(28, 3))) AS DOUBLE), 0)
FROM fin
UNION ALL
SELECT 'subsidy_awards', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT award_id FROM award_rows GROUP BY ALL HAVING COUNT(*) > 1)),
       coalesce(CAST(SUM(CAST(announced_amount_b AS DECIMAL(28, 6))) AS DOUBLE), 0)
FROM award_rows
UNION ALL
SELECT 'disruption_scenarios', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT scenario_code, industry FROM scenario_rows GROUP BY ALL HAVING COUNT(*) > 1)),
       coalesce(CAST(SUM(CAST(gdp_impact_b_if_prolonged AS DECIMAL(28, 6))) AS DOUBLE), 0)
FROM scenario_rows
