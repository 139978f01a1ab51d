WITH fin AS ({{financials}}),
flags AS ({{recipients}})
SELECT f.company_type, r.is_recipient, f.fiscal_year, COUNT(*) AS companies,
       CAST(SUM(CAST(f.capex_b AS DECIMAL(28, 3))) AS DOUBLE) / NULLIF(CAST(COUNT(f.capex_b) AS DOUBLE), 0)
           AS mean_capex_b,
       CAST(SUM(CAST(f.capex_b AS DECIMAL(28, 3))) AS DOUBLE) AS total_capex_b
FROM fin AS f LEFT JOIN flags AS r ON r.ticker = f.ticker
GROUP BY f.company_type, r.is_recipient, f.fiscal_year
