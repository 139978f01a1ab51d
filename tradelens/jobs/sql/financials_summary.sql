WITH fin AS ({{financials}}),
per_type AS (
    SELECT company_type, COUNT(*) FILTER (WHERE fiscal_year = 2024) AS companies,
           SUM(CAST(round(revenue_b * 1000) AS BIGINT)) FILTER (WHERE fiscal_year = 2024) AS rs,
           COUNT(revenue_b) FILTER (WHERE fiscal_year = 2024) AS rn,
           SUM(CAST(round(capex_b * 1000) AS BIGINT)) FILTER (WHERE fiscal_year = 2024) AS cs,
           COUNT(capex_b) FILTER (WHERE fiscal_year = 2024) AS cn
    FROM fin GROUP BY company_type
)
SELECT company_type, companies,
       CASE WHEN rn > 0 THEN sign(rs) * ((2 * abs(rs) + rn) // (2 * rn)) / 1000.0 END AS mean_revenue_b,
       CASE WHEN cn > 0 THEN sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) / 1000.0 END AS mean_capex_b,
       (SELECT list(DISTINCT fiscal_year ORDER BY fiscal_year) FROM fin) AS fiscal_years,
       (SELECT COUNT(DISTINCT ticker) FROM fin) AS tickers
FROM per_type WHERE companies > 0
