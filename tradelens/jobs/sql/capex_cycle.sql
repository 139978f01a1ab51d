WITH fin AS ({{financials}}),
yearly AS (
    SELECT fiscal_year,
           SUM(CAST(revenue_b AS DECIMAL(28, 3))) FILTER (WHERE company_type = 'equipment') AS rev,
           SUM(CAST(capex_b AS DECIMAL(28, 3))) FILTER (WHERE company_type IN ('foundry', 'memory')) AS capex,
           SUM(CAST(rd_spend_b AS DECIMAL(28, 3))) FILTER (WHERE company_type IN ('foundry', 'memory')) AS rd,
           COUNT(*) FILTER (WHERE company_type = 'equipment' AND revenue_b IS NOT NULL) AS equipment_companies,
           COUNT(*) FILTER (WHERE company_type IN ('foundry', 'memory') AND capex_b IS NOT NULL) AS fab_companies
    FROM fin GROUP BY fiscal_year
)
SELECT y.fiscal_year, CAST(y.rev AS DOUBLE) AS equipment_revenue_b, CAST(y.capex AS DOUBLE) AS fab_capex_b,
       CAST(y.rd AS DOUBLE) AS fab_rd_b, y.equipment_companies, y.fab_companies,
       CASE WHEN y.rev <> 0 THEN 100.0 * (CAST(y.rev - p.rev AS DOUBLE) / NULLIF(CAST(p.rev AS DOUBLE), 0)) END
           AS revenue_yoy_pct,
       CASE WHEN y.capex <> 0 THEN 100.0 * (CAST(y.capex - p.capex AS DOUBLE) / NULLIF(CAST(p.capex AS DOUBLE), 0)) END
           AS capex_yoy_pct
FROM yearly AS y LEFT JOIN yearly AS p ON p.fiscal_year = y.fiscal_year - 1
