WITH piv AS ({{pivot}}),
aligned AS ({{alignment}}),
kept AS (
    SELECT p.*, CAST(year(p.period_end) AS INTEGER) AS fiscal_year,
           row_number() OVER (PARTITION BY p.ticker, year(p.period_end) ORDER BY p.period_end DESC) AS rn
    FROM piv AS p JOIN aligned AS a ON a.ticker = p.ticker AND a.period_end = p.period_end
    WHERE a.kept_strict
),
joined AS (
    SELECT k.*, c.company_name, c.company_type, c.reporting_currency,
           CASE c.reporting_currency WHEN 'USD' THEN 1.0 WHEN 'KRW' THEN 1300.0 WHEN 'NTD' THEN 31.0 END AS rate
    FROM kept AS k JOIN companies AS c ON c.ticker = k.ticker
    WHERE k.rn = 1
),
converted AS (
    SELECT ticker, company_name, company_type, fiscal_year,
           CASE WHEN total_revenue IS NULL OR isnan(total_revenue) OR total_revenue = 0 OR rate IS NULL THEN NULL
                ELSE CAST(round(CAST(total_revenue / (1e9 * rate) AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS revenue_b,
           CASE WHEN research_development IS NULL OR isnan(research_development) OR research_development = 0
                     OR rate IS NULL THEN NULL
                ELSE CAST(round(CAST(research_development / (1e9 * rate) AS DECIMAL(38, 9)), 3) AS DOUBLE) END
               AS rd_spend_b,
           CASE WHEN capital_expenditure IS NULL OR isnan(capital_expenditure) OR capital_expenditure = 0
                     OR rate IS NULL THEN NULL
                ELSE CAST(round(CAST(abs(capital_expenditure) / (1e9 * rate) AS DECIMAL(38, 9)), 3) AS DOUBLE) END
               AS capex_b,
           CASE reporting_currency WHEN 'USD' THEN 'USD_billions'
                WHEN 'KRW' THEN 'USD_billions_converted_from_KRW_at_1300'
                WHEN 'NTD' THEN 'USD_billions_converted_from_NTD_at_31' END AS currency_note
    FROM joined
)
SELECT * FROM converted
WHERE revenue_b IS NOT NULL OR rd_spend_b IS NOT NULL OR capex_b IS NOT NULL
