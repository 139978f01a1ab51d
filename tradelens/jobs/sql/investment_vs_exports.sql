WITH fin AS ({{financials}}),
silver AS ({{silver_trade}}),
lookup AS ({{country_lookup}}),
homes AS (SELECT ticker, MIN(hq_country_code) AS country_code FROM companies GROUP BY ticker),
invested AS (
    SELECT h.country_code, f.fiscal_year AS year, COUNT(*) AS companies,
           SUM(CAST(f.capex_b AS DECIMAL(28, 3))) AS capex
    FROM fin AS f JOIN homes AS h ON h.ticker = f.ticker
    WHERE h.country_code IS NOT NULL GROUP BY ALL
),
exported AS (
    SELECT exporter_code AS country_code, year, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS exports
    FROM silver WHERE exporter_code IS NOT NULL GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(i.country_code, e.country_code) AS country_code, coalesce(i.year, e.year) AS year,
           coalesce(i.companies, 0) AS companies, i.capex, e.exports
    FROM invested AS i FULL JOIN exported AS e ON e.country_code = i.country_code AND e.year = i.year
)
SELECT b.country_code, b.year, l.country_name, CAST(b.companies AS BIGINT) AS companies,
       CAST(b.capex AS DOUBLE) AS capex_b,
       CAST(b.capex AS DOUBLE) / NULLIF(CAST(SUM(b.capex) OVER w AS DOUBLE), 0) AS capex_share,
       CAST(b.exports AS DOUBLE) AS export_usd,
       CAST(b.exports AS DOUBLE) / NULLIF(CAST(SUM(b.exports) OVER w AS DOUBLE), 0) AS export_share
FROM both_sides AS b LEFT JOIN lookup AS l ON l.country_code = b.country_code
WINDOW w AS (PARTITION BY b.year)
