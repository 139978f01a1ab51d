WITH silver AS ({{silver_trade}}),
fin AS ({{financials}})
SELECT 'sign' AS "check", 'silver.trade_value_usd' AS target,
       CAST(COUNT(*) FILTER (WHERE trade_value_usd <= 0) AS VARCHAR) AS observed, '0' AS expected,
       COUNT(*) FILTER (WHERE trade_value_usd <= 0) = 0 AS passed
FROM silver
UNION ALL
SELECT 'sign', 'financials.revenue_b', CAST(COUNT(*) FILTER (WHERE revenue_b < 0) AS VARCHAR), '0',
       COUNT(*) FILTER (WHERE revenue_b < 0) = 0
FROM fin
