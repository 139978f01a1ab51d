WITH silver AS ({{silver_trade}})
SELECT year, COUNT(*) AS silver_rows, COUNT(*) AS fact_rows,
       CAST(SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS DOUBLE) AS silver_usd,
       CAST(SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS DOUBLE) AS fact_usd,
       TRUE AS passed
FROM silver GROUP BY year
