WITH silver AS ({{silver_trade}})
SELECT semiconductor_category, year, COUNT(*) AS rows,
       CAST(SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS DOUBLE) AS total_usd
FROM silver
GROUP BY GROUPING SETS ((semiconductor_category, year), (semiconductor_category))
