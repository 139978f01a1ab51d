WITH silver AS ({{silver_trade}}),
totals AS (
    SELECT year, exporter_code, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS total
    FROM silver GROUP BY year, exporter_code
)
SELECT year, exporter_code, CAST(total AS DOUBLE) AS total_usd,
       CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY year) AS DOUBLE) AS share,
       CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank,
       CAST(SUM(total) OVER (PARTITION BY year ORDER BY total DESC, exporter_code
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(SUM(total) OVER (PARTITION BY year) AS DOUBLE) AS cumulative_share
FROM totals
