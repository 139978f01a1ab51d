WITH silver AS ({{silver_trade}}),
totals AS (
    SELECT exporter_code, year, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS total
    FROM silver GROUP BY exporter_code, year
)
SELECT a.exporter_code, a.year, CAST(a.total AS DOUBLE) AS total_usd,
       CAST(b.total AS DOUBLE) AS prior_usd,
       100.0 * (CAST(a.total - b.total AS DOUBLE) / NULLIF(CAST(b.total AS DOUBLE), 0)) AS growth_pct
FROM totals AS a
LEFT JOIN totals AS b ON b.exporter_code = a.exporter_code AND b.year = a.year - 1
