WITH silver AS ({{silver_trade}}),
totals AS (
    SELECT exporter_code, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS total
    FROM silver GROUP BY exporter_code
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, exporter_code) AS INTEGER) AS rank,
       exporter_code, CAST(total AS DOUBLE) AS total_export_usd
FROM totals
ORDER BY total DESC, exporter_code
LIMIT 10
