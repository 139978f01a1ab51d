WITH silver AS ({{silver_trade}}),
totals AS (
    SELECT exporter_name, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS total
    FROM silver WHERE exporter_name IS NOT NULL GROUP BY exporter_name
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, exporter_name) AS INTEGER) AS rank,
       exporter_name, CAST(total AS DOUBLE) AS total_export_usd
FROM totals
ORDER BY total DESC, exporter_name
LIMIT 5
