WITH silver AS ({{silver_trade}}),
totals AS (
    SELECT exporter_code, importer_code, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS total
    FROM silver GROUP BY exporter_code, importer_code
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, exporter_code, importer_code) AS INTEGER) AS rank,
       exporter_code, importer_code, CAST(total AS DOUBLE) AS total_est
FROM totals
ORDER BY total DESC, exporter_code, importer_code
LIMIT 20
