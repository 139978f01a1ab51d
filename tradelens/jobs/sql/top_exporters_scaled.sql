WITH silver AS ({{silver_trade}}),
totals AS (
    SELECT exporter_name, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS total
    FROM silver WHERE exporter_name IS NOT NULL GROUP BY exporter_name
),
scaled AS (
    SELECT exporter_name, total,
           CAST(round(CAST(CAST(total AS DOUBLE) / 1e12 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS total_scaled
    FROM totals
)
SELECT CAST(row_number() OVER (ORDER BY total_scaled DESC, total DESC, exporter_name) AS INTEGER) AS rank,
       exporter_name, total_scaled
FROM scaled
ORDER BY total_scaled DESC, total DESC, exporter_name
LIMIT 10
