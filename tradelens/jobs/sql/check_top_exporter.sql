WITH silver AS ({{silver_trade}}),
top AS (
    SELECT exporter_name FROM silver WHERE exporter_name IS NOT NULL
    GROUP BY exporter_name ORDER BY SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) DESC, exporter_name LIMIT 1
)
SELECT 'top_key' AS "check", 'silver.exporter_name' AS target,
       coalesce((SELECT exporter_name FROM top), '') AS observed, 'Taiwan' AS expected,
       coalesce(trim((SELECT exporter_name FROM top)) = 'Taiwan', FALSE) AS passed
