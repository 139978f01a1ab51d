WITH silver AS ({{silver_trade}}),
lookup AS ({{country_lookup}})
SELECT s.year, o.country_name AS origin_country, d.country_name AS destination_country,
       COUNT(*) AS flows,
       CAST(SUM(CAST(s.trade_value_usd AS DECIMAL(28, 2))) AS DOUBLE) AS total_usd
FROM silver AS s
LEFT JOIN lookup AS o ON s.exporter_code = o.country_code
LEFT JOIN lookup AS d ON s.importer_code = d.country_code
GROUP BY s.year, o.country_name, d.country_name
