WITH silver AS ({{silver_trade}}),
pairs AS (
    SELECT importer_code, year, exporter_code, max(importer_name) AS importer_name,
           SUM(CAST(trade_value_usd AS DECIMAL(18, 2))) AS x
    FROM silver GROUP BY importer_code, year, exporter_code
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY importer_code, year ORDER BY x DESC, exporter_code) AS rn
    FROM pairs
)
SELECT importer_code, year, max(importer_name) AS importer_name,
       CAST(SUM(x) AS DOUBLE) AS total_usd, COUNT(*) AS sources,
       10000.0 * (CAST(SUM(CAST(x AS DECIMAL(38, 2)) * CAST(x AS DECIMAL(38, 2))) AS DOUBLE)
                   / (CAST(SUM(x) AS DOUBLE) * CAST(SUM(x) AS DOUBLE))) AS hhi,
       max(CASE WHEN rn = 1 THEN exporter_code END) AS top_exporter_code,
       CAST(max(CASE WHEN rn = 1 THEN x END) AS DOUBLE) / CAST(SUM(x) AS DOUBLE) AS top_share
FROM ranked
GROUP BY importer_code, year
