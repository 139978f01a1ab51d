WITH silver AS ({{silver_trade}})
SELECT 'exporter' AS role, COUNT(exporter_name) AS matched,
       CAST(COUNT(*) - COUNT(exporter_name) AS BIGINT) AS unmatched,
       COUNT(DISTINCT CASE WHEN exporter_name IS NULL THEN exporter_code END) AS unmatched_codes
FROM silver
UNION ALL
SELECT 'importer', COUNT(importer_name), CAST(COUNT(*) - COUNT(importer_name) AS BIGINT),
       COUNT(DISTINCT CASE WHEN importer_name IS NULL THEN importer_code END)
FROM silver
