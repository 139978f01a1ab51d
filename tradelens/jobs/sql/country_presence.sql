WITH silver AS ({{silver_trade}}),
codes AS (SELECT DISTINCT country_code FROM countries),
exp AS (SELECT exporter_code AS code, COUNT(*) AS n FROM silver GROUP BY 1),
imp AS (SELECT importer_code AS code, COUNT(*) AS n FROM silver GROUP BY 1)
SELECT c.country_code, CAST(coalesce(exp.n, 0) AS BIGINT) AS as_exporter,
       CAST(coalesce(imp.n, 0) AS BIGINT) AS as_importer,
       coalesce(exp.n, 0) > 0 OR coalesce(imp.n, 0) > 0 AS present
FROM codes AS c
LEFT JOIN exp ON exp.code = c.country_code
LEFT JOIN imp ON imp.code = c.country_code
