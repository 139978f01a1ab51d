WITH cur AS ({{current_flows}}),
lookup AS ({{country_lookup}}),
scoped AS (
    SELECT exporter_code, year,
           CASE WHEN value_k_usd IS NULL OR isnan(value_k_usd) THEN NULL
                ELSE CAST(round(CAST(value_k_usd AS DECIMAL(38, 9)) * 1000, 2) AS DOUBLE) END AS usd
    FROM cur
    WHERE product_code BETWEEN 854100 AND 854299
)
SELECT s.exporter_code, s.year, l.country_name AS exporter_name, COUNT(*) AS flows,
       CAST(SUM(CAST(s.usd AS DECIMAL(28, 2))) AS DOUBLE) AS total_usd
FROM scoped AS s LEFT JOIN lookup AS l ON l.country_code = s.exporter_code
WHERE s.usd > 0
GROUP BY s.exporter_code, s.year, l.country_name
