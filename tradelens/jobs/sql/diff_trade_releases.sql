WITH states AS (
    SELECT 'now' AS state, * FROM ({{current_flows}}) AS n
    UNION ALL
    SELECT 'then' AS state, * FROM (
SELECT t AS year, i AS exporter_code, j AS importer_code, k AS product_code, v AS value_k_usd, q AS quantity_t,
       src_file, loaded_at, versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY t, i, j, k ORDER BY loaded_at DESC, src_file DESC,
                                 (CASE WHEN isnan(v) THEN 1 ELSE 0 END) DESC NULLS LAST, v DESC NULLS LAST,
                                 (CASE WHEN isnan(q) THEN 1 ELSE 0 END) DESC NULLS LAST, q DESC NULLS LAST) AS rn,
           COUNT(*) OVER (PARTITION BY t, i, j, k) AS versions
    FROM (SELECT DISTINCT t, i, j, k, v, q, src_file, loaded_at FROM trade_flows
          WHERE loaded_at <= TIMESTAMP '2026-03-24 00:00:00') AS d
) AS ranked
WHERE rn = 1
    ) AS t
),
valued AS (
    SELECT state, year, exporter_code, importer_code, product_code,
           CASE WHEN value_k_usd IS NULL OR isnan(value_k_usd) THEN NULL
                ELSE round(CAST(value_k_usd AS DECIMAL(38, 9)) * 1000, 2) END AS usd
    FROM states WHERE product_code BETWEEN 854100 AND 854299
),
kept AS (
    SELECT state, year, exporter_code, importer_code, product_code, CAST(usd AS DOUBLE) AS usd FROM valued WHERE usd > 0
)
SELECT year, exporter_code, importer_code, lpad(CAST(product_code AS VARCHAR), 6, '0') AS hs6_code,
       CASE WHEN t.usd IS NULL THEN 'added' WHEN n.usd IS NULL THEN 'removed' ELSE 'changed' END AS change,
       t.usd AS then_usd, n.usd AS now_usd
FROM (SELECT * FROM kept WHERE state = 'then') AS t
FULL JOIN (SELECT * FROM kept WHERE state = 'now') AS n USING (year, exporter_code, importer_code, product_code)
WHERE t.usd IS DISTINCT FROM n.usd
