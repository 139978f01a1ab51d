WITH silver AS ({{silver_trade}}),
cur AS ({{current_flows}}),
fact AS (
    SELECT year, exporter_code, importer_code, hs6_code, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS fact
    FROM silver GROUP BY year, exporter_code, importer_code, hs6_code
),
flows AS (
    SELECT f.year, f.exporter_code, f.fact,
           CASE WHEN c.value_k_usd > 0 AND NOT isnan(c.value_k_usd)
                THEN CAST(round(CAST(c.value_k_usd AS DECIMAL(38, 9)) * 1000, 2) AS DECIMAL(28, 2)) ELSE 0 END AS cur
    FROM fact AS f JOIN cur AS c
      ON c.year = f.year AND c.exporter_code = f.exporter_code AND c.importer_code = f.importer_code
     AND lpad(CAST(c.product_code AS VARCHAR), 6, '0') = f.hs6_code
)
SELECT year, exporter_code, CAST(SUM(fact) AS DOUBLE) AS fact_usd, CAST(SUM(cur) AS DOUBLE) AS current_usd,
       CAST(SUM(fact) - SUM(cur) AS DOUBLE) AS overstated_usd, COUNT(*) AS flows,
       CAST(COUNT(*) FILTER (WHERE fact <> cur) AS BIGINT) AS affected_flows
FROM flows GROUP BY year, exporter_code
