WITH lookup AS ({{country_lookup}}),
converted AS (
    SELECT t AS year, i AS exporter_code, j AS importer_code, {{hs6}} AS hs6_code,
           CASE WHEN v IS NULL OR isnan(v) THEN NULL
                ELSE CAST(round(CAST(v AS DECIMAL(38, 9)) * 1000, 2) AS DOUBLE) END AS trade_value_usd
    FROM trade_flows
)
SELECT c.year, c.exporter_code, c.importer_code, c.hs6_code, c.trade_value_usd,
       CASE WHEN c.hs6_code LIKE '8541%' THEN 'Discrete Semiconductors'
            WHEN c.hs6_code LIKE '8542%' THEN 'Integrated Circuits' ELSE 'Other' END
           AS semiconductor_category,
       e.iso3 AS exporter_iso3, e.country_name AS exporter_name,
       m.iso3 AS importer_iso3, m.country_name AS importer_name
FROM converted AS c
LEFT JOIN lookup AS e ON c.exporter_code = e.country_code
LEFT JOIN lookup AS m ON c.importer_code = m.country_code
WHERE (c.hs6_code LIKE '8541%' OR c.hs6_code LIKE '8542%') AND c.trade_value_usd > 0
