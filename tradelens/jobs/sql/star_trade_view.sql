WITH silver AS ({{silver_trade}}),
lookup AS ({{country_lookup}}),
product AS (
    SELECT hs6_code, min(trim(description)) AS description FROM hs_products GROUP BY hs6_code
)
SELECT s.year, s.exporter_code, s.importer_code, s.hs6_code, s.trade_value_usd, s.semiconductor_category,
       e.region AS exporter_region, e.is_key_player AS exporter_key_player,
       m.region AS importer_region, m.is_key_player AS importer_key_player,
       p.description,
       CASE WHEN s.year BETWEEN 2018 AND 2026 THEN s.year >= 2022 END AS chips_act_passed,
       CASE WHEN s.year BETWEEN 2018 AND 2026 THEN s.year BETWEEN 2020 AND 2021 END AS covid_impact,
       CASE WHEN s.year BETWEEN 2018 AND 2026 THEN s.year BETWEEN 2021 AND 2022 END AS chip_shortage,
       CASE WHEN s.year BETWEEN 2018 AND 2026 THEN s.year >= 2023 END AS china_export_controls
FROM silver AS s
LEFT JOIN lookup AS e ON e.country_code = s.exporter_code
LEFT JOIN lookup AS m ON m.country_code = s.importer_code
LEFT JOIN product AS p ON p.hs6_code = s.hs6_code
