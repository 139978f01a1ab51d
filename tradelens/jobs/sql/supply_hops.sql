WITH RECURSIVE silver AS ({{silver_trade}}),
edges AS (SELECT DISTINCT exporter_code AS src, importer_code AS dst FROM silver WHERE year = 2024),
source AS (
    SELECT exporter_code AS code FROM silver WHERE year = 2024
    GROUP BY exporter_code ORDER BY SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) DESC, exporter_code LIMIT 1
),
node_count AS (SELECT COUNT(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges) AS nodes),
reach(code, hops) AS (
    SELECT code, 0 FROM source
    UNION
    SELECT e.dst, r.hops + 1
    FROM reach AS r JOIN edges AS e ON e.src = r.code
    WHERE r.hops < (SELECT n FROM node_count)
)
SELECT code AS country_code, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY code
