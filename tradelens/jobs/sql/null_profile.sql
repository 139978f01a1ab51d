WITH silver AS ({{silver_trade}}),
raw_counts AS (
    SELECT COUNT(*) AS rows, COUNT(*) - COUNT(t) AS t, COUNT(*) - COUNT(i) AS i, COUNT(*) - COUNT(j) AS j,
           COUNT(*) - COUNT(k) AS k, COUNT(*) - COUNT(v) AS v, COUNT(*) - COUNT(q) AS q,
           COUNT(*) - COUNT(src_file) AS src_file, COUNT(*) - COUNT(loaded_at) AS loaded_at
    FROM trade_flows
),
silver_counts AS (
    SELECT COUNT(*) AS rows, COUNT(*) - COUNT(year) AS year, COUNT(*) - COUNT(exporter_code) AS exporter_code,
           COUNT(*) - COUNT(importer_code) AS importer_code, COUNT(*) - COUNT(hs6_code) AS hs6_code,
           COUNT(*) - COUNT(trade_value_usd) AS trade_value_usd,
           COUNT(*) - COUNT(semiconductor_category) AS semiconductor_category,
           COUNT(*) - COUNT(exporter_iso3) AS exporter_iso3, COUNT(*) - COUNT(exporter_name) AS exporter_name,
           COUNT(*) - COUNT(importer_iso3) AS importer_iso3, COUNT(*) - COUNT(importer_name) AS importer_name
    FROM silver
),
entries AS (
    SELECT 'raw' AS layer, 't' AS column_name, 1 AS position, t AS nulls, rows FROM raw_counts
    UNION ALL SELECT 'raw', 'i', 2, i, rows FROM raw_counts
    UNION ALL SELECT 'raw', 'j', 3, j, rows FROM raw_counts
    UNION ALL SELECT 'raw', 'k', 4, k, rows FROM raw_counts
    UNION ALL SELECT 'raw', 'v', 5, v, rows FROM raw_counts
    UNION ALL SELECT 'raw', 'q', 6, q, rows FROM raw_counts
    UNION ALL SELECT 'raw', 'src_file', 7, src_file, rows FROM raw_counts
    UNION ALL SELECT 'raw', 'loaded_at', 8, loaded_at, rows FROM raw_counts
    UNION ALL SELECT 'silver', 'year', 1, year, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'exporter_code', 2, exporter_code, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'importer_code', 3, importer_code, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'hs6_code', 4, hs6_code, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'trade_value_usd', 5, trade_value_usd, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'semiconductor_category', 6, semiconductor_category, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'exporter_iso3', 7, exporter_iso3, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'exporter_name', 8, exporter_name, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'importer_iso3', 9, importer_iso3, rows FROM silver_counts
    UNION ALL SELECT 'silver', 'importer_name', 10, importer_name, rows FROM silver_counts
)
SELECT layer, column_name, CAST(position AS INTEGER) AS position, CAST(nulls AS BIGINT) AS nulls,
       CAST(rows AS BIGINT) AS rows
FROM entries
