WITH silver AS ({{silver_trade}})
SELECT 'range' AS "check", 'silver.year' AS target,
       coalesce(CAST(min(year) AS VARCHAR) || '-' || CAST(max(year) AS VARCHAR), '') AS observed,
       '2018-2024' AS expected, coalesce(min(year) = 2018 AND max(year) = 2024, FALSE) AS passed
FROM silver
