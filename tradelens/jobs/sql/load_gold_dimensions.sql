SELECT 'dim_country' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST((SELECT COUNT(*) FROM (SELECT country_code FROM countries GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
           AS duplicate_keys
FROM countries
UNION ALL
SELECT 'dim_product', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT hs6_code FROM hs_products GROUP BY 1 HAVING COUNT(*) > 1))
FROM hs_products
UNION ALL
SELECT 'dim_year', 9, 0
