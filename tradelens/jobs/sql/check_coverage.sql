WITH silver AS ({{silver_trade}}),
expected AS (
    SELECT 'silver.year' AS target, CAST(y AS VARCHAR) AS value
    FROM (SELECT range AS y FROM range(2018, 2025)) AS r
    UNION ALL SELECT 'silver.semiconductor_category', 'Discrete Semiconductors'
    UNION ALL SELECT 'silver.semiconductor_category', 'Integrated Circuits'
),
seen AS (
    SELECT DISTINCT 'silver.year' AS target, CAST(year AS VARCHAR) AS value FROM silver
    UNION SELECT DISTINCT 'silver.semiconductor_category', semiconductor_category FROM silver
)
SELECT 'coverage:' || e.value AS "check", e.target,
       CASE WHEN s.value IS NOT NULL THEN 'present' ELSE 'missing' END AS observed,
       'present' AS expected, s.value IS NOT NULL AS passed
FROM expected AS e LEFT JOIN seen AS s ON s.target = e.target AND s.value = e.value
