WITH codes AS (
    SELECT DISTINCT {{hs6}} AS hs6_code FROM trade_flows
    UNION
    SELECT hs6_code FROM hs_products
)
SELECT c.hs6_code, substr(c.hs6_code, 1, 4) AS hs4_heading, substr(c.hs6_code, 1, 2) AS hs2_chapter,
       p.hs6_code IS NOT NULL AS listed, trim(p.description) AS description,
       CASE WHEN c.hs6_code LIKE '8541%' THEN 'Discrete Semiconductors'
            WHEN c.hs6_code LIKE '8542%' THEN 'Integrated Circuits' ELSE 'Other' END AS semiconductor_category
FROM codes AS c LEFT JOIN hs_products AS p ON p.hs6_code = c.hs6_code
