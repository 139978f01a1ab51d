WITH awards AS ({{awards}})
SELECT status, chips_type, CAST(CASE grouping(status, chips_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       COUNT(*) AS awards,
       CAST(coalesce(SUM(CAST(announced_amount_b AS DECIMAL(28, 6))), 0) AS DOUBLE) AS announced_b,
       CAST(coalesce(SUM(CAST(finalized_amount_b AS DECIMAL(28, 6))), 0) AS DOUBLE) AS finalized_b,
       CAST(coalesce(SUM(CAST(announced_amount_b AS DECIMAL(28, 6))), 0)
            - coalesce(SUM(CAST(finalized_amount_b AS DECIMAL(28, 6))), 0) AS DOUBLE) AS gap_b
FROM awards
GROUP BY ROLLUP (status, chips_type)
