WITH totals AS (
    SELECT chips_type, lower(trim(company)) AS company, COUNT(*) AS awards,
           SUM(CAST(announced_amount_b AS DECIMAL(28, 6))) AS total
    FROM (SELECT DISTINCT * FROM subsidy_awards) AS a
    WHERE announced_amount_b > 0 AND NOT isnan(announced_amount_b)
    GROUP BY chips_type, lower(trim(company))
)
SELECT chips_type, company, awards, CAST(total AS DOUBLE) AS announced_b,
       CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY chips_type) AS DOUBLE) AS share,
       CAST(rank() OVER (PARTITION BY chips_type ORDER BY total DESC) AS INTEGER) AS rank,
       CAST(SUM(total) OVER (PARTITION BY chips_type ORDER BY total DESC, company
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(SUM(total) OVER (PARTITION BY chips_type) AS DOUBLE) AS cumulative_share
FROM totals
