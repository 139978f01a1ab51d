WITH awards AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY award_id) AS rn FROM subsidy_awards) AS a WHERE rn = 1
),
per_name AS (
    SELECT lower(trim(company)) AS name_key, COUNT(*) AS n,
           SUM(CAST(announced_amount_b AS DECIMAL(28, 6))) AS announced
    FROM awards GROUP BY lower(trim(company))
)
SELECT c.ticker, c.company_name, coalesce(p.n, 0) > 0 AS is_recipient, CAST(coalesce(p.n, 0) AS BIGINT) AS awards,
       coalesce(CAST(p.announced AS DOUBLE), 0.0) AS announced_b
FROM companies AS c LEFT JOIN per_name AS p ON p.name_key = lower(trim(c.company_name))
