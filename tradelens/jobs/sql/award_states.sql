WITH awards AS ({{awards}}),
pieces AS (
    SELECT award_id, announced_amount_b, trim(unnest(string_split(state, '/'))) AS state
    FROM awards WHERE state IS NOT NULL
    UNION ALL
    SELECT award_id, announced_amount_b, NULL FROM awards WHERE state IS NULL
),
per_award AS (
    SELECT DISTINCT award_id, announced_amount_b, state FROM pieces WHERE state IS NULL OR state <> ''
)
SELECT state, COUNT(*) AS awards,
       CAST(SUM(CAST(announced_amount_b AS DECIMAL(28, 6))) AS DOUBLE) AS announced_b
FROM per_award GROUP BY state
