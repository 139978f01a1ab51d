WITH awards AS ({{awards}}),
pieces AS (
    SELECT award_id, announced_amount_b, finalized_amount_b, trim(unnest(string_split(state, '/'))) AS state
    FROM awards WHERE state IS NOT NULL
    UNION ALL
    SELECT award_id, announced_amount_b, finalized_amount_b, NULL FROM awards WHERE state IS NULL
),
per_award AS (
    SELECT DISTINCT award_id, announced_amount_b, finalized_amount_b, state
    FROM pieces WHERE state IS NULL OR state <> ''
),
grouped AS (
    SELECT state, COUNT(*) AS awards,
           coalesce(SUM(CAST(announced_amount_b AS DECIMAL(28, 6))), 0) AS announced,
           coalesce(SUM(CAST(finalized_amount_b AS DECIMAL(28, 6))), 0) AS finalized
    FROM per_award GROUP BY state
)
SELECT state, awards, CAST(announced AS DOUBLE) AS announced_b, CAST(finalized AS DOUBLE) AS finalized_b,
       CAST(announced - finalized AS DOUBLE) AS gap_b,
       CAST(finalized AS DOUBLE) / NULLIF(CAST(announced AS DOUBLE), 0) AS finalized_share
FROM grouped
