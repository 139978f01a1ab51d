WITH awards AS ({{awards}})
SELECT CAST(row_number() OVER (ORDER BY announced_amount_b DESC NULLS LAST, award_id) AS INTEGER) AS position,
       award_id, trim(company) AS company, state, chips_type, announced_amount_b, finalized_amount_b,
       status, expected_completion
FROM awards
