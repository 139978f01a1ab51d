WITH rows AS (
    SELECT DISTINCT award_id, trim(company) AS company, state, city, chips_type, announced_amount_b,
           finalized_amount_b, status, date_proposed, date_finalized, expected_completion, notes
    FROM subsidy_awards
)
SELECT *,
       CASE WHEN coalesce(announced_amount_b < 0 OR finalized_amount_b < 0, FALSE) THEN 'negative_amount'
            WHEN coalesce(finalized_amount_b > announced_amount_b, FALSE) THEN 'finalized_above_announced'
            WHEN coalesce(date_finalized < date_proposed, FALSE) THEN 'signed_before_proposed'
            WHEN coalesce(status IN ('finalized', 'renegotiating') AND date_finalized IS NULL, FALSE)
                THEN 'signed_without_date'
       END AS reason
FROM rows
