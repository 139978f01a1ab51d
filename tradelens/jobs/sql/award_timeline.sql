WITH awards AS ({{awards}})
SELECT expected_completion, COUNT(*) AS awards,
       COUNT(*) FILTER (WHERE date_finalized IS NULL) AS open_awards,
       CAST(SUM(date_finalized - date_proposed) AS DOUBLE)
         / NULLIF(CAST(COUNT(date_finalized - date_proposed) AS DOUBLE), 0) AS mean_days_to_sign
FROM awards GROUP BY expected_completion
