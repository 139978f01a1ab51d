SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY award_id) AS rn FROM subsidy_awards) AS a WHERE rn = 1
