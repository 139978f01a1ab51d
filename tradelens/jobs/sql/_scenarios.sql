SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_code, industry) AS rn FROM disruption_scenarios) AS s
WHERE rn = 1
