SELECT dataset, CASE WHEN tier_varies THEN 'varies' ELSE CAST(reliability_tier AS VARCHAR) END AS tier,
       verification_status, COUNT(*) AS columns
FROM ({{dictionary}}) AS d
GROUP BY ALL
