SELECT 'row_count' AS "check", 'trade_flows' AS target, CAST(COUNT(*) AS VARCHAR) AS observed,
       '79258376' AS expected, COUNT(*) = 79258376 AS passed
FROM trade_flows
