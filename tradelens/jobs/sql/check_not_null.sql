SELECT 'not_null' AS "check", 't' AS target, CAST(COUNT(*) - COUNT(t) AS VARCHAR) AS observed, '0' AS expected,
       COUNT(*) = COUNT(t) AS passed FROM trade_flows
UNION ALL SELECT 'not_null', 'i', CAST(COUNT(*) - COUNT(i) AS VARCHAR), '0', COUNT(*) = COUNT(i) FROM trade_flows
UNION ALL SELECT 'not_null', 'j', CAST(COUNT(*) - COUNT(j) AS VARCHAR), '0', COUNT(*) = COUNT(j) FROM trade_flows
UNION ALL SELECT 'not_null', 'k', CAST(COUNT(*) - COUNT(k) AS VARCHAR), '0', COUNT(*) = COUNT(k) FROM trade_flows
UNION ALL SELECT 'not_null', 'v', CAST(COUNT(*) - COUNT(v) AS VARCHAR), '0', COUNT(*) = COUNT(v) FROM trade_flows
