SELECT t AS year, COUNT(*) AS rows, COUNT(*) - COUNT(v) AS null_v, COUNT(*) - COUNT(q) AS null_q,
       COUNT(*) FILTER (WHERE isnan(v)) AS nan_v, COUNT(*) FILTER (WHERE v <= 0 AND NOT isnan(v)) AS nonpositive_v,
       COUNT(DISTINCT src_file) AS files, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM trade_flows
GROUP BY GROUPING SETS ((t), ())
