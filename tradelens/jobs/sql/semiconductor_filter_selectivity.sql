WITH c AS (
    SELECT COUNT(*) AS total_rows,
           COUNT(*) FILTER (WHERE {{hs6}} LIKE '8541%' OR {{hs6}} LIKE '8542%') AS kept_rows
    FROM trade_flows
)
SELECT total_rows, kept_rows,
       100.0 * (CAST(total_rows - kept_rows AS DOUBLE) / NULLIF(CAST(total_rows AS DOUBLE), 0)) AS pct_removed,
       100.0 * (CAST(kept_rows AS DOUBLE) / NULLIF(CAST(total_rows AS DOUBLE), 0)) AS pct_kept
FROM c
