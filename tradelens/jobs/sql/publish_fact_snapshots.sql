WITH releases AS (SELECT DISTINCT year(loaded_at) AS snapshot_year FROM trade_flows WHERE loaded_at IS NOT NULL),
ranked AS (
    SELECT CAST(snapshot_year AS INTEGER) AS snapshot_year, t, i, j, k, v,
           row_number() OVER (PARTITION BY snapshot_year, t, i, j, k
                              ORDER BY loaded_at DESC, src_file DESC,
                                       (CASE WHEN isnan(v) THEN 1 ELSE 0 END) DESC NULLS LAST, v DESC NULLS LAST) AS rn
    FROM releases JOIN trade_flows ON year(loaded_at) <= snapshot_year
    WHERE k BETWEEN 854100 AND 854299
),
valued AS (
    SELECT snapshot_year, t, CASE WHEN v IS NULL OR isnan(v) THEN NULL
                                  ELSE round(CAST(v AS DECIMAL(38, 9)) * 1000, 2) END AS usd
    FROM ranked WHERE rn = 1
)
SELECT snapshot_year, t AS year, COUNT(*) AS flows, CAST(SUM(CAST(usd AS DECIMAL(28, 2))) AS DOUBLE) AS total_usd,
       snapshot_year = (SELECT CAST(max(snapshot_year) AS INTEGER) FROM releases) AS is_current
FROM valued WHERE usd > 0 GROUP BY snapshot_year, t
