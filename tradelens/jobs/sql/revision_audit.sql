WITH starts AS (SELECT t, min(loaded_at) AS start FROM trade_flows GROUP BY t),
distinct_rows AS (
    SELECT f.t, f.i, f.j, f.k, f.v, f.q, f.src_file, f.loaded_at, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE f.loaded_at > s.start + INTERVAL 365 DAY) AS late_n
    FROM trade_flows AS f JOIN starts AS s ON f.t = s.t
    GROUP BY f.t, f.i, f.j, f.k, f.v, f.q, f.src_file, f.loaded_at
),
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY t, i, j, k ORDER BY loaded_at DESC, src_file DESC,
                              (CASE WHEN isnan(v) THEN 1 ELSE 0 END) DESC NULLS LAST, v DESC NULLS LAST,
                              (CASE WHEN isnan(q) THEN 1 ELSE 0 END) DESC NULLS LAST, q DESC NULLS LAST) AS last_rn,
           row_number() OVER (PARTITION BY t, i, j, k ORDER BY loaded_at,
                              (CASE WHEN isnan(v) THEN 1 ELSE 0 END) NULLS FIRST, v NULLS FIRST) AS first_rn
    FROM distinct_rows
),
flows AS (
    SELECT t, i, j, k, COUNT(*) AS versions, SUM(n) AS rows, SUM(late_n) AS late_rows,
           max(CASE WHEN last_rn = 1 THEN v END) AS last_v,
           bool_or(last_rn = 1 AND v IS NULL) AS last_null,
           max(CASE WHEN first_rn = 1 THEN v END) AS first_v,
           bool_or(first_rn = 1 AND v IS NULL) AS first_null
    FROM ordered GROUP BY t, i, j, k
)
SELECT t AS year, COUNT(*) AS flows, COUNT(*) FILTER (WHERE versions > 1) AS revised_flows,
       CAST(SUM(rows) - SUM(versions) AS BIGINT) AS repeat_rows,
       CAST(SUM(late_rows) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN versions > 1 AND NOT last_null AND NOT first_null
                          AND NOT isnan(last_v) AND NOT isnan(first_v)
                     THEN CAST(last_v AS DECIMAL(28, 6)) - CAST(first_v AS DECIMAL(28, 6)) END) AS DOUBLE)
         AS net_change_k_usd
FROM flows GROUP BY t
