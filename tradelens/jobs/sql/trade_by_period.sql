WITH silver AS ({{silver_trade}}),
annual AS (
    SELECT year, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS total FROM silver GROUP BY year
),
flags AS (
    SELECT 'chips_act_passed' AS flag, year, year >= 2022 AS inside, total FROM annual
    UNION ALL SELECT 'covid_impact', year, year BETWEEN 2020 AND 2021, total FROM annual
    UNION ALL SELECT 'chip_shortage', year, year BETWEEN 2021 AND 2022, total FROM annual
    UNION ALL SELECT 'china_export_controls', year, year >= 2023, total FROM annual
)
SELECT flag,
       CAST(COUNT(*) FILTER (WHERE inside) AS BIGINT) AS inside_years,
       CAST(SUM(total) FILTER (WHERE inside) AS DOUBLE)
         / NULLIF(CAST(COUNT(*) FILTER (WHERE inside) AS DOUBLE), 0) AS inside_mean_usd,
       CAST(COUNT(*) FILTER (WHERE NOT inside) AS BIGINT) AS outside_years,
       CAST(SUM(total) FILTER (WHERE NOT inside) AS DOUBLE)
         / NULLIF(CAST(COUNT(*) FILTER (WHERE NOT inside) AS DOUBLE), 0) AS outside_mean_usd
FROM flags
GROUP BY flag
