WITH silver AS ({{silver_trade}}),
totals AS (
    SELECT year, exporter_code, SUM(CAST(trade_value_usd AS DECIMAL(28, 2))) AS total
    FROM silver GROUP BY year, exporter_code
),
shares AS (
    SELECT year, exporter_code, CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY year) AS DOUBLE) AS share
    FROM totals
)
SELECT a.exporter_code, a.year, a.share, b.share AS prior_share, 100.0 * (a.share - b.share) AS change_pp
FROM shares AS a LEFT JOIN shares AS b ON b.exporter_code = a.exporter_code AND b.year = a.year - 1
