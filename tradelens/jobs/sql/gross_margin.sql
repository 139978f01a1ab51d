WITH piv AS ({{pivot}}),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, year(period_end) ORDER BY period_end DESC) AS rn
    FROM piv
)
SELECT ticker, CAST(year(period_end) AS INTEGER) AS fiscal_year,
       CASE WHEN gross_profit IS NULL OR total_revenue IS NULL OR isnan(gross_profit) OR isnan(total_revenue)
                 OR total_revenue = 0 THEN NULL
            ELSE 100.0 * gross_profit / total_revenue END AS gross_margin_pct
FROM latest WHERE rn = 1
