WITH silver AS ({{silver_trade}}),
expected AS (
    SELECT COUNT(*) AS n FROM trade_flows
    WHERE ({{hs6}} LIKE '8541%' OR {{hs6}} LIKE '8542%') AND v > 0 AND NOT isnan(v)
          AND round(CAST(v AS DECIMAL(38, 9)) * 1000, 2) > 0
),
agg AS (
    SELECT COUNT(*) AS rows,
           COUNT(*) - COUNT(year) AS n_year, COUNT(*) - COUNT(exporter_code) AS n_exp,
           COUNT(*) - COUNT(importer_code) AS n_imp, COUNT(*) - COUNT(hs6_code) AS n_hs6,
           COUNT(*) - COUNT(trade_value_usd) AS n_val, COUNT(*) - COUNT(semiconductor_category) AS n_cat,
           COUNT(*) FILTER (WHERE trade_value_usd <= 0) AS nonpositive,
           min(year) AS lo, max(year) AS hi,
           COUNT(DISTINCT semiconductor_category) AS categories
    FROM silver
),
missing AS (
    SELECT coalesce(string_agg(CAST(y AS VARCHAR), ',' ORDER BY y), '') AS years
    FROM (SELECT CAST(range AS INTEGER) AS y FROM range(2018, 2025)) AS r
    WHERE y NOT IN (SELECT year FROM silver)
),
checks AS (
    SELECT 'row_count' AS "check", CAST(agg.rows AS VARCHAR) AS observed, CAST(expected.n AS VARCHAR) AS expected,
           agg.rows = expected.n AS passed
    FROM agg, expected
    UNION ALL SELECT 'not_null_year', CAST(n_year AS VARCHAR), '0', n_year = 0 FROM agg
    UNION ALL SELECT 'not_null_exporter_code', CAST(n_exp AS VARCHAR), '0', n_exp = 0 FROM agg
    UNION ALL SELECT 'not_null_importer_code', CAST(n_imp AS VARCHAR), '0', n_imp = 0 FROM agg
    UNION ALL SELECT 'not_null_hs6_code', CAST(n_hs6 AS VARCHAR), '0', n_hs6 = 0 FROM agg
    UNION ALL SELECT 'not_null_trade_value_usd', CAST(n_val AS VARCHAR), '0', n_val = 0 FROM agg
    UNION ALL SELECT 'not_null_semiconductor_category', CAST(n_cat AS VARCHAR), '0', n_cat = 0 FROM agg
    UNION ALL SELECT 'positive_value', CAST(nonpositive AS VARCHAR), '0', nonpositive = 0 FROM agg
    UNION ALL SELECT 'year_range', coalesce(CAST(lo AS VARCHAR) || '-' || CAST(hi AS VARCHAR), ''), '2018-2024',
                     coalesce(lo = 2018 AND hi = 2024, FALSE) FROM agg
    UNION ALL SELECT 'years_covered', years, '', years = '' FROM missing
    UNION ALL SELECT 'categories', CAST(categories AS VARCHAR), '2', categories = 2 FROM agg
)
SELECT * FROM checks
