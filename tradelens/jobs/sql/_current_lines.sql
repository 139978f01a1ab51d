SELECT ticker, period_end, statement, line_item, amount, fetched_at, fetches
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, period_end, statement, line_item
                                 ORDER BY fetched_at DESC) AS rn,
           COUNT(DISTINCT fetched_at) OVER (PARTITION BY ticker, period_end, statement, line_item) AS fetches
    FROM statement_lines
) AS ranked
WHERE rn = 1
