SELECT ticker, period_end, has_cashflow, has_capex_line, has_capex_here,
       NOT has_capex_line OR has_capex_here AS kept_strict, TRUE AS kept_lenient
FROM (
    SELECT *, bool_or(has_capex_here) OVER (PARTITION BY ticker) AS has_capex_line
    FROM (
        SELECT ticker, period_end, COUNT(*) FILTER (WHERE statement = 'income') AS income_lines,
               bool_or(statement = 'cashflow') AS has_cashflow,
               bool_or(statement = 'cashflow' AND line_item = 'Capital Expenditure') AS has_capex_here
        FROM statement_lines GROUP BY ticker, period_end
    ) AS per_period
) AS flagged
WHERE income_lines > 0
