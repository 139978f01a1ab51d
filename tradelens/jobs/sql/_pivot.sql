SELECT ticker, period_end,
       max(CASE WHEN statement = 'income' AND line_item = 'Total Revenue' THEN amount END) AS total_revenue,
       max(CASE WHEN statement = 'income' AND line_item = 'Gross Profit' THEN amount END) AS gross_profit,
       max(CASE WHEN statement = 'income' AND line_item = 'Research And Development' THEN amount END)
           AS research_development,
       max(CASE WHEN statement = 'cashflow' AND line_item = 'Capital Expenditure' THEN amount END)
           AS capital_expenditure
FROM ({{current_lines}}) AS cur
GROUP BY ticker, period_end
