-- Estimates without a same-month statement carrying revenue.
SELECT e.symbol, e.date,
       count(s.date) > 0 AS has_statement
FROM analyst_estimates e LEFT JOIN income_statements s
  ON e.symbol = s.symbol AND date_trunc('month', e.date) = date_trunc('month', s.date)
GROUP BY e.symbol, e.date
HAVING count(s.revenue) = 0
