-- Each estimate with the statements of its symbol dated in the same calendar month.
SELECT e.symbol, e.date AS estimate_date, e.estimatedRevenueAvg, s.date AS statement_date, s.period,
       s.fillingDate, s.revenue, s.sellingGeneralAndAdministrativeExpenses, s.ebitda, s.epsdiluted,
       s.eps, s.netIncome
FROM analyst_estimates e LEFT JOIN income_statements s
  ON e.symbol = s.symbol AND date_trunc('month', e.date) = date_trunc('month', s.date)
