-- Row counts per symbol in every source table.
WITH syms AS (
    SELECT symbol FROM listed_companies UNION SELECT symbol FROM insider_trades
    UNION SELECT symbol FROM daily_prices UNION SELECT symbol FROM analyst_ratings
    UNION SELECT symbol FROM analyst_estimates UNION SELECT symbol FROM income_statements
)
SELECT s.symbol,
       EXISTS (SELECT 1 FROM listed_companies c WHERE c.symbol = s.symbol) AS listed,
       (SELECT count(*) FROM insider_trades t WHERE t.symbol = s.symbol) AS n_trades,
       (SELECT count(*) FROM daily_prices t WHERE t.symbol = s.symbol) AS n_price_days,
       (SELECT count(*) FROM analyst_ratings t WHERE t.symbol = s.symbol) AS n_ratings,
       (SELECT count(*) FROM analyst_estimates t WHERE t.symbol = s.symbol) AS n_estimates,
       (SELECT count(*) FROM income_statements t WHERE t.symbol = s.symbol) AS n_statements
FROM syms s WHERE s.symbol IS NOT NULL
